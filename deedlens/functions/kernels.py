"""NumPy routines that run inside Spark tasks on bounded-size batches of data."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pairwise_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute moments for every pair of variables, given one row of ``values`` per variable.

    Entry [i, j] describes variable i over the observations where neither i nor j is NaN.
    """
    valid = ~np.isnan(values)
    weights = valid.astype(float)
    # Centre on the median: unlike the mean, it is robust to outliers that a pair excludes.
    medians = np.array(
        [np.median(v[mask]) if mask.any() else 0 for v, mask in zip(values, valid)]
    )
    centred = np.where(valid, values - medians[:, None], 0.0)
    count = weights @ weights.T
    mean_offset = (centred @ weights.T) / np.maximum(count, 1)

    # Complete observations are shared by all pairs; only incomplete ones need a per-pair reduction.
    complete = valid.all(axis=0)
    partial = values[:, ~complete]
    partial_valid = valid[:, ~complete]

    def reduce_pairwise(reducer: np.ufunc, initial: float) -> np.ndarray:
        shared = reducer.reduce(values, axis=1, where=complete, initial=initial)
        per_pair = [
            reducer.reduce(partial, axis=1, where=mask, initial=initial)
            for mask in partial_valid
        ]
        return reducer(np.column_stack(per_pair), shared[:, None])

    return {
        "n": count,
        "mean": medians[:, None] + mean_offset,
        "ss": np.maximum(
            (centred * centred) @ weights.T - count * mean_offset * mean_offset, 0
        ),
        "sp": centred @ centred.T - count * mean_offset * mean_offset.T,
        "min": reduce_pairwise(np.fmin, np.inf),
        "max": reduce_pairwise(np.fmax, -np.inf),
    }


def merge_pairwise_moments(left: dict, right: dict) -> dict[str, np.ndarray]:
    """Combine two ``pairwise_moments`` results (Chan, Golub and LeVeque, 1979)."""
    count = left["n"] + right["n"]
    right_weight = right["n"] / np.maximum(count, 1)
    delta = right["mean"] - left["mean"]
    return {
        "n": count,
        "mean": left["mean"] + delta * right_weight,
        "ss": left["ss"] + right["ss"] + delta * delta * left["n"] * right_weight,
        "sp": left["sp"] + right["sp"] + delta * delta.T * left["n"] * right_weight,
        "min": np.minimum(left["min"], right["min"]),
        "max": np.maximum(left["max"], right["max"]),
    }


def sigma_clip(
    values: np.ndarray, weights: np.ndarray, num_sigmas: float, max_passes: int
) -> tuple[int, int, float, float | None]:
    """Iteratively remove outliers from distinct, weighted values.

    Returns (passes that removed values, retained weight, mean, standard deviation).
    """
    for passes in range(max_passes + 1):
        count = int(weights.sum())
        if len(values) == 1:
            return passes, count, float(values[0]), 0.0 if count > 1 else None
        mean = float((weights * values).sum() / count)
        std_dev = float(np.sqrt((weights * (values - mean) ** 2).sum() / (count - 1)))
        max_deviation = num_sigmas * std_dev
        is_inlier = (values >= mean - max_deviation) & (values <= mean + max_deviation)
        if is_inlier.all():
            break
        values = values[is_inlier]
        weights = weights[is_inlier]
    return passes, count, mean, std_dev


def bootstrap_sums(
    values: np.ndarray, weights: np.ndarray, sample_sizes: np.ndarray, seed: list[int]
) -> np.ndarray:
    """Return the sum of a weighted sample, drawn with replacement, for each sample size."""
    order = np.argsort(values)
    values, probs = values[order], weights[order] / weights.sum()
    rng = np.random.default_rng(seed)
    return np.array(
        [(rng.multinomial(size, probs) * values).sum() for size in sample_sizes]
    )


def label_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    # Union-find: link each edge's larger root to the smaller one, then compress paths.
    while not np.array_equal(root[endpoints[0]], root[endpoints[1]]):
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return nodes, nodes[root]


def build_reduced_normal_equations(
    weights: np.ndarray, values: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Build the normal equations [A | b] for a matrix's column effects, eliminating row effects."""
    normalized_weights = weights / (weights.sum(axis=1, keepdims=True) + shrinkage)
    demeaned = values - (normalized_weights * values).sum(axis=1, keepdims=True)
    coefficients = np.diag(weights.sum(axis=0)) - weights.T @ normalized_weights
    return np.column_stack([coefficients, (weights * demeaned).sum(axis=0)])
