"""K-means for large, low-dimensional datasets."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlens.functions.sql import array, with_sql_columns, double, quote, summarize

# Initial centres are fitted on a grid. The cell width is adjusted until the cell count is in range.
_FIRST_BOX_WIDTH = 0.35
_MIN_BOXES_PER_CLUSTER = 10
MAX_BOXES = 20_000

_STARTS = 4
_START_ITERATIONS = 40

# Refinement has converged when less than this fraction of the rows would change cluster.
_SETTLED_SHARE = 0.01
MAX_PASSES = 100


def kmeans_centres(
    points: DataFrame, columns: Sequence[str], k: int, seed: int = 0
) -> np.ndarray:
    """Return ``k`` cluster centres, or one per point if there are fewer than ``k`` points.

    The columns must be standardised and have no missing values.

    Each k-means iteration over the rows is a full scan, so the rows are first aggregated into a
    bounded grid of weighted cells to find good initial centres. Only the last few iterations scan
    the rows. The result depends on the seed, but not on the partitioning.
    """
    means, weights = _aggregate_grid_cells(points, columns, k)
    rng = np.random.default_rng(seed)
    initial_fits = [
        _fit_weighted_kmeans(means, weights, min(k, len(means)), rng)
        for _ in range(_STARTS)
    ]
    return refine_kmeans_centres(
        points, columns, min(initial_fits, key=lambda fit: fit[0])[1]
    )


def refine_kmeans_centres(
    points: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm, reseeding an empty cluster at the row farthest from its centre.

    With the returned centres, at least 99% of the rows are nearest to their own cluster's mean.
    """
    prev_centres = None
    for _ in range(MAX_PASSES):
        reassigned_expr = (
            "true"
            if prev_centres is None
            else f"_cluster != {nearest_centre(prev_centres, columns)}"
        )
        clusters = summarize(
            with_sql_columns(points, _cluster=nearest_centre(centres, columns)),
            ["_cluster"],
            rows="count(*)",
            moved=f"count_if({reassigned_expr})",
            mean=array(f"avg({quote(column)})" for column in columns),
        ).collect()
        empty_clusters = sorted(
            set(range(len(centres))) - {cluster["_cluster"] for cluster in clusters}
        )
        reseed_point = (
            _find_farthest_point(points, columns, centres) if empty_clusters else None
        )
        reassigned_fraction = sum(c.moved for c in clusters) / sum(
            c.rows for c in clusters
        )
        if reseed_point is None and reassigned_fraction < _SETTLED_SHARE:
            return prev_centres
        prev_centres, centres = centres, centres.copy()
        for cluster in clusters:
            centres[cluster["_cluster"]] = cluster.mean
        if reseed_point is not None:
            prev_centres, centres[empty_clusters[0]] = None, reseed_point
    raise RuntimeError(f"k-means has not settled after {MAX_PASSES} passes")


def nearest_centre(centres: np.ndarray, columns: Sequence[str]) -> str:
    """Return an SQL expression for the zero-based index of the centre nearest to a row."""
    distances = _squared_distances(centres, columns)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _squared_distances(centres: np.ndarray, columns: Sequence[str]) -> str:
    def squared_distance(centre: np.ndarray) -> str:
        diffs = (
            f"({quote(name)} - {double(coord)})" for coord, name in zip(centre, columns)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return array(map(squared_distance, centres))


def _find_farthest_point(
    points: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> tuple | None:
    """Return the row farthest from its centre, or None if all distances are within rounding error."""
    quoted_columns = list(map(quote, columns))
    with_distance = with_sql_columns(
        points, _gap=f"array_min({_squared_distances(centres, columns)})"
    )
    return (
        with_distance.filter("_gap > 1e-24")
        .orderBy(F.desc("_gap"), *quoted_columns)
        .select(*quoted_columns)
        .first()
    )


def _aggregate_grid_cells(
    points: DataFrame, columns: Sequence[str], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and row count of each non-empty grid cell, sorted by grid coordinates."""
    quoted_columns, width, can_shrink = (
        list(map(quote, columns)),
        _FIRST_BOX_WIDTH,
        True,
    )
    while True:
        coord_exprs = {
            f"_box{i}": f"rint({name} / {double(width)})"
            for i, name in enumerate(quoted_columns)
        }
        cells = summarize(
            with_sql_columns(points, **coord_exprs),
            list(coord_exprs),
            rows="count(*)",
            mean=array(f"avg({name})" for name in quoted_columns),
            extent=f"array_max({array(f'max({name}) - min({name})' for name in quoted_columns)})",
        ).take(MAX_BOXES + 1)
        max_extent = max(cell.extent for cell in cells)
        if len(cells) > MAX_BOXES:
            width, can_shrink = 2 * width, False
        elif can_shrink and max_extent > 0 and len(cells) < _MIN_BOXES_PER_CLUSTER * k:
            width = max_extent / 2
        else:
            cells.sort()
            return np.array([cell.mean for cell in cells]), np.array(
                [cell.rows for cell in cells]
            )


def _fit_weighted_kmeans(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Fit weighted k-means++ (Arthur and Vassilvitskii, 2007) and return the cost and centres."""

    def compute_sq_distances(centres: np.ndarray) -> np.ndarray:
        return np.array([np.square(means - centre).sum(axis=1) for centre in centres])

    centres, sampling_weights = means[:0], weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [
                centres,
                means[
                    rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * compute_sq_distances(centres).min(axis=0)
    for _ in range(_START_ITERATIONS):
        member_weights = weights * (
            compute_sq_distances(centres).argmin(axis=0)
            == np.arange(len(centres))[:, None]
        )
        non_empty = member_weights.any(axis=1)
        centres[non_empty] = (
            member_weights[non_empty]
            @ means
            / member_weights[non_empty].sum(axis=1, keepdims=True)
        )
    # Round the cost so that summation order can't break ties between equally good initialisations.
    return (
        float(np.float32(weights @ compute_sq_distances(centres).min(axis=0))),
        centres,
    )
