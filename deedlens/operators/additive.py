"""Two-way additive models: each cell's value is a key effect plus an axis step effect.

Keys can have high cardinality, so tasks eliminate the key effects, leaving one equation per step.
This gives the exact least-squares fit in two passes over the cells, without an iterative solver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedlens.functions.kernels import build_reduced_normal_equations
from deedlens.functions.sql import (
    array,
    with_sql_columns,
    double,
    lookup_double,
    quote,
    summarize,
)
from deedlens.scratch import materialize

# The equations form a dense square matrix, so the number of steps is limited.
MAX_STEPS = 3_000

# Approximate number of cells per block when a task converts its keys' series to dense arrays.
_BLOCK_CELLS = 2_000_000


def fit_additive_effects(
    cells: DataFrame,
    key: str,
    axis: str,
    steps: Sequence[int],
    shrinkage: float = 0.0,
    smoothing: float = 0.0,
) -> tuple[DataFrame, dict[int, float]]:
    """Fit the cells' ``value``, weighted by ``weight``. ``steps`` lists the axis values in order.

    Returns a DataFrame with each key's ``key_effect`` and a dict of step effects. ``shrinkage``
    regularises key effects towards 0 and ``smoothing`` penalises differences between adjacent
    steps, both in units of weight.
    """
    if len(steps) > MAX_STEPS:
        raise ValueError(
            f"{axis} has {len(steps)} steps; at most {MAX_STEPS} can be solved for"
        )
    matrix, rhs = _build_step_equations(cells, key, axis, steps, shrinkage)
    step_sizes = np.diff(np.array(steps, dtype=float))
    diff_matrix = np.diff(np.eye(len(steps)), axis=0) / np.sqrt(step_sizes)[:, None]
    solution = _solve_semidefinite(
        matrix + smoothing * diff_matrix.T @ diff_matrix, rhs
    )
    step_effects = dict(zip(steps, solution.tolist()))

    residuals = with_sql_columns(
        cells, value=f"value - {lookup_double(quote(axis), step_effects)}"
    )
    key_effect_expr = f"sum(weight * value) / (sum(weight) + {double(shrinkage)})"
    return (
        materialize(summarize(residuals, [key], key_effect=key_effect_expr)),
        step_effects,
    )


def _build_step_equations(
    cells: DataFrame, key: str, axis: str, steps: Sequence[int], shrinkage: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix and right-hand side for the step effects, summed over all keys."""
    num_steps = len(steps)
    index_expr = f"int(array_position({array(steps, 'bigint')}, {quote(axis)}) - 1)"
    entry_expr = f"struct({index_expr} AS place, double(weight) AS weight, double(value) AS value)"
    series = summarize(cells, [key], entries=f"collect_list({entry_expr})").select(
        "entries"
    )
    rows_per_block = _BLOCK_CELLS // max(num_steps, 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_steps, num_steps + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_block):
                block = batch["entries"].slice(start, rows_per_block)
                row_indices = np.repeat(
                    np.arange(len(block)), block.value_lengths().to_numpy()
                )
                entries = block.flatten()
                cell_indices = row_indices, entries.field("place").to_numpy()
                weights, values = np.zeros((2, len(block), num_steps))
                weights[cell_indices] = entries.field("weight").to_numpy()
                values[cell_indices] = entries.field("value").to_numpy()
                total += build_reduced_normal_equations(weights, values, shrinkage)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"entry": nonzero_indices, "amount": total.flat[nonzero_indices]}
        )

    partial_sums = series.mapInArrow(sum_partition, "entry bigint, amount double")
    sums = summarize(partial_sums, ["entry"], amount="sum(amount)").toArrow()
    system = np.zeros((num_steps, num_steps + 1))
    system.flat[sums["entry"].to_numpy()] = sums["amount"].to_numpy()
    return system[:, :num_steps], system[:, num_steps]


def _solve_semidefinite(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution.

    Effects are only identified up to a constant per connected component of steps.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    nonzero = eigenvalues > 1e-13 * eigenvalues.max(initial=1.0)
    return eigenvectors[:, nonzero] @ (
        eigenvectors[:, nonzero].T @ rhs / eigenvalues[nonzero]
    )
