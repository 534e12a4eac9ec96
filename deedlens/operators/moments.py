"""Mergeable moments that support incremental updates without rescanning earlier rows.

A moments table has the count ``n`` and, for each variable v, ``mean_v``, ``min_v``, ``max_v``
and ``ss_v``, the sum of squared deviations. With two variables x and y it also has ``sp``, the sum
of the products of their deviations.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedlens.functions.kernels import merge_pairwise_moments, pairwise_moments
from deedlens.functions.sql import array, with_sql_columns, over, quote, summarize
from deedlens.functions.statistics import mean, clamp_correlation
from deedlens.operators.quantiles import drop_missing
from deedlens.operators.reshape import slot_name, stack_columns

PAIR_MOMENT_TYPES = {
    "n": "bigint",
    **{
        f"{stat}_{variable}": "double"
        for variable in "xy"
        for stat in ("mean", "ss", "min", "max")
    },
    "sp": "double",
}

# SQL expressions evaluated against a moments table.
CORRELATION = f"""IF(min_x < max_x AND min_y < max_y,
                     {clamp_correlation("try_divide(sp, sqrt(ss_x) * sqrt(ss_y))")}, NULL)"""
SAMPLE_STD_DEV_Y = "sqrt(try_divide(ss_y, n - 1))"


def moment_aggregates(value: str, variable: str = "y") -> dict[str, str]:
    """Return the SQL aggregates for one variable's moments, keyed by output column name."""
    return {
        f"mean_{variable}": mean(value),
        f"ss_{variable}": f"IF(min({value}) = max({value}), 0D, var_pop({value}) * count(*))",
        f"min_{variable}": f"double(min({value}))",
        f"max_{variable}": f"double(max({value}))",
    }


def target_moments(
    df: DataFrame, target: str, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute per-group moments of each ``feature`` (x) and the target (y) over complete pairs.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    pairs_df = drop_missing(
        stack_columns(drop_missing(df, target), features, [*keys, target]), "value"
    )
    moments_df = summarize(
        pairs_df,
        [*keys, "slot"],
        n="count(*)",
        **moment_aggregates("value", "x"),
        **moment_aggregates(quote(target), "y"),
        sp=f"covar_pop(value, {quote(target)}) * count(*)",
    )
    return moments_df.selectExpr(
        *map(quote, keys), f"{slot_name(features)} AS feature", *PAIR_MOMENT_TYPES
    )


def all_pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the moments of every column pair in one pass, dropping missing values pairwise.

    ``slot`` indexes the pairs in ``itertools.combinations`` order. The pair count is quadratic in
    the number of columns, so each task uses matrix products rather than SQL aggregates.
    """
    x_idx, y_idx = np.triu_indices(len(columns), 1)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            values = batch["row"].flatten().to_numpy().reshape(-1, len(columns))
            batch_moments = pairwise_moments(np.ascontiguousarray(values.T))
            acc = (
                batch_moments
                if acc is None
                else merge_pairwise_moments(acc, batch_moments)
            )
        if acc is None:
            return
        arrays = {"slot": np.arange(len(x_idx), dtype="int32")}
        arrays["n"] = acc["n"][x_idx, y_idx].astype("int64")
        for variable, indices in (("x", (x_idx, y_idx)), ("y", (y_idx, x_idx))):
            arrays |= {
                f"{stat}_{variable}": acc[stat][indices]
                for stat in ("mean", "ss", "min", "max")
            }
        yield pa.record_batch({**arrays, "sp": acc["sp"][x_idx, y_idx]})

    # A single array column transfers to Python in less than half the time of separate columns.
    array_sql = array(
        f"nvl(double({quote(column)}), double('NaN'))" for column in columns
    )
    packed_df = df.selectExpr(f"{array_sql} AS row")
    schema = ", ".join(
        ["slot int", *(f"{name} {dtype}" for name, dtype in PAIR_MOMENT_TYPES.items())]
    )
    return pool_moments(
        packed_df.mapInArrow(summarize_partition, schema).filter("n > 0"), ["slot"]
    )


def pool_moments(
    partials_df: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Merge the partial moments of disjoint sets of rows into one row per group.

    Deviations are taken from the pooled means to avoid catastrophic cancellation. ``extra_aggs``
    adds SQL aggregates, which may reference ``shift_v``: the partial mean minus the pooled mean.
    """
    variables = [v for v in "xy" if f"mean_{v}" in partials_df.columns]
    window = over(keys)
    mean_shifts = {
        f"shift_{v}": f"mean_{v} - sum(n * mean_{v}) {window} / sum(n) {window}"
        for v in variables
    }
    aggs = {"n": "sum(n)"}
    for v in variables:
        is_constant = f"min(min_{v}) = max(max_{v})"
        aggs |= {
            f"mean_{v}": f"IF({is_constant}, min(min_{v}), sum(n * mean_{v}) / sum(n))",
            f"ss_{v}": f"IF({is_constant}, 0D, sum(ss_{v} + n * shift_{v} * shift_{v}))",
            f"min_{v}": f"min(min_{v})",
            f"max_{v}": f"max(max_{v})",
        }
    if len(variables) == 2:
        aggs["sp"] = "sum(sp + n * shift_x * shift_y)"
    return summarize(
        with_sql_columns(partials_df, **mean_shifts), keys, **aggs, **extra_aggs
    )
