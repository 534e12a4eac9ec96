"""Sigma clipping: iteratively remove values too many standard deviations from the mean."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedlens.functions.kernels import sigma_clip
from deedlens.functions.sql import with_sql_columns, double, quote, summarize
from deedlens.operators import ordering
from deedlens.operators.joins import lookup_join
from deedlens.operators.quantiles import value_counts
from deedlens.scratch import materialize

_RESULT = "passes int, kept_count bigint, mean double, std_dev double, total bigint"


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    num_sigmas: float = 3.0,
    max_passes: int = 20,
) -> DataFrame:
    """Sigma-clip each group and return its summary statistics.

    The result has the number of ``passes`` that removed rows, the kept and removed row counts, and
    the mean and standard deviation of the kept rows.

    The input is scanned once and reduced to counts of distinct values. Groups whose counts fit in
    one task are clipped there. Larger groups stay distributed and narrow their bounds on each pass.
    """
    if num_sigmas < 1:
        raise ValueError(
            "clipping at less than one deviation could remove a whole group"
        )
    values = df.selectExpr(*map(quote, keys), f"double({quote(value_column)}) AS value")
    counts = materialize(value_counts(values, "value", keys))
    if ordering.groups_fit_one_task(counts, keys):
        clipped = _clip_in_tasks(counts, keys, num_sigmas, max_passes)
    else:
        group_sizes = summarize(counts, keys, size="count(*)", total="sum(weight)")
        large_groups = materialize(
            group_sizes.where(f"size > {ordering.TASK_ROWS}").drop("size")
        )
        small_group_counts = lookup_join(counts, large_groups, keys, "left_anti")
        clipped = _clip_in_tasks(
            small_group_counts, keys, num_sigmas, max_passes
        ).unionByName(
            _clip_across_tasks(counts, large_groups, keys, num_sigmas, max_passes)
        )
    removed_expr = "total - kept_count AS removed_count"
    return clipped.selectExpr(
        *map(quote, keys), "passes", "kept_count", removed_expr, "mean", "std_dev"
    )


def _clip_in_tasks(
    counts: DataFrame, keys: Sequence[str], num_sigmas: float, max_passes: int
) -> DataFrame:
    schema = StructType(
        [*(counts.schema[key] for key in keys), *StructType.fromDDL(_RESULT)]
    )
    arrow_schema = to_arrow_schema(schema)

    def clip_group(group: pa.Table) -> pa.Table:
        weights = group["weight"].to_numpy()
        stats = sigma_clip(group["value"].to_numpy(), weights, num_sigmas, max_passes)
        row = [*(group[key][0].as_py() for key in keys), *stats, int(weights.sum())]
        return pa.table([[item] for item in row], schema=arrow_schema)

    return counts.groupBy(*map(quote, keys)).applyInArrow(clip_group, schema)


def _clip_across_tasks(
    counts: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    num_sigmas: float,
    max_passes: int,
) -> DataFrame:
    counts = materialize(lookup_join(counts, groups, keys, "left_semi"))
    state_columns = [*keys, "total", "passes", "low", "high"]
    bounds = with_sql_columns(
        groups, passes="0", low=double(float("-inf")), high=double(float("inf"))
    )
    threshold_expr = f"{double(num_sigmas)} * std_dev"

    def filter_within_bounds(group_bounds: DataFrame) -> DataFrame:
        return lookup_join(counts, group_bounds, keys, "inner").where(
            "value BETWEEN low AND high"
        )

    for _ in range(max_passes + 1):
        mean_expr = "IF(count(*) = 1, min(value), sum(weight * value) / sum(weight))"
        stats = summarize(
            filter_within_bounds(
                materialize(
                    summarize(
                        filter_within_bounds(bounds), state_columns, mean=mean_expr
                    )
                )
            ),
            [*state_columns, "mean"],
            kept_count="sum(weight)",
            std_dev="sqrt(try_divide(sum(weight * pow(value - mean, 2)), sum(weight) - 1))",
            least="min(value)",
            most="max(value)",
        )
        has_outliers_expr = (
            f"(least < mean - {threshold_expr} OR most > mean + {threshold_expr})"
        )
        stats = materialize(stats)
        if stats.where(has_outliers_expr).isEmpty():
            break
        bounds = with_sql_columns(
            stats,
            passes=f"passes + IF({has_outliers_expr}, 1, 0)",
            low=f"greatest(low, mean - {threshold_expr})",
            high=f"least(high, mean + {threshold_expr})",
        ).select(*map(quote, state_columns))
    return stats.drop("low", "high", "least", "most")
