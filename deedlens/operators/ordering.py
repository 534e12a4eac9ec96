"""Sorting, row numbering and running totals that never put a large group in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlens.concurrency import get_shuffle_partitions
from deedlens.functions.sql import array, with_sql_columns, over, quote, summarize
from deedlens.operators.joins import lookup_join
from deedlens.scratch import materialize

# Maximum number of rows from one group to process in a single task.
TASK_ROWS = 1_000_000

# Spark pads part file numbers to five digits; beyond that, file names would not sort in row order.
_MAX_SLICES = 100_000

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def ascending(*columns: str) -> list[Column]:
    """Return sort keys for ascending order with nulls last."""
    return [F.asc_nulls_last(quote(column)) for column in columns]


def top_k(
    df: DataFrame, column: str, k: int, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the highest value. Each task keeps only its local top ``k``."""
    return df.orderBy(F.desc_nulls_last(quote(column)), *ascending(*tiebreakers)).limit(
        k
    )


def preview(df: DataFrame, n: int = 3, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` in ascending order of ``order_by``."""
    return (df.orderBy(*ascending(*order_by)) if order_by else df).limit(n)


def number_rows(
    df: DataFrame, sort_keys: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in sort order. The output partitions follow the same order.

    Rows are numbered within each sorted partition; only partition sizes are collected to the driver.
    """
    sorted_df = _partition_by_range(df, sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    sizes = dict(sorted_df.groupBy("_slice").count().collect())
    ordered_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets_sql = array(f"{offset}L" for offset in accumulate(ordered_sizes, initial=1))
    row_number_sql = f"{offsets_sql}[_slice] + (_serial & {2**_ROW_BITS - 1})"
    return with_sql_columns(sorted_df, **{output_col: row_number_sql}).drop(
        "_slice", "_serial"
    )


def rank_by(df: DataFrame, column: str, tiebreakers: Sequence[str] = ()) -> DataFrame:
    """Sort by a signed value, descending with nulls last, and add each row's ``position``."""
    return number_rows(df, [F.desc_nulls_last(quote(column)), *ascending(*tiebreakers)])


def assign_panels(df: DataFrame, key: str, parts: int = 4) -> DataFrame:
    """Add each key's ``position`` among the sorted distinct keys and its 1-based ``panel``.

    Each panel holds ``ceil(keys / parts)`` keys, except the last, which holds the remainder.
    """
    keys_df = number_rows(df.select(quote(key)).distinct(), ascending(key))
    panel_size = max(1, -(-keys_df.count() // parts))
    panels_df = keys_df.selectExpr(
        quote(key),
        "CAST(position AS INT) AS position",
        f"CAST((position - 1) DIV {panel_size} + 1 AS INT) AS panel",
    )
    return lookup_join(df, panels_df, [key])


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, weight: str
) -> DataFrame:
    """Add each group's exclusive running total, ``weight_before``, and its ``weight_total``.

    ``order_by`` must be unique within a group. If any group is too large for one task, the data is
    range partitioned and each local running total is offset by the sum of the earlier partitions.
    """
    df = materialize(df)
    order_sql = f"{quote(order_by)} NULLS LAST"
    weight_sql = quote(weight)

    def exclusive_sum_sql(group_keys: Sequence[str], sort_sql: str) -> str:
        return f"sum({weight_sql}) {over(group_keys, sort_sql, 'ROWS UNBOUNDED PRECEDING')} - {weight_sql}"

    total_sql = f"sum({weight_sql}) {over(keys)}"
    if groups_fit_one_task(df, keys):
        return with_sql_columns(
            df, weight_before=exclusive_sum_sql(keys, order_sql), weight_total=total_sql
        )

    partition_keys = [*keys, "_slice"]
    partitioned_df = materialize(_partition_by_range(df, ascending(*keys, order_by)))
    subtotals_df = summarize(
        partitioned_df, partition_keys, **{weight: f"sum({weight_sql})"}
    )
    offsets_df = with_sql_columns(
        subtotals_df, _start=exclusive_sum_sql(keys, "_slice"), weight_total=total_sql
    ).drop(weight)
    joined_df = lookup_join(partitioned_df, materialize(offsets_df), partition_keys)
    totals_df = with_sql_columns(
        joined_df,
        weight_before=f"_start + {exclusive_sum_sql(partition_keys, order_sql)}",
    )
    return totals_df.drop("_slice", "_start")


def groups_fit_one_task(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group in a materialized DataFrame has at most ``TASK_ROWS`` rows."""
    if df.count() <= TASK_ROWS:
        return True
    group_sizes_df = summarize(df, keys, _rows="count(*)")
    return bool(keys) and group_sizes_df.filter(f"_rows > {TASK_ROWS}").isEmpty()


def _partition_by_range(df: DataFrame, sort_keys: Sequence[Column]) -> DataFrame:
    """Range partition the rows and add the partition ID as ``_slice``. Materialize before use."""
    # The source partition ID breaks ties, so long runs of equal rows are split too. Such rows
    # compress so well that Spark would coalesce them again without an explicit partition count.
    num_partitions = min(get_shuffle_partitions(df.sparkSession), _MAX_SLICES)
    tagged_df = df.withColumn("_slice", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(num_partitions, *sort_keys, "_slice")
    return partitioned_df.withColumn("_slice", F.spark_partition_id())
