"""Build change sets and use them to incrementally update tables and their totals.

A change set has at most one row per key: an upsert or, if ``deleted`` is true, a delete.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from deedlens.concurrency import get_shuffle_partitions
from deedlens.functions.sql import with_sql_columns, quote, summarize
from deedlens.operators.joins import (
    PartitionHints,
    join_partitioned,
    lookup_join,
    estimate_size_bytes,
    partition_count_for_size,
    row_bytes,
)
from deedlens.scratch import materialize

# Number of hash buckets for estimating key skew. The largest bucket bounds the size of any key.
_KEY_BUCKETS = 4096


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key.

    This is an aggregation, so each task holds one row per key, as does streaming state. Batch input
    takes an extra scan to estimate its size, so that the task count grows rather than the task size.
    """
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like ``latest_per_key``, but return the row with the smallest ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def filter_superseding_changes(
    changes: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    latest_wins: bool = True,
) -> DataFrame:
    """Materialize and return the changes that supersede their key's stored row by ``order_by``.

    Any change supersedes a stored row with a null ordering value. Already applied changes are
    dropped. ``changes`` is scanned to estimate its size, so it should be materialized, and
    ``stored`` should be filtered to the keys in ``changes``.
    """
    order_expr = f"struct({', '.join(map(quote, order_by))})"
    stored_with_order = stored.filter(f"{quote(order_by[0])} IS NOT NULL")
    stored_versions = stored_with_order.selectExpr(*keys, f"{order_expr} AS _stored")
    # Both sides have one row per key, so this join has no hot key.
    joined = join_partitioned(
        changes,
        stored_versions,
        keys,
        "left",
        partition_count_for_size(estimate_size_bytes(changes)),
    )
    supersedes_expr = (
        f"_stored IS NULL OR {order_expr} {'>' if latest_wins else '<'} _stored"
    )
    return materialize(joined.filter(supersedes_expr).drop("_stored"))


def apply_changes(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    layout: PartitionHints | None = None,
) -> DataFrame:
    """Apply a change set's upserts and deletes. Other keys keep their rows, including duplicates."""
    unchanged = lookup_join(
        rows, changes.select(*map(quote, keys)), keys, "left_anti", layout=layout
    )
    return unchanged.unionByName(
        changes.filter("NOT deleted").select(*map(quote, rows.columns))
    )


def compute_net_deltas(
    removed: DataFrame,
    added: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Compute the net change in each group's totals from the removed and added rows.

    ``measures`` maps each total to the SQL expression for one row's contribution. Use integers or
    decimals so that removals cancel exactly, and ensure every row contributes to at least one total.
    """

    def select_signed_measures(df: DataFrame, sign: str) -> DataFrame:
        signed_exprs = [
            f"{sign}({sql}) AS {quote(name)}" for name, sql in measures.items()
        ]
        return df.selectExpr(*map(quote, group_keys), *signed_exprs)

    return _union_and_sum(
        select_signed_measures(removed, "-"),
        select_signed_measures(added, "+"),
        group_keys,
    )


def build_totals_change_set(
    totals: DataFrame, deltas: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Build the change set that adds the output of ``compute_net_deltas`` to ``totals``.

    Groups whose totals are all zero are marked as deleted.
    """
    all_zero_expr = " AND ".join(
        f"{quote(name)} = 0" for name in deltas.columns if name not in group_keys
    )
    return with_sql_columns(
        _union_and_sum(totals, deltas, group_keys), deleted=all_zero_expr
    )


def _union_and_sum(
    left: DataFrame, right: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    sum_exprs = {
        name: f"sum({quote(name)})" for name in left.columns if name not in group_keys
    }
    return summarize(left.unionByName(right), group_keys, **sum_exprs)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(
        quote(column) for column in df.columns if column not in keys
    )
    order_columns = ", ".join(map(quote, order_by))
    total_bytes, max_key_bytes = (
        (0, 0)
        if df.isStreaming or not keys
        else _estimate_total_and_key_bytes(df, keys)
    )
    min_partitions = partition_count_for_size(total_bytes)

    def deduplicate(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        if min_partitions > 1:
            num_partitions = max(
                min_partitions, get_shuffle_partitions(df.sparkSession)
            )
            input_df = input_df.repartition(num_partitions, *map(quote, group_keys))
        deduplicated = summarize(
            input_df,
            group_keys,
            _row=f"{agg_func}(struct({value_columns}), struct({order_columns}))",
        )
        return deduplicated.select(*map(quote, keys), "_row.*")

    if partition_count_for_size(max_key_bytes) <= 1:
        return deduplicate(df, keys)
    # Salt with the source partition ID so the first stage spreads a hot key across tasks.
    return deduplicate(
        deduplicate(
            with_sql_columns(df, _source="spark_partition_id()"), [*keys, "_source"]
        ),
        keys,
    )


def _estimate_total_and_key_bytes(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, int]:
    """Estimate the total in-memory size in bytes and an upper bound for any single key."""
    bucket_expr = f"pmod(hash({', '.join(map(quote, keys))}), {_KEY_BUCKETS})"
    row_sizes = df.selectExpr(
        f"{bucket_expr} AS bucket", f"{row_bytes(df.schema)} AS bytes"
    )
    bucket_sizes = summarize(row_sizes, ["bucket"], bytes="sum(bytes)")
    return tuple(
        bucket_sizes.selectExpr("nvl(sum(bytes), 0)", "nvl(max(bytes), 0)").first()
    )
