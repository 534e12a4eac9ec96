"""Nearest-rank quantiles: quantile p of n values is the observed value at rank ceil(p * n).

``shares`` maps each output column name to its probability p. Null and NaN values are ignored.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from deedlens.functions.sql import (
    array,
    with_sql_columns,
    double,
    over,
    quote,
    summarize,
)
from deedlens.functions.statistics import quantile_rank
from deedlens.operators.joins import lookup_join
from deedlens.operators.ordering import with_running_total
from deedlens.scratch import materialize

RANK_ERROR = 0.0001

# The initial histogram is log-scaled (eight buckets per power of two), so it needs no data range.
_FIRST_BUCKET = "nvl(signum(_value) * rint(8 * log2(abs(_value)) + 10000), 0)"

# Each refinement pass splits a bucket containing a target rank into this many sub-buckets.
SUB_BUCKETS = 2**16


def drop_missing(df: DataFrame, value: str) -> DataFrame:
    """Drop rows where the numeric column ``value`` is null or NaN."""
    return df.filter(f"{quote(value)} IS NOT NULL AND NOT isnan({quote(value)})")


def value_counts(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct value, with its row count as ``weight``."""
    return summarize(drop_missing(df, value), [*keys, value], weight="count(*)")


def ranked_values(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``value_counts`` with cumulative and total counts; see ``with_running_total``."""
    return with_running_total(value_counts(df, value, keys), keys, value, "weight")


def quantile_aggregate(value: str, share: float) -> str:
    """Build the SQL aggregate that selects a quantile from a group of ``ranked_values``."""
    reaches_rank = f"weight_before + weight >= {quantile_rank(share, 'weight_total')}"
    return f"min(IF({reaches_rank}, {quote(value)}, NULL))"


def exact_quantiles(
    df: DataFrame, value: str, shares: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with its ``value_count`` and exact quantiles."""
    return _select_quantiles(ranked_values(df, value, keys), value, shares, keys)


def exact_quantiles_with_overall(
    df: DataFrame,
    value: str,
    shares: Mapping[str, float],
    key: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles per non-null ``key``, plus a null-key overall rollup, in one scan."""
    keys = [*within, key]
    counts_df = value_counts(df, value, keys)
    exploded_df = with_sql_columns(
        counts_df, _scope=f"explode(array_distinct(array({quote(key)}, NULL)))"
    )
    rekeyed_df = exploded_df.drop(key).withColumnRenamed("_scope", key)
    rollup_df = summarize(rekeyed_df, [*keys, value], weight="sum(weight)")
    return _select_quantiles(
        with_running_total(rollup_df, keys, value, "weight"), value, shares, keys
    )


def approximate_quantiles(
    df: DataFrame,
    value: str,
    shares: Mapping[str, float],
    keys: Sequence[str] = (),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Approximate ``exact_quantiles`` as doubles, with a rank error of at most ``rank_error * n``.

    Use this for high-cardinality columns where shuffling every distinct value is too expensive. A
    histogram locates the bucket containing each target rank. Later passes refine only those buckets
    until an endpoint is within tolerance, which usually takes two passes in total. The error bound
    is guaranteed, the result is independent of partitioning, and no task receives more than a
    histogram per group.
    """
    group_keys = [*keys, "_all"]
    values = drop_missing(df, value).selectExpr(
        *map(quote, keys), "true AS _all", f"double({quote(value)}) AS _value"
    )
    ranks_sql = array(quantile_rank(share, "value_count") for share in shares.values())
    buckets_df = _build_histogram(values, group_keys, _FIRST_BUCKET)
    buckets_df = with_sql_columns(
        buckets_df, value_count=f"sum(_size) {over(group_keys)}"
    )
    buckets_df = buckets_df.selectExpr(
        "*", f"posexplode({ranks_sql}) AS (_share, _rank)"
    )

    rank_cols = ["value_count", "_share", "_rank"]
    converged_dfs = []
    tolerance_sql = f"{double(rank_error)} * value_count"
    is_converged = f"_low = _high OR least(_rank - 1, _size - _rank) <= {tolerance_sql}"
    while True:
        candidates_df = with_sql_columns(buckets_df, _rank="_rank - _before").filter(
            "_rank BETWEEN 1 AND _size"
        )
        candidates_df = materialize(candidates_df.drop("_bucket", "_before"))
        converged_dfs.append(candidates_df.filter(is_converged))
        if (pending_df := candidates_df.filter(f"NOT ({is_converged})")).isEmpty():
            break
        ranges_sql = (
            f"collect_list(struct({', '.join(rank_cols)}, _low AS _from, _high AS _to))"
        )
        ranges_df = materialize(summarize(pending_df, group_keys, _open=ranges_sql))
        joined_df = lookup_join(values, ranges_df, group_keys, "inner")
        in_range_df = joined_df.selectExpr("*", "inline(_open)").filter(
            "_value BETWEEN _from AND _to"
        )
        sub_bucket_sql = f"floor((_value - _from) / (_to - _from) * {SUB_BUCKETS})"
        buckets_df = _build_histogram(
            in_range_df, [*group_keys, *rank_cols], sub_bucket_sql
        )

    nearest_bound = "IF(_rank - 1 <= _size - _rank, _low, _high)"
    aggs = {
        name: f"max(IF(_share = {i}, {nearest_bound}, NULL))"
        for i, name in enumerate(shares)
    }
    combined_df = reduce(DataFrame.unionByName, converged_dfs)
    return summarize(
        combined_df, keys, value_count="coalesce(max(value_count), 0)", **aggs
    )


def _build_histogram(
    values: DataFrame, group_keys: Sequence[str], bucket: str
) -> DataFrame:
    """Compute each non-empty bucket's count, min, max and exclusive cumulative count."""
    aggs = {"_size": "count(*)", "_low": "min(_value)", "_high": "max(_value)"}
    buckets_df = summarize(
        with_sql_columns(values, _bucket=bucket), [*group_keys, "_bucket"], **aggs
    )
    cumulative_window = over(group_keys, "_bucket", "ROWS UNBOUNDED PRECEDING")
    return with_sql_columns(
        buckets_df, _before=f"sum(_size) {cumulative_window} - _size"
    )


def _select_quantiles(
    ranked_df: DataFrame, value: str, shares: Mapping[str, float], keys: Sequence[str]
) -> DataFrame:
    aggs = {name: quantile_aggregate(value, share) for name, share in shares.items()}
    return summarize(ranked_df, keys, value_count="coalesce(sum(weight), 0)", **aggs)
