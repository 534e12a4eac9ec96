"""Counts, means and dispersion statistics, all partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlens.functions import statistics
from deedlens.functions.sql import array, with_sql_columns, quote, summarize, text
from deedlens.functions.statistics import sample_std_dev, sample_variance
from deedlens.operators.joins import lookup_join
from deedlens.operators.reshape import slot_name, stack_columns
from deedlens.scratch import materialize


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return summarize(df, row_count="count(*)")


def schema_report(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, nullability and actual null count."""
    columns = array(
        f"""struct({text(field.name)} AS column_name, {position} AS position,
                   {text(field.dataType.simpleString())} AS data_type, {field.nullable} AS nullable,
                   count(*) - count({quote(field.name)}) AS null_count)"""
        for position, field in enumerate(df.schema, start=1)
    )
    return summarize(df, columns=columns).selectExpr("inline(columns)")


def group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    mean_name: str,
    count_name: str | None = None,
) -> DataFrame:
    """Return the mean and, optionally, count of non-null values per group, including null keys."""
    count_aggregate = {count_name: f"count({quote(value)})"} if count_name else {}
    return summarize(df, keys, **count_aggregate, **{mean_name: f"avg({quote(value)})"})


def group_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's ``value_count``, ``mean`` and sample ``std_dev``."""
    return summarize(df, keys, **_stats_aggregates(quote(value)))


def cube_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``group_stats`` for every subset of the keys.

    ``left_out`` is a bitmask of the excluded keys, with the first key as the most significant bit.
    Rows are pre-aggregated by all keys, and only those aggregates are replicated per grouping set.
    Variance is computed around each resulting group's mean to avoid catastrophic cancellation.
    """
    value_expr = quote(value)
    base_stats = summarize(
        df,
        keys,
        _n=f"count({value_expr})",
        _mean=statistics.mean(value_expr),
        _ss=f"nvl({sample_variance(value_expr)}, 0) * (count({value_expr}) - 1)",
    )
    expanded = with_sql_columns(
        materialize(base_stats), left_out=f"explode({array(range(2 ** len(keys)))})"
    )
    masked_keys = {
        key: f"IF(bit_get(left_out, {bit}) = 0, {quote(key)}, NULL)"
        for bit, key in enumerate(reversed(keys))
    }
    partial_stats = with_sql_columns(expanded, **masked_keys)
    group_keys = [*keys, "left_out"]
    pooled_mean = (
        "IF(min(_mean) = max(_mean), min(_mean), try_divide(sum(_n * _mean), sum(_n)))"
    )
    means = materialize(summarize(partial_stats, group_keys, _pooled=pooled_mean))
    sum_of_squares = "sum(_ss + _n * (_mean - _pooled) * (_mean - _pooled))"
    return summarize(
        lookup_join(partial_stats, means, group_keys),
        group_keys,
        value_count="sum(_n)",
        mean="max(_pooled)",
        std_dev=f"sqrt(try_divide({sum_of_squares}, sum(_n) - 1))",
    )


def contrast(
    df: DataFrame, flag: str, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compare rows where ``flag`` is 1 with rows where it is 0.

    Returns both counts and means, the ``difference`` in means, that difference as a ``percent`` of
    the unflagged mean, and its ``std_error`` assuming unequal variances. Statistics that are
    undefined because either sample is empty are null.
    """
    aggregates = {}
    for cohort, flag_value in (("flagged", 1), ("other", 0)):
        cohort_value = f"IF({quote(flag)} = {flag_value}, {quote(value)}, NULL)"
        aggregates[f"{cohort}_count"] = f"count({cohort_value})"
        aggregates[f"{cohort}_mean"] = f"avg({cohort_value})"
        aggregates[f"_{cohort}_variance"] = (
            f"try_divide({sample_variance(cohort_value)}, count({cohort_value}))"
        )
    return with_sql_columns(
        summarize(df, keys, **aggregates),
        difference="flagged_mean - other_mean",
        percent="try_divide(100 * (flagged_mean - other_mean), other_mean)",
        std_error="sqrt(_flagged_variance + _other_variance)",
    ).drop("_flagged_variance", "_other_variance")


def matched_contrast(
    df: DataFrame, flag: str, value: str, strata: Sequence[str]
) -> DataFrame:
    """Compare each row flagged 1 with the mean of the rows flagged 0 in the same stratum.

    Null stratum keys never match. Strata are aggregated to counts and means, avoiding a self-join.
    """
    keys_not_null = " AND ".join(f"{quote(column)} IS NOT NULL" for column in strata)
    stratum_stats = with_sql_columns(
        contrast(df, flag, value, strata),
        matched=f"IF({keys_not_null} AND other_count > 0, flagged_count, 0)",
    )
    totals = summarize(
        stratum_stats,
        matched_count="coalesce(sum(matched), 0)",
        unmatched_count="coalesce(sum(flagged_count - matched), 0)",
        flagged_mean="try_divide(sum(matched * flagged_mean), sum(matched))",
        peer_mean="try_divide(sum(matched * other_mean), sum(matched))",
    )
    return with_sql_columns(totals, difference="flagged_mean - peer_mean")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column: missing, zero and exact distinct counts, range and moments.

    A single scan computes value frequencies, and all statistics are derived from those.
    """
    values = with_sql_columns(stack_columns(df, columns), value="nanvl(value, NULL)")
    counts = materialize(summarize(values, ["slot", "value"], rows="count(*)"))
    non_null_count = "nvl(sum(rows) FILTER (WHERE value IS NOT NULL), 0)"
    mean_expr = f"IF(count(value) = 1, min(value), try_divide(sum(rows * value), {non_null_count}))"
    means = summarize(counts, ["slot"], mean=mean_expr)
    profile = summarize(
        counts.join(F.broadcast(means), "slot"),
        ["slot"],
        missing_count=f"sum(rows) - {non_null_count}",
        value_count=non_null_count,
        zero_count="sum(IF(value = 0, rows, 0))",
        distinct_count="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="max(mean)",
        std_dev=f"sqrt(try_divide(sum(rows * (value - mean) * (value - mean)), {non_null_count} - 1))",
    )
    count_columns = [name for name in profile.columns if name.endswith("_count")]
    full_profile = fill_missing_slots(profile, len(columns)).fillna(0, count_columns)
    return full_profile.selectExpr(
        f"{slot_name(columns)} AS column_name", "* EXCEPT (slot)"
    )


def fill_missing_slots(df: DataFrame, num_slots: int) -> DataFrame:
    """Add a row of nulls for each missing ``slot``. The input must have at most one row per slot."""
    all_slots = df.sparkSession.range(0, num_slots, 1, 1).selectExpr("int(id) AS slot")
    return all_slots.join(F.broadcast(df), "slot", "left")


def _stats_aggregates(value: str) -> dict[str, str]:
    return {
        "value_count": f"count({value})",
        "mean": f"avg({value})",
        "std_dev": sample_std_dev(value),
    }
