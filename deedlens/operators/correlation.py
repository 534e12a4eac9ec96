"""Correlation operators. Results are null with fewer than two rows or a constant variable."""

from collections.abc import Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Row

from deedlens.functions import statistics
from deedlens.functions.sql import (
    array,
    with_sql_columns,
    double,
    over,
    quote,
    summarize,
    text,
)
from deedlens.functions.statistics import clamp_correlation
from deedlens.operators.joins import lookup_join
from deedlens.operators.moments import (
    CORRELATION,
    all_pair_moments,
    moment_aggregates,
    target_moments,
)
from deedlens.operators.ordering import with_running_total
from deedlens.operators.quantiles import drop_missing, ranked_values
from deedlens.operators.reshape import slot_name, stack_columns
from deedlens.operators.scatter import recentre
from deedlens.operators.summaries import fill_missing_slots
from deedlens.sources.tables import from_rows

# A value's average rank minus the overall mean rank. Requires the running total columns.
_CENTRED_RANK = "(2 * weight_before + weight - weight_total) / 2"

# The count, and the sums of a feature x, the target y, their squares and their product.
_SUMS = ("n", "x", "y", "xx", "yy", "xy")

# Uncentred sums are accepted if subtracting the mean loses at most three digits to cancellation.
_MAX_CANCELLED = 0.999


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the Pearson ``correlation`` and ``pair_count`` of complete pairs."""
    pairs_df = drop_missing(drop_missing(df, x), y)
    correlation_sql = statistics.correlation(quote(x), quote(y))
    return summarize(pairs_df, pair_count="count(*)", correlation=correlation_sql)


def correlations(
    df: DataFrame, target: str, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation of each ``feature`` with the target.

    Without keys, every feature gets a row. With keys, each group gets one row per feature that
    has at least one complete pair in that group.
    """
    moments_df = target_moments(df, target, features, keys)
    if not keys:
        slot_sql = f"int(array_position({array(map(text, features))}, feature) - 1)"
        filled_df = fill_missing_slots(
            with_sql_columns(moments_df, slot=slot_sql), len(features)
        )
        moments_df = with_sql_columns(
            filled_df, feature=slot_name(features), n="nvl(n, 0)"
        )
    return moments_df.selectExpr(
        *map(quote, keys), "feature", "n AS pair_count", f"{CORRELATION} AS correlation"
    )


def dense_correlations(
    df: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Compute ungrouped ``correlations`` for data without nulls or NaN, in roughly one scan.

    The first pass computes uncentred sums. Features whose variance is small enough to cause
    catastrophic cancellation, such as latitude, are centred and summed again. The second pass
    reads only those features and the target.
    """

    def collect_sums(offsets: DataFrame, names: Sequence[str]) -> dict[str, Row]:
        return {
            names[row.slot]: row for row in _power_sums(offsets, len(names)).collect()
        }

    def loses_precision(row: Row) -> bool:
        sums = ((row.x, row.xx), (row.y, row.yy)) if row.n else ()
        return any(
            total * total / row.n > _MAX_CANCELLED * sum_sq for total, sum_sq in sums
        )

    columns = (
        f"double({quote(name)}) AS _d{i}" for i, name in enumerate([target, *features])
    )
    feature_sums = collect_sums(df.selectExpr(*columns), features)
    if unstable := [
        feature for feature in features if loses_precision(feature_sums[feature])
    ]:
        feature_sums |= collect_sums(recentre(df, [target, *unstable]), unstable)
    rows = [
        (feature, *(feature_sums[feature][name] for name in _SUMS))
        for feature in features
    ]
    schema = (
        "feature string, n bigint, x double, y double, xx double, yy double, xy double"
    )
    return from_rows(df.sparkSession, rows, schema).selectExpr(
        "feature", "n AS pair_count", f"{_correlation_from_sums(*_SUMS)} AS correlation"
    )


def subset_correlations(
    df: DataFrame, target: str, features: Sequence[str], condition: str
) -> DataFrame:
    """Compute ``dense_correlations`` for all rows and for an SQL-filtered subset in one scan."""
    flagged_df = with_sql_columns(df, _inside=condition)
    offsets = recentre(
        flagged_df, [target, *features], ["_inside"], preferably="_inside"
    )
    subset_sums = [f"sum({name}) FILTER (WHERE _inside)" for name in _SUMS]
    correlations_df = summarize(
        _power_sums(offsets, len(features), ["_inside"]),
        ["slot"],
        subset_count=subset_sums[0],
        correlation=_correlation_from_sums(*(f"sum({name})" for name in _SUMS)),
        subset_correlation=_correlation_from_sums(*subset_sums),
    )
    filled_df = fill_missing_slots(correlations_df, len(features)).fillna(
        0, ["subset_count"]
    )
    return filled_df.selectExpr(f"{slot_name(features)} AS feature", "* EXCEPT (slot)")


def rank_features(
    scores_df: DataFrame, decimals: int = 9, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` by signed correlation, descending with nulls last, breaking ties by name.

    Correlations are rounded first so that floating-point summation order can't break a tie. Each
    window partition holds one row per feature, regardless of the source table's size.
    """
    # lower() would load Unicode case tables, which takes each JVM longer than the whole ranking.
    lowercase_name = f"translate(feature, '{ascii_uppercase}', '{ascii_lowercase}')"
    order_sql = (
        f"round(correlation, {decimals}) DESC NULLS LAST, {lowercase_name}, feature"
    )
    return with_sql_columns(scores_df, position=f"row_number() {over(keys, order_sql)}")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every column pair, dropping missing values pairwise."""
    columns_a, columns_b = zip(*combinations(columns, 2))
    return fill_missing_slots(all_pair_moments(df, columns), len(columns_a)).selectExpr(
        f"{slot_name(columns_a)} AS column_a",
        f"{slot_name(columns_b)} AS column_b",
        "coalesce(n, 0) AS pair_count",
        f"{CORRELATION} AS correlation",
    )


def rank_correlations(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Compute each feature's Spearman correlation with the target. Assumes no missing values.

    Only the target's ranks are joined to the input. Rows with the same feature value share a rank,
    so it is enough to sum the target ranks per distinct value and then rank those values.
    """
    ranks_df = ranked_values(df, target).selectExpr(
        quote(target), f"{_CENTRED_RANK} AS _rank"
    )
    long_df = stack_columns(
        lookup_join(df, ranks_df, [target], "inner"), features, ["_rank"]
    )
    per_value_df = summarize(
        long_df,
        ["slot", "value"],
        weight="count(*)",
        ranks="sum(_rank)",
        ss="sum(_rank * _rank)",
    )
    ranked_df = with_sql_columns(
        with_running_total(per_value_df, ["slot"], "value", "weight"), own=_CENTRED_RANK
    )
    ratio_sql = (
        "try_divide(sum(own * ranks), sqrt(sum(weight * own * own)) * sqrt(sum(ss)))"
    )
    per_feature_df = summarize(
        ranked_df, ["slot"], correlation=clamp_correlation(ratio_sql)
    )
    return fill_missing_slots(per_feature_df, len(features)).selectExpr(
        f"{slot_name(features)} AS feature", "correlation"
    )


def category_correlations(
    df: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Compute the target's point-biserial correlation with each integer category, including null.

    No one-hot encoding is needed: the coefficient is derived from each category's count and mean.
    """
    valid_df = drop_missing(df, target)
    overall = summarize(
        valid_df, n="count(*)", **moment_aggregates(quote(target))
    ).first()
    categories_df = summarize(
        stack_columns(valid_df, features, [target], "int"),
        ["slot", "value"],
        n="count(*)",
        mean=f"avg({quote(target)})",
    )
    denominator_sql = (
        f"sqrt({double(overall.ss_y)} * ({overall.n} - n) / n / {overall.n})"
    )
    ratio_sql = f"try_divide(mean - {double(overall.mean_y)}, {denominator_sql})"
    return categories_df.selectExpr(
        f"{slot_name(features)} AS feature",
        "value AS category",
        "n AS value_count",
        "mean",
        f"{clamp_correlation(ratio_sql)} AS correlation",
    )


def _power_sums(
    offsets: DataFrame, features: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``_SUMS`` per group and feature ``slot``. Expects ``recentre`` column names."""
    sums_sql = array(
        f"struct(sum(_d{i}) AS x, sum(_d{i} * _d{i}) AS xx, sum(_d{i} * _d0) AS xy)"
        for i in range(1, features + 1)
    )
    wide_df = summarize(
        offsets, keys, n="count(*)", y="sum(_d0)", yy="sum(_d0 * _d0)", sums=sums_sql
    )
    return wide_df.selectExpr("*", "posexplode(sums) AS (slot, own)").select(
        "*", "own.*"
    )


def _correlation_from_sums(n: str, x: str, y: str, xx: str, yy: str, xy: str) -> str:
    # A constant column is centred on its own value, so its offsets and variance are exactly zero.
    denominator_sql = f"sqrt({xx} - {x} * {x} / {n}) * sqrt({yy} - {y} * {y} / {n})"
    return clamp_correlation(
        f"nanvl(try_divide({xy} - {x} * {y} / {n}, {denominator_sql}), NULL)"
    )
