"""Trend, spike and rate-of-change analysis for series with one row per key and axis value.

Inputs are pre-aggregated, so window partitions are bounded by the axis length regardless of the
number of source rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedlens.functions.sql import with_sql_columns, over, quote, summarize
from deedlens.functions.statistics import correlation


def linear_trend(
    points: DataFrame, keys: Sequence[str], axis: str, value: str
) -> DataFrame:
    """Return each series' size, axis range, least-squares ``slope`` and ``correlation`` with the axis."""
    x, y = quote(axis), quote(value)
    return summarize(
        points,
        keys,
        point_count="count(*)",
        first_step=f"min({x})",
        last_step=f"max({x})",
        slope=f"IF(count(*) > 1 AND min({y}) = max({y}), 0D, regr_slope({y}, {x}))",
        correlation=correlation(x, y),
    )


def with_neighbour_median(
    points: DataFrame, keys: Sequence[str], axis: str, value: str, radius: int
) -> DataFrame:
    """Add the ``neighbour_count`` and lower median (``baseline``) of other points within ``radius``."""

    def collect_over_frame(frame: str) -> str:
        window = over(keys, f"bigint({quote(axis)})", f"RANGE BETWEEN {frame}")
        return f"collect_list({quote(value)}) {window}"

    preceding = collect_over_frame(f"{radius} PRECEDING AND 1 PRECEDING")
    following = collect_over_frame(f"1 FOLLOWING AND {radius} FOLLOWING")
    return with_sql_columns(
        with_sql_columns(
            points, _others=f"sort_array(concat({preceding}, {following}))"
        ),
        neighbour_count="size(_others)",
        baseline="get(_others, int((size(_others) - 1) DIV 2))",
    ).drop("_others")


def with_rate_of_change(
    points: DataFrame, keys: Sequence[str], axis: str, value: str
) -> DataFrame:
    """Add ``gain``: the change in value from the previous point, per unit of the axis."""
    x, y = quote(axis), quote(value)
    window = over(keys, x)
    return with_sql_columns(
        points, gain=f"({y} - lag({y}) {window}) / ({x} - lag({x}) {window})"
    )


def consecutive_pairs(
    points: DataFrame, keys: Sequence[str], axis: str, columns: Sequence[str]
) -> DataFrame:
    """Pair consecutive points, suffixing the axis and columns with ``_before`` and ``_after``."""
    window = over(keys, quote(axis))
    pair_exprs = []
    for column in [axis, *columns]:
        pair_exprs.append(
            f"lag({quote(column)}) {window} AS {quote(column + '_before')}"
        )
        pair_exprs.append(f"{quote(column)} AS {quote(column + '_after')}")
    pairs = points.selectExpr(*map(quote, keys), *pair_exprs)
    return pairs.filter(f"{quote(axis + '_before')} IS NOT NULL")
