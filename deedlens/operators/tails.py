"""Select rows in the lower and upper tails of a column. Quantile bounds are inclusive of all ties.

The input is scanned twice, once for the bounds and once for the rows. Materialize computed
columns, such as group means, first: recomputing a floating-point sum in a different order can
change the value so that it no longer matches its own bound.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedlens.functions.sql import with_sql_columns, double, quote
from deedlens.functions.statistics import tail_label
from deedlens.operators.joins import lookup_join
from deedlens.operators.quantiles import approximate_quantiles, exact_quantiles
from deedlens.scratch import materialize

LOW_TAIL = 0.01
HIGH_TAIL = 0.99


def tail_bounds(
    df: DataFrame,
    column: str,
    low: float = LOW_TAIL,
    high: float = HIGH_TAIL,
    rank_error: float = 0,
) -> tuple[float | None, float | None]:
    """Return the column's ``low`` and ``high`` quantiles; both are None if it has no values.

    Their ranks may be off by up to ``rank_error`` times the number of values.
    """
    if not (0 <= low <= high <= 1 and 0 <= rank_error < 1):
        raise ValueError(
            "the tail shares must be in order, and with the rank error from 0 to 1"
        )
    probabilities = {"_low": low, "_high": high}
    if rank_error:
        bounds = approximate_quantiles(
            df, column, probabilities, rank_error=rank_error
        ).first()
    else:
        bounds = exact_quantiles(df, column, probabilities).first()
    return bounds["_low"], bounds["_high"]


def filter_outside_bounds(
    df: DataFrame, column: str, low: float | None, high: float | None
) -> DataFrame:
    """Keep rows at or below ``low`` or at or above ``high``. Supports predicate pushdown."""
    return df.filter(_tail_condition(column, low, high))


def tails(
    df: DataFrame,
    column: str,
    low: float = LOW_TAIL,
    high: float = HIGH_TAIL,
    rank_error: float = 0,
) -> DataFrame:
    """Return the rows in either tail, with ``tail`` set to 'low', 'high' or 'both'."""
    bounds = tail_bounds(df, column, low, high, rank_error)
    return with_sql_columns(
        filter_outside_bounds(df, column, *bounds),
        tail=tail_label(quote(column), *map(double, bounds)),
    )


def label_tails(
    df: DataFrame,
    column: str,
    low: float = LOW_TAIL,
    high: float = HIGH_TAIL,
    rank_error: float = 0,
) -> DataFrame:
    """Return all rows, with ``tail`` set as in ``tails`` or null for rows in neither tail."""
    bounds = tail_bounds(df, column, low, high, rank_error)
    label_expr = tail_label(quote(column), *map(double, bounds))
    return with_sql_columns(
        df, tail=f"IF({_tail_condition(column, *bounds)}, {label_expr}, NULL)"
    )


def tails_by_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    low: float = LOW_TAIL,
    high: float = HIGH_TAIL,
) -> DataFrame:
    """Return the rows in either tail, like ``tails``, using exact per-group bounds."""
    bounds = exact_quantiles(df, column, {"_low": low, "_high": high}, keys).drop(
        "value_count"
    )
    value = f"nanvl({quote(column)}, NULL)"
    labelled = with_sql_columns(
        lookup_join(df, materialize(bounds), keys),
        tail=tail_label(value, "_low", "_high"),
    )
    return labelled.filter("tail IS NOT NULL").drop("_low", "_high")


def _tail_condition(column: str, low: float | None, high: float | None) -> str:
    value = quote(column)
    return f"({value} <= {double(low)} OR {value} >= {double(high)}) AND NOT isnan({value})"
