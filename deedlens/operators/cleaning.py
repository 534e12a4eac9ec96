"""Column selection, row flagging, missing value imputation and scaling."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from deedlens.functions.sql import array, with_sql_columns, double, quote, summarize
from deedlens.operators.joins import lookup_join
from deedlens.operators.quantiles import (
    exact_quantiles_with_overall,
    quantile_aggregate,
    ranked_values,
)
from deedlens.operators.reshape import stack_columns
from deedlens.operators.tails import HIGH_TAIL, LOW_TAIL
from deedlens.scratch import materialize


def numeric_columns(
    df: DataFrame,
    exclude: Collection[str] = (),
    types: Collection[str] = ("int", "double"),
) -> list[str]:
    """Return the columns of the given types. The default excludes bigint, which holds IDs."""
    return [
        name
        for name, sql_type in df.dtypes
        if sql_type in types and name not in exclude
    ]


def drop_null(df: DataFrame, column: str) -> DataFrame:
    """Drop the rows in which a column is null. Unlike ``dropna``, this keeps NaN."""
    return df.filter(f"{quote(column)} IS NOT NULL")


def flag(df: DataFrame, name: str, condition: str) -> DataFrame:
    """Add a column that is 1 where an SQL condition is true, and 0 where it is false or null."""
    return with_sql_columns(df, **{name: f"IF({condition}, 1, 0)"})


def fill_constant(
    df: DataFrame, value: float = 0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN in numeric columns. Data types and all other columns are unchanged."""
    return df.fillna(
        value, None if columns is None else [quote(column) for column in columns]
    )


def fill_from_aggregate(df: DataFrame, column: str, agg_expr: str) -> DataFrame:
    """Impute a numeric column with an SQL aggregate over all rows, unless the aggregate is null.

    The aggregate is evaluated eagerly and inlined as a literal, so later actions don't recompute it.
    """
    value = df.selectExpr(agg_expr).first()[0]
    return df if value is None else fill_constant(df, value, [column])


def fill_from_group_median(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the group's lower median, falling back to the overall lower median.

    Rows with a null key belong to no group. ``filled_count`` is the number of values imputed per row.
    """
    stacked = stack_columns(df, columns, [key])
    medians = exact_quantiles_with_overall(
        stacked, "value", {"median": 0.5}, key, within=["slot"]
    )
    median_columns = [f"_median_{slot}" for slot in range(len(columns))]
    pivot_exprs = {
        name: f"max(IF(slot = {slot}, median, NULL))"
        for slot, name in enumerate(median_columns)
    }
    medians = materialize(summarize(medians, [key], **pivot_exprs))
    overall_medians = medians.filter(f"{quote(key)} IS NULL").first() or dict.fromkeys(
        median_columns
    )

    types = dict(df.dtypes)
    fill_exprs = {
        column: f"CAST(coalesce({name}, {double(overall_medians[name])}) AS {types[column]})"
        for column, name in zip(columns, median_columns)
    }
    imputed_flags = [
        f"int({quote(name)} IS NULL AND {expr} IS NOT NULL)"
        for name, expr in fill_exprs.items()
    ]
    with_filled_count = with_sql_columns(
        lookup_join(df, medians, [key]), filled_count=" + ".join(imputed_flags)
    )
    imputed_exprs = {
        column: f"coalesce({quote(column)}, {expr})"
        for column, expr in fill_exprs.items()
    }
    return with_sql_columns(with_filled_count, **imputed_exprs).drop(*median_columns)


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    lower_quantile: float = LOW_TAIL,
    upper_quantile: float = HIGH_TAIL,
) -> DataFrame:
    """Add ``z_<column>``: the z-score of the value after winsorizing at two exact quantiles.

    Nulls stay null, and a column that is constant after capping scores 0. The bounds, means and
    standard deviations are all derived from a single pass that counts distinct values.
    """
    ranked = ranked_values(stack_columns(df, columns), "value", ["slot"])
    bound_exprs = {
        "floor": quantile_aggregate("value", lower_quantile),
        "ceiling": quantile_aggregate("value", upper_quantile),
    }
    bounds_by_slot = {
        slot: bounds
        for slot, *bounds in summarize(ranked, ["slot"], **bound_exprs).collect()
    }
    bounds = [bounds_by_slot.get(slot, (None, None)) for slot in range(len(columns))]

    # Subtract the lower bound before summing to avoid precision loss from a large common offset.
    lower_expr, upper_expr = (
        f"{array(map(double, side))}[slot]" for side in zip(*bounds)
    )
    shifted_expr = (
        f"(least(greatest(value, {lower_expr}), {upper_expr}) - {lower_expr})"
    )
    power_sum_exprs = {
        f"power_{power}": f"sum(weight * pow({shifted_expr}, {power}))"
        for power in range(3)
    }
    power_sums = {
        slot: sums
        for slot, *sums in summarize(ranked, ["slot"], **power_sum_exprs).collect()
    }

    z_score_exprs = {}
    for slot, (column, (lower, upper)) in enumerate(zip(columns, bounds)):
        score_expr = "0D"
        if lower != upper:
            count, total, sum_squares = power_sums[slot]
            std_dev = math.sqrt((sum_squares - total * total / count) / (count - 1))
            capped_expr = (
                f"least(greatest({quote(column)}, {double(lower)}), {double(upper)})"
            )
            score_expr = (
                f"({capped_expr} - {double(lower + total / count)}) / {double(std_dev)}"
            )
        z_score_exprs[f"z_{column}"] = (
            f"IF(nanvl({quote(column)}, NULL) IS NULL, NULL, {score_expr})"
        )
    return with_sql_columns(df, **z_score_exprs)
