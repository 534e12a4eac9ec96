"""Assessor valuations in wide format: one row per house and one column per year, e.g. ``y2010``."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import with_sql_columns, summarize
from deedlens.operators.gaps import BACKWARD, fill_across_columns
from deedlens.operators.joins import lookup_join
from deedlens.operators.quantiles import quantile_aggregate, ranked_values
from deedlens.operators.reshape import numbered_columns, to_series
from deedlens.plans.preparation import filter_market_sales
from deedlens.sources.tables import read_sales, read_table

YEAR_PREFIX = "y"


def backfilled_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each missing yearly valuation with the house's next available one."""
    valuations = read_table(spark, data_dir, "house_valuations")
    return fill_across_columns(
        valuations, numbered_columns(valuations, YEAR_PREFIX), [BACKWARD]
    )


def valuation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the valuations to one row per house and year, including years with no valuation."""
    valuations = read_table(spark, data_dir, "house_valuations")
    keys = ["house_id", "zipcode"]
    unpivoted = to_series(valuations, keys, "valuation_year", "valuation", YEAR_PREFIX)
    return unpivoted.select("house_id", "valuation_year", "zipcode", "valuation")


def assessment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely valuations track sale prices in each zipcode.

    A market sale's ratio is the house's latest valuation as of the sale year divided by its price;
    sales where that valuation is missing or not positive are excluded. ``median_ratio`` measures
    the assessment level, and ``quartile_spread`` (interquartile range / median) the dispersion.
    """
    valuations = read_table(spark, data_dir, "house_valuations").drop("zipcode")
    year_cols = numbered_columns(valuations, YEAR_PREFIX)
    sales = filter_market_sales(read_sales(spark, data_dir), "house_id", "sale_date")
    sales = sales.select("house_id", "sale_date", "zipcode", "price")
    joined = lookup_join(sales, valuations, ["house_id"], "inner")

    as_of_exprs = [
        f"IF(year(sale_date) >= {c.removeprefix(YEAR_PREFIX)}, {c}, NULL)"
        for c in year_cols
    ]
    ratios = with_sql_columns(
        joined, ratio=f"coalesce({', '.join(reversed(as_of_exprs))}) / price"
    )
    p25, median, p75 = (
        quantile_aggregate("ratio", quantile) for quantile in (0.25, 0.5, 0.75)
    )
    return summarize(
        ranked_values(ratios.filter("ratio > 0"), "ratio", ["zipcode"]),
        ["zipcode"],
        sale_count="sum(weight)",
        median_ratio=median,
        quartile_spread=f"({p75} - {p25}) / {median}",
    )
