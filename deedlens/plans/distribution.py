"""Price and feature distributions: quantiles, tails and outliers."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import array, with_sql_columns
from deedlens.operators.clipping import clip_outliers
from deedlens.operators.quantiles import approximate_quantiles, exact_quantiles
from deedlens.operators.reshape import slot_name, stack_columns
from deedlens.operators.summaries import contrast, fill_missing_slots, group_stats
from deedlens.operators.tails import filter_outside_bounds, tails
from deedlens.plans.preparation import priced
from deedlens.schema import FEATURES, MIN_MARKET_PRICE
from deedlens.sources.tables import read_sales

PERCENTILES = (1, 25, 50, 75, 99)
SUMMARY_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Prices this high are rare enough to review manually for an accidental extra digit.
HIGH_PRICE_THRESHOLD = 3_000_000

_SALE_OUTPUT_COLUMNS = ("sale_id", "house_id", "zipcode", "price")


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1%, 50% and 99% price quantiles."""
    return exact_quantiles(read_sales(spark, data_dir), "price", SUMMARY_QUANTILES)


def extreme_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return individual sales in the bottom and top 1% by price, using exact quantiles."""
    return tails(read_sales(spark, data_dir).select(*_SALE_OUTPUT_COLUMNS), "price")


def prices_to_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced at or beyond the fixed plausibility bounds."""
    sales = read_sales(spark, data_dir).select(*_SALE_OUTPUT_COLUMNS)
    return filter_outside_bounds(sales, "price", MIN_MARKET_PRICE, HIGH_PRICE_THRESHOLD)


def grade_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of prices per building grade."""
    stats = group_stats(read_sales(spark, data_dir), ["grade"], "price")
    return stats.toDF("grade", "sale_count", "avg_price", "price_std_dev")


def waterfront_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in mean price between waterfront and non-waterfront houses."""
    return contrast(read_sales(spark, data_dir), "waterfront", "price")


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail thresholds and quartiles of price and each feature (rank error 0.0001)."""
    columns = ["price", *FEATURES]
    probabilities = {f"p{percentile}": percentile / 100 for percentile in PERCENTILES}
    stacked = stack_columns(read_sales(spark, data_dir), columns)
    quantiles = fill_missing_slots(
        approximate_quantiles(stacked, "value", probabilities, ["slot"]), len(columns)
    )
    return quantiles.selectExpr(
        "*", f"posexplode({array(PERCENTILES)}) AS (place, percent)"
    ).selectExpr(
        f"{slot_name(columns)} AS column_name",
        "percent",
        "nvl(value_count, 0) AS value_count",
        f"{array(probabilities)}[place] AS quantile_value",
    )


def price_per_sqft_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail price per square foot by zipcode (rank error 0.0001)."""
    sales = priced(read_sales(spark, data_dir)).filter("sqft_living > 0")
    sqft_prices = with_sql_columns(sales, rate="price / sqft_living")
    quantiles = approximate_quantiles(
        sqft_prices, "rate", SUMMARY_QUANTILES, ["zipcode"]
    )
    return quantiles.withColumnRenamed("value_count", "sale_count")


def clipped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per zipcode after up to 20 iterations of 3-sigma clipping."""
    clipped = clip_outliers(read_sales(spark, data_dir), ["zipcode"], "price")
    return clipped.withColumnsRenamed(
        {"passes": "rounds", "mean": "avg_price", "std_dev": "price_std_dev"}
    )
