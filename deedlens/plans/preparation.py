"""Definitions of priced, market and renovated sales, and the cleaned tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import summarize
from deedlens.operators import cleaning
from deedlens.operators.series import consecutive_pairs
from deedlens.schema import COMBINATION_KEYS, FEATURES, MIN_MARKET_PRICE
from deedlens.sources.tables import read_sales, read_table

RENOVATED_CONDITION = "yr_renovated > yr_built"
RANKED_FEATURES = (*FEATURES, "IsRenovated")

MEDIAN_IMPUTED_COLUMNS = ("bedrooms", "bathrooms", "sqft_living", "grade", "yr_built")
STANDARDIZED_COLUMNS = ("price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot")


def priced(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Filter to sales where the price and all ``required_columns`` are non-null."""
    return sales.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in ("price", *required_columns))
    )


def filter_market_sales(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Apply ``priced`` and exclude gifts recorded at nominal prices."""
    return priced(sales, *required_columns).filter(f"price >= {MIN_MARKET_PRICE}")


def impute_renovation_year(sales: DataFrame) -> DataFrame:
    """Filter to priced sales and impute null renovation years with their overall max build year."""
    return cleaning.fill_from_aggregate(priced(sales), "yr_renovated", "max(yr_built)")


def with_renovation_flag(sales: DataFrame) -> DataFrame:
    """Apply ``impute_renovation_year`` and add ``IsRenovated``: 1 if ``yr_renovated > yr_built``.

    A missing year therefore counts as a renovation, unless the house's build year is the latest or
    is null. ``renovation.fill_sensitivity`` measures the impact of this rule.
    """
    return cleaning.flag(
        impute_renovation_year(sales), "IsRenovated", RENOVATED_CONDITION
    )


def prepare_sales(sales: DataFrame) -> DataFrame:
    """Apply ``with_renovation_flag``, then fill the remaining numeric nulls and NaNs with 0."""
    return cleaning.fill_constant(with_renovation_flag(sales))


def build_resale_pairs(sales: DataFrame) -> DataFrame:
    """Pair consecutive market sales of each house, with the date, price and renovation year of both.

    Rows with the same house and date are aggregated into one sale, so even a heavily skewed house
    id has at most one row per day.
    """
    daily_sales = summarize(
        filter_market_sales(sales, "house_id", "sale_date").withColumnRenamed(
            "sale_date", "date"
        ),
        ["house_id", "date"],
        price="avg(price)",
        yr_renovated="max(yr_renovated)",
    )
    return consecutive_pairs(
        daily_sales, ["house_id"], "date", ["price", "yr_renovated"]
    )


def priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a non-null price."""
    return cleaning.drop_null(read_sales(spark, data_dir), "price")


def combination_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bedrooms, bathrooms, living area and price of each sale."""
    return read_sales(spark, data_dir).select(*COMBINATION_KEYS, "price")


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns whose data types qualify them as features for the price ranking."""
    sales = read_table(spark, data_dir, "house_sales", declared=False)
    return sales.select(*cleaning.numeric_columns(sales, exclude=["price"]))


def recorded_renovations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``IsRenovated`` without imputation, treating a missing year as not renovated."""
    sales = read_sales(spark, data_dir).select("sale_id", "yr_built", "yr_renovated")
    return cleaning.flag(sales, "IsRenovated", RENOVATED_CONDITION)


def filled_renovation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced sales, imputing missing renovation years with the latest build year."""
    return impute_renovation_year(read_sales(spark, data_dir))


def zero_filled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales, filling numeric nulls and NaNs with 0."""
    return cleaning.fill_constant(read_sales(spark, data_dir))


def prepared_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the price ranking: cleaned sales with the renovation flag."""
    return prepare_sales(read_sales(spark, data_dir))


def fill_from_zipcode_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing house features with the zipcode median, falling back to the global median."""
    sales = read_sales(spark, data_dir).select(
        "sale_id", "zipcode", *MEDIAN_IMPUTED_COLUMNS
    )
    return cleaning.fill_from_group_median(sales, "zipcode", MEDIAN_IMPUTED_COLUMNS)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of price and the size features after winsorizing 1% at each tail."""
    standardized = cleaning.standardize(
        priced(read_sales(spark, data_dir)), STANDARDIZED_COLUMNS
    )
    return standardized.select(
        "sale_id", *(f"z_{column}" for column in STANDARDIZED_COLUMNS)
    )
