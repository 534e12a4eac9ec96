"""Feature correlations with price. Unless noted, sales are first cleaned by ``prepare_sales``."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import double
from deedlens.operators import correlation
from deedlens.operators.cleaning import fill_constant, numeric_columns
from deedlens.operators.effects import quantile_bin_means
from deedlens.operators.tails import tail_bounds
from deedlens.plans.preparation import (
    RANKED_FEATURES,
    prepare_sales,
    priced,
    with_renovation_flag,
)
from deedlens.plans.publishing import publish
from deedlens.schema import FEATURES
from deedlens.sources.tables import from_rows, read_sales, read_table

NUM_TOP_FEATURES = 5
CATEGORICAL_COLUMNS = ("zipcode", "grade", "condition", "view", "waterfront")


def ranking(prepared: DataFrame) -> DataFrame:
    """Rank the int and double columns, returning ``Feature``, ``Correlation`` and ``position``."""
    features = numeric_columns(prepared, exclude=["price"])
    ranked = correlation.rank_features(
        correlation.dense_correlations(prepared, "price", features)
    )
    return ranked.selectExpr(
        "feature AS Feature", "correlation AS Correlation", "position"
    )


def select_top_features(ranked: DataFrame, k: int = NUM_TOP_FEATURES) -> DataFrame:
    """Return the top ``k`` ranked features, excluding those with a null correlation."""
    return ranked.filter(f"position <= {k} AND correlation IS NOT NULL")


def write_ranking(
    prepared: DataFrame, root: str | None, k: int = NUM_TOP_FEATURES
) -> DataFrame:
    """Write the ranking to ``q4.csv`` ordered by position, and log the top ``k`` rows."""
    written = publish(
        ranking(prepared),
        root,
        "q4.csv",
        shown=k,
        order_by=["position"],
        columns=["Feature", "Correlation"],
    )
    return correlation.rank_features(written)


def ranked_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = NUM_TOP_FEATURES,
) -> DataFrame:
    """Rank all numeric features by correlation with price and write them to ``q4.csv``.

    The top ``k`` rows are logged.
    """
    sales = read_table(spark, data_dir, "house_sales", declared=False)
    return write_ranking(prepare_sales(sales), work_dir, k)


def top_features(
    spark: SparkSession, data_dir: str, k: int = NUM_TOP_FEATURES
) -> DataFrame:
    """Return the ``k`` features most correlated with price (five by default)."""
    return select_top_features(ranking(_read_prepared_sales(spark, data_dir)), k)


def ranking_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the ranking into memory, one row per feature, for reuse without another scan."""
    ranked = ranking(_read_prepared_sales(spark, data_dir))
    return from_rows(spark, ranked.collect(), ranked.schema)


def size_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate living area with price, using the raw sales that have both values."""
    return correlation.pearson(read_sales(spark, data_dir), "sqft_living", "price")


def unfilled_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with price, skipping missing values instead of imputing 0."""
    return correlation.correlations(read_sales(spark, data_dir), "price", FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the raw numeric columns to find redundant features."""
    return correlation.correlation_matrix(
        read_sales(spark, data_dir), ["price", *FEATURES]
    )


def drivers_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features most correlated with price within each zipcode."""
    features = [feature for feature in RANKED_FEATURES if feature != "zipcode"]
    sales = fill_constant(
        with_renovation_flag(read_sales(spark, data_dir)), 0, features
    )
    scores = correlation.correlations(sales, "price", features, ["zipcode"])
    return select_top_features(
        correlation.rank_features(scores, 6, ["zipcode"])
    ).selectExpr(
        "zipcode", "position", "feature", "correlation", "pair_count AS sale_count"
    )


def drivers_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Spearman correlation with price, which is robust to outliers."""
    scores = correlation.rank_correlations(
        _read_prepared_sales(spark, data_dir), "price", RANKED_FEATURES
    )
    return scores.withColumnRenamed("correlation", "rank_correlation")


def drivers_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with price, before and after trimming both 1% price tails."""
    sales = read_sales(spark, data_dir)
    low, high = map(double, tail_bounds(priced(sales), "price"))
    within_bounds = f"price > {low} AND price < {high}"
    scores = correlation.subset_correlations(
        prepare_sales(sales), "price", RANKED_FEATURES, within_bounds
    )
    return scores.toDF(
        "feature", "kept_count", "full_correlation", "trimmed_correlation"
    )


def top_driver_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data of mean price per decile of each of the top five features."""
    prepared = _read_prepared_sales(spark, data_dir)
    features = [row.Feature for row in select_top_features(ranking(prepared)).collect()]
    curves = quantile_bin_means(prepared, features, "price")
    return curves.withColumnsRenamed({"value_count": "sale_count", "mean": "avg_price"})


def category_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price with a one-hot indicator for each value of the raw categorical columns."""
    scores = correlation.category_correlations(
        read_sales(spark, data_dir), "price", CATEGORICAL_COLUMNS
    )
    return scores.withColumnsRenamed({"value_count": "sale_count", "mean": "avg_price"})


def _read_prepared_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_sales(read_sales(spark, data_dir))
