"""A persisted price model for listings: a log-linear fit plus an offset per zipcode."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import with_sql_columns, double, summarize
from deedlens.models.linear import LinearFit, fit_least_squares
from deedlens.operators.joins import lookup_join
from deedlens.operators.scatter import scatter
from deedlens.plans.preparation import filter_market_sales
from deedlens.scratch import resolve_job_dir
from deedlens.sources.tables import from_rows, read_sales, read_table
from deedlens.sources.versioned import VersionedTable

PREDICTORS = ("log_size", "grade", "bathrooms", "view", "waterfront")

# ln returns null for a non-positive area, so the house's size is treated as missing.
_LOG_SIZE = "ln(sqft_living)"


def get_model_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the model table. Coefficients and offsets share it, so they are replaced together."""
    schema = "term string, zipcode int, value double"
    return VersionedTable(spark, root, schema)


def train(sales: DataFrame, model_table: VersionedTable) -> None:
    """Fit and save the model. Without a unique fit, it is saved empty and predicts null."""
    training_df = filter_market_sales(
        with_sql_columns(sales, log_price="ln(price)", log_size=_LOG_SIZE), *PREDICTORS
    )
    fit = fit_least_squares(scatter(training_df, ["log_price", *PREDICTORS]))
    coefficients = {"intercept": fit.intercept, **fit.slopes} if fit else {}
    model_df = from_rows(
        model_table.spark,
        [(term, None, coefficients[term]) for term in coefficients],
        model_table.schema,
    )
    if fit:
        with_zipcode = training_df.filter("zipcode IS NOT NULL")
        offset_expr = f"avg(log_price - {fit.sql()})"
        model_df = model_df.unionByName(
            summarize(with_zipcode, ["zipcode"], term="'offset'", value=offset_expr)
        )
    model_table.replace(model_df)


def predict_listing_prices(
    listings: DataFrame, model_table: VersionedTable
) -> DataFrame:
    """Return each listing's ``estimate`` and asking-to-estimate ratio, using only the saved model."""
    model_df = model_table.read()
    coefficients = dict(
        model_df.filter("term != 'offset'").select("term", "value").collect()
    )
    log_price_expr = (
        LinearFit(coefficients.pop("intercept"), coefficients).sql()
        if coefficients
        else double(None)
    )
    offsets = model_df.filter("term = 'offset'").selectExpr(
        "zipcode", "value AS zipcode_offset"
    )
    features = lookup_join(
        with_sql_columns(listings, log_size=_LOG_SIZE), offsets, ["zipcode"]
    )
    predictions = with_sql_columns(
        features, estimate=f"exp({log_price_expr} + nvl(zipcode_offset, 0))"
    )
    ratio_expr = "try_divide(asking_price, estimate) AS asking_ratio"
    return predictions.selectExpr("listing_id", "estimate", ratio_expr)


def listing_estimates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the model on historical sales, save it, and score the listings with the saved model."""
    model_table = get_model_table(
        spark, resolve_job_dir(spark, work_dir, "listing_model")
    )
    train(read_sales(spark, data_dir), model_table)
    return predict_listing_prices(
        read_table(spark, data_dir, "house_listings"), model_table
    )
