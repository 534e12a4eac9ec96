"""Hedonic model jobs: backtesting, prediction intervals, price typos and renovation gains."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import with_sql_columns, double, summarize
from deedlens.models.hedonic import TERMS, HedonicModel
from deedlens.operators.joins import lookup_join
from deedlens.operators.quantiles import exact_quantiles_with_overall
from deedlens.operators.summaries import group_mean
from deedlens.plans.preparation import RENOVATED_CONDITION, filter_market_sales
from deedlens.scratch import materialize
from deedlens.sources.tables import from_rows, read_sales, read_table

log = logging.getLogger(__name__)

BACKTEST_FROM = date(2015, 1, 1)

# Hold out the last days of each month so training and test sales cover the same market conditions.
HOLDOUT_CONDITION = "day(sale_date) >= 25"
INTERVAL_QUANTILES = {"low": 0.1, "high": 0.9}
SUSPECT_FACTOR = 5

# Houses missing one of the strongest predictors get a separate interval. Each group's interval is
# shrunk towards the overall interval, using _INTERVAL_SHRINKAGE as a pseudocount.
_MISSING_ZIPCODE_OR_GRADE = "zipcode IS NULL OR grade IS NULL"
_INTERVAL_SHRINKAGE = 20

# Interaction terms let the renovation premium vary with the house's age, size and condition.
_RENOVATION_TERMS = {
    **TERMS,
    "x_renovated_built": f"{TERMS['x_renovated']} * (yr_built - 1950D)",
    "x_renovated_size": f"{TERMS['x_renovated']} * ({TERMS['x_size']} - ln(1800))",
    "x_renovated_condition": f"{TERMS['x_renovated']} * (condition - 3D)",
}


def backtest(
    spark: SparkSession, data_dir: str, test_from: date = BACKTEST_FROM
) -> DataFrame:
    """Train on sales before ``test_from``, predict the rest, and log model and baseline errors.

    The baseline is the zipcode's mean training price, falling back to the overall mean.
    """
    sales = filter_market_sales(read_sales(spark, data_dir), "sale_date")
    is_test = f"sale_date >= DATE '{test_from.isoformat()}'"
    train_df = sales.filter(f"NOT {is_test}")
    model = HedonicModel.train(train_df)
    if model is None:
        sale_ddl = "sale_id bigint, zipcode int, price double"
        return from_rows(
            spark, [], f"{sale_ddl}, baseline_price double, predicted_price double"
        )

    means = materialize(group_mean(train_df, ["zipcode"], "price", "zipcode_mean", "n"))
    fallback = means.selectExpr("sum(n * zipcode_mean) / sum(n)").first()[0]
    predictions = lookup_join(
        model.predict(sales.filter(is_test), "predicted_price"), means, ["zipcode"]
    )
    baseline = f"nvl(IF(zipcode IS NULL, NULL, zipcode_mean), {double(fallback)}) AS baseline_price"
    results = predictions.selectExpr(
        "sale_id", "zipcode", "price", baseline, "predicted_price"
    )
    results = materialize(results)
    errors = summarize(
        results,
        model="avg(abs(ln(predicted_price / price)))",
        baseline="avg(abs(ln(baseline_price / price)))",
    ).first()
    log.info(
        "mean absolute log error: model %s, baseline %s", errors.model, errors.baseline
    )
    return results


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80% prediction interval for the price of each holdout sale.

    The bounds are the prediction times the 10% and 90% quantiles of the actual-to-predicted price
    ratio in the training set. The ratios use leave-one-out zipcode effects to mimic test sales;
    otherwise zipcodes with few sales would get intervals that are too narrow.
    """
    sales = with_sql_columns(
        filter_market_sales(read_sales(spark, data_dir), "sale_date"),
        vague=_MISSING_ZIPCODE_OR_GRADE,
    )
    train_df = sales.filter(f"NOT {HOLDOUT_CONDITION}")
    model = HedonicModel.train(train_df)
    if model is None:
        sale_ddl = "sale_id bigint, price double"
        return from_rows(spark, [], f"{sale_ddl}, low_price double, high_price double")

    # Round the log residuals to 0.01% to keep their cardinality low at any data volume.
    residuals = with_sql_columns(
        model.left_out_errors(train_df, "miss"), miss="rint(miss * 1e4) / 1e4"
    )
    rows = exact_quantiles_with_overall(
        residuals, "miss", INTERVAL_QUANTILES, "vague"
    ).collect()
    quantiles_by_group = {row.vague: row for row in rows}

    def bound_sql(has_missing_features: bool, bound: str) -> str:
        overall = quantiles_by_group[None]
        group = quantiles_by_group.get(has_missing_features, overall)
        weight = group.value_count / (group.value_count + _INTERVAL_SHRINKAGE)
        return double(weight * group[bound] + (1 - weight) * overall[bound])

    bound_exprs = [
        f"expected * exp(IF(vague, {bound_sql(True, bound)}, {bound_sql(False, bound)})) AS {bound}_price"
        for bound in INTERVAL_QUANTILES
    ]
    predictions = model.predict(sales.filter(HOLDOUT_CONDITION), "expected")
    return predictions.selectExpr("sale_id", "price", *bound_exprs)


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market sales whose price appears to have an extra or missing digit.

    These prices differ from the prediction by a factor of at least five. ``likely_price`` is the
    price scaled by the power of ten that brings it closest to the prediction.
    """
    sales = filter_market_sales(read_sales(spark, data_dir))
    if model := HedonicModel.train(sales):
        predictions = model.predict(sales, "expected_price")
    else:
        predictions = with_sql_columns(sales, expected_price=double(None))
    log_ratio = "log10(price / expected_price)"
    return predictions.filter(
        f"abs({log_ratio}) >= log10({SUSPECT_FACTOR})"
    ).selectExpr(
        "sale_id",
        "zipcode",
        "price",
        "expected_price",
        f"price / pow(10, round({log_ratio})) AS likely_price",
    )


def renovation_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the renovation premium for each listing with no recorded renovation.

    Each house is scored twice: as is and as if renovated. The model compares renovated sales with
    comparable sales in the same zipcode and quarter, so the gain is an observed market premium,
    not a guaranteed return, and excludes renovation costs. Estimates are null if the build year is
    unknown, or if the training data doesn't include both renovated and unrenovated houses.
    """
    sales = read_sales(spark, data_dir).filter(
        "yr_renovated IS NOT NULL AND yr_built IS NOT NULL"
    )
    model = HedonicModel.train(sales, _RENOVATION_TERMS)
    listings = read_table(spark, data_dir, "house_listings").filter(
        f"({RENOVATED_CONDITION}) IS NOT TRUE"
    )

    if model and model.training.varies[model.training.columns.index("x_renovated")]:
        as_is = model.predict(
            with_sql_columns(listings, yr_renovated="yr_built"), "as_is", "listed_on"
        )
        renovated = with_sql_columns(as_is, yr_renovated="yr_built + 1L")
        predictions = model.predict(renovated, "renovated", "listed_on")
    else:
        predictions = with_sql_columns(
            listings, as_is=double(None), renovated=double(None)
        )
    return predictions.selectExpr(
        "listing_id",
        "zipcode",
        "asking_price",
        "IF(yr_built IS NULL, NULL, as_is) AS price_as_is",
        "IF(yr_built IS NULL, NULL, renovated) AS price_renovated",
    ).selectExpr(
        "*",
        "price_renovated - price_as_is AS gain",
        "100 * (price_renovated / price_as_is - 1) AS gain_percent",
    )
