"""Linear regressions of price: feature selection, effect sizes and per-zipcode fits."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import with_sql_columns
from deedlens.models import linear
from deedlens.operators.regression import regress_by_group
from deedlens.operators.scatter import Scatter, scatter, scatter_by_key
from deedlens.plans.preparation import (
    RANKED_FEATURES,
    filter_market_sales,
    prepare_sales,
    priced,
)
from deedlens.sources.tables import from_rows, read_sales

HEADLINE_PREDICTORS = (
    "sqft_living",
    "grade",
    "sqft_above",
    "sqft_living15",
    "bathrooms",
)
RIDGE_PREDICTORS = (
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_above",
    "sqft_basement",
    "waterfront",
    "view",
    "condition",
    "grade",
    "yr_built",
)
PENALTY_POWERS = (-3, -2, -1, 0)
SELECTED_FEATURES = 5
MIN_ZIPCODE_SALES = 30


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on five size and quality features; return coefficients and standard errors.

    The result is empty if there are too few sales or too little variation to determine the fit.
    """
    sales = priced(read_sales(spark, data_dir), *HEADLINE_PREDICTORS)
    stats = scatter(sales, ["price", *HEADLINE_PREDICTORS])
    fit, rows = linear.fit_least_squares(stats), []
    if fit and stats.varies[0] and stats.count > len(stats.columns):
        coefficients = {"intercept": fit.intercept, **fit.slopes}
        r_squared = 1 - fit.squared_error(stats) / stats.products[0, 0]
        for term, std_error in zip(
            coefficients.items(), linear.standard_errors(stats, fit)
        ):
            rows.append((*term, std_error, r_squared, stats.count))
    schema = """term string, coefficient double, std_error double, r_squared double,
                sale_count bigint"""
    return from_rows(spark, rows, schema)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five predictors of price by forward selection on a single scatter matrix."""
    stats = scatter(
        prepare_sales(read_sales(spark, data_dir)), ["price", *RANKED_FEATURES]
    )
    price_varies = stats is not None and stats.varies[0]
    selected = (
        linear.forward_selection(stats, SELECTED_FEATURES) if price_varies else []
    )
    rows = [(step, *selection) for step, selection in enumerate(selected, start=1)]
    return from_rows(spark, rows, "step int, feature string, r_squared double")


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-price RMSE for four ridge penalties with leave-one-year-out cross-validation.

    Sales are aggregated once per year; all fits and test errors are derived from those statistics.
    """
    sales = filter_market_sales(
        read_sales(spark, data_dir), "sale_date", *RIDGE_PREDICTORS
    )
    sales = with_sql_columns(sales, log_price="ln(price)", sale_year="year(sale_date)")
    stats_by_year = dict(
        sorted(
            scatter_by_key(sales, ["log_price", *RIDGE_PREDICTORS], "sale_year").items()
        )
    )

    rmse_scores = {}
    for test_year, test_stats in stats_by_year.items():
        if train_folds := [
            stats for year, stats in stats_by_year.items() if year != test_year
        ]:
            train_stats = reduce(Scatter.merge, train_folds)
            for power in PENALTY_POWERS:
                fit = linear.fit_ridge(train_stats, 10.0**power)
                rmse_scores[test_year, power] = math.sqrt(
                    fit.squared_error(test_stats) / test_stats.count
                )

    def sort_key(power: int) -> tuple[float, int]:
        return (
            sum(
                rmse
                for (_, fit_power), rmse in rmse_scores.items()
                if fit_power == power
            ),
            -power,
        )

    best_power = min(PENALTY_POWERS, key=sort_key)
    rows = [
        (test_year, power, stats_by_year[test_year].count, rmse, power == best_power)
        for (test_year, power), rmse in rmse_scores.items()
    ]
    schema = "test_year int, penalty_power int, test_count bigint, rmse double, is_best boolean"
    return from_rows(spark, rows, schema)


def zipcode_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log price on log size, grade and build year per zipcode with at least 30 sales."""
    sales = filter_market_sales(
        read_sales(spark, data_dir), "zipcode", "grade", "yr_built"
    )
    training_df = sales.filter("sqft_living > 0").selectExpr(
        "zipcode",
        "ln(price) AS log_price",
        "ln(sqft_living) AS size",
        "grade",
        "yr_built AS year",
    )
    predictors = ["size", "grade", "year"]
    fits = regress_by_group(
        training_df, ["zipcode"], "log_price", predictors, MIN_ZIPCODE_SALES
    )
    return fits.withColumnRenamed("row_count", "sale_count")
