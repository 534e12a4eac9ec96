"""Test models that have an exact solution against least squares on the full design matrix."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from deedlens.models import cell_effects, listing_model, price_index, regressions
from deedlens.plans import price_drivers
from deedlens.plans.preparation import RANKED_FEATURES
from deedlens.plans.preparation_sql import PREPARED_SALES
from deedlens.sources.tables import read_table
from tests import datasets
from tests.compare import assert_rows, connect, load

TOLERANCE = 1e-7


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def with_intercept(predictors):
    return np.column_stack([np.ones(len(predictors)), predictors])


def fit(predictors, target):
    """Fit ordinary least squares and return the coefficients (intercept first) and R-squared."""
    design = with_intercept(predictors)
    coefficients = np.linalg.lstsq(design, target)[0]
    return coefficients, 1 - np.var(target - design @ coefficients) / np.var(target)


def test_price_regression(spark, data_dir):
    features = list(regressions.HEADLINE_PREDICTORS)
    sales = load(data_dir).dropna(subset=["price", *features])
    coefficients, r_squared = fit(sales[features], sales.price)
    design = with_intercept(sales[features])
    variance = np.sum((sales.price - design @ coefficients) ** 2) / (len(sales) - 6)
    standard_errors = np.sqrt(variance * np.diag(np.linalg.inv(design.T @ design)))
    terms = zip(["intercept", *features], coefficients, standard_errors)
    expected = [(*term, r_squared, len(sales)) for term in terms]
    assert_rows(regressions.price_regression(spark, data_dir), expected, TOLERANCE)


def test_duplicate_predictor_has_no_unique_fit_but_can_be_selected(spark, dir_of):
    sales = datasets.make_edge_case_tables()["house_sales"]
    data_dir = dir_of([row | {"sqft_above": row["sqft_living"]} for row in sales])
    assert regressions.price_regression(spark, data_dir).isEmpty()

    sales = [
        {"sale_id": n, "price": 3.0 * n, "sqft_living": n, "sqft_above": n}
        for n in range(9)
    ]
    data_dir = dir_of(sales)
    features = ["sqft_above", "bathrooms", "bedrooms", "condition", "floors"]
    expected = [(step, name, 1.0) for step, name in enumerate(features, start=1)]
    assert_rows(regressions.select_features(spark, data_dir), expected)


def test_forward_selection(spark, data_dir):
    sales = connect(data_dir).sql(PREPARED_SALES).df()
    selected = []
    expected = []
    for step in range(1, 6):
        candidates = [name for name in RANKED_FEATURES if name not in selected]
        r_squared, best_feature = max(
            (fit(sales[[*selected, name]], sales.price)[1], name) for name in candidates
        )
        selected.append(best_feature)
        expected.append((step, best_feature, r_squared))
    assert_rows(regressions.select_features(spark, data_dir), expected, TOLERANCE)


def ridge_errors(data_dir):
    features = list(regressions.RIDGE_PREDICTORS)
    sales = load(data_dir, "price >= 1000").dropna(subset=["sale_date", *features])
    target, results = np.log(sales.price), []
    for year, test_fold in sales.groupby(sales.sale_date.dt.year):
        train_idx = sales.index.difference(test_fold.index)
        train_features = sales.loc[train_idx, features]
        scaled = (sales[features] - train_features.mean()) / train_features.std(ddof=0)
        x = scaled.loc[train_idx].to_numpy()
        y = target - target[train_idx].mean()
        for power in regressions.PENALTY_POWERS:
            slopes = np.linalg.solve(
                x.T @ x + len(x) * 10.0**power * np.eye(10), x.T @ y[train_idx]
            )
            residuals = (y - scaled @ slopes)[test_fold.index]
            results.append(
                (int(year), power, len(test_fold), np.sqrt(np.mean(residuals**2)))
            )
    best_power = pd.DataFrame(results).groupby(1)[3].mean().idxmin()
    return [(*row, bool(row[1] == best_power)) for row in results]


def test_ridge_cross_validation(spark, data_dir):
    result_df = regressions.ridge_cross_validation(spark, data_dir)
    assert_rows(result_df, ridge_errors(data_dir), TOLERANCE)


@pytest.mark.parametrize("direction", [1, -1], ids=["first", "last"])
def test_results_are_numerically_stable_with_outliers_first_or_last(
    spark, tmp_path, direction
):
    rng = random.Random(5)
    sales = [datasets.make_sale(rng, n) for n in range(3000)]
    outliers = [sales[0] | {"bedrooms": 2_000_000_000, "sqft_above": 2_000_000_000}] * 5
    data_dir = datasets.write_tables(
        tmp_path, house_sales=(outliers + sales)[::direction]
    )
    assert_rows(
        regressions.ridge_cross_validation(spark, data_dir), ridge_errors(data_dir)
    )

    prepared = connect(data_dir).sql(PREPARED_SALES).df()
    expected = (
        prepared[list(RANKED_FEATURES)].astype(float).corrwith(prepared.price).dropna()
    )
    ranked_df = price_drivers.top_features(spark, data_dir, k=19)
    assert_rows(ranked_df.drop("position"), expected.items())

    predictors = prepared[list(regressions.HEADLINE_PREDICTORS)].astype(float)
    slopes = (
        fit(predictors / predictors.std(), prepared.price)[0][1:] / predictors.std()
    )
    terms_df = regressions.price_regression(spark, data_dir).where(
        "term != 'intercept'"
    )
    assert_rows(terms_df.select("term", "coefficient"), slopes.items())


def test_ridge_breaks_ties_by_largest_penalty(spark, dir_of):
    house = datasets.make_constant_tables()["house_sales"][0]
    sales = [
        house | {"sale_date": date(2010 + n % 2, 1, 1), "price": 1e5 + n}
        for n in range(8)
    ]
    result_df = regressions.ridge_cross_validation(spark, dir_of(sales))
    assert_rows(
        result_df.where("is_best").select("test_year", "penalty_power"),
        [(2010, 0), (2011, 0)],
    )


def test_zipcode_regressions(spark, data_dir):
    sales = load(data_dir, "price >= 1000 AND sqft_living > 0").dropna(
        subset=["grade", "yr_built"]
    )
    expected = []
    for zipcode, group in sales.groupby("zipcode"):
        predictors = np.column_stack(
            [np.log(group.sqft_living), group.grade, group.yr_built]
        )
        results = [None] * 4
        if len(group) >= 30 and group.price.nunique() > 1:
            coefficients, r_squared = fit(predictors, np.log(group.price))
            results = [*coefficients[1:], r_squared]
        expected.append((int(zipcode), len(group), *results))
    assert_rows(regressions.zipcode_regressions(spark, data_dir), expected, TOLERANCE)


def test_zipcode_with_collinear_grade_and_build_year_has_no_fit(spark, dir_of):
    sales = [
        {"sale_id": n, "zipcode": 1, "price": 1e5 + n, "sqft_living": 900 + n}
        | {"grade": n % 7, "yr_built": 1950 + 3 * (n % 7)}
        for n in range(50)
    ]
    result_df = regressions.zipcode_regressions(spark, dir_of(sales))
    assert_rows(result_df, [(1, 50, None, None, None, None)])


def test_zipcode_year_effects(spark, data_dir):
    sales = load(data_dir, "price >= 1000").dropna(subset=["zipcode", "yr_built"])
    design = pd.get_dummies(sales[["zipcode", "yr_built"]].astype(str), dtype=float)
    sales["actual"] = np.log(sales.price)
    sales["fitted"] = design @ np.linalg.lstsq(design, sales.actual)[0]
    expected = []
    for (zipcode, year), group in sales.groupby(["zipcode", "yr_built"]):
        observed = np.exp(group.actual.mean())
        fitted = np.exp(group.fitted.mean())
        expected.append(
            (int(zipcode), int(year), len(group), observed, fitted, observed / fitted)
        )
    assert_rows(cell_effects.zipcode_year_effects(spark, data_dir), expected, TOLERANCE)


def test_effects_fit_long_chain_and_disconnected_components_exactly(spark, dir_of):
    cells = [(n // 2, 1900 + (n + 1) // 2) for n in range(150)]
    cells += [(500, 2000), (501, 2001), (501, 2002)]
    sales = [
        {
            "sale_id": n,
            "zipcode": zipcode,
            "yr_built": year,
            "price": 1e5 * (1 + n * 7 % 11),
        }
        for n, (zipcode, year) in enumerate(cells)
    ]
    result_df = cell_effects.zipcode_year_effects(spark, dir_of(sales))
    assert_rows(result_df.select("interaction_ratio"), [(1.0,)] * len(cells), TOLERANCE)


def test_repeat_sales_index(spark, data_dir):
    sales = load(data_dir, "price >= 1000")
    daily = sales.groupby(["house_id", "sale_date"]).price.mean().reset_index()
    daily["quarter"] = daily.sale_date.dt.to_period("Q").dt.start_time
    pairs = daily.join(daily.groupby("house_id").shift(), rsuffix="_before").dropna()
    pairs = pairs[pairs.quarter != pairs.quarter_before]
    quarters = sorted({*pairs.quarter, *pairs.quarter_before})
    design = np.column_stack(
        [
            1.0 * (pairs.quarter == start) - (pairs.quarter_before == start)
            for start in quarters
        ]
    )
    log_levels = [
        0,
        *np.linalg.lstsq(design[:, 1:], np.log(pairs.price / pairs.price_before))[0],
    ]
    pair_counts = np.count_nonzero(design, axis=0).tolist()
    expected = zip(
        [quarter.date() for quarter in quarters], pair_counts, 100 * np.exp(log_levels)
    )
    assert_rows(price_index.repeat_sales_index(spark, data_dir), expected, TOLERANCE)


def test_quarters_disconnected_from_base_quarter_have_null_index(spark, dir_of):
    repeat_sales = [(1, 1, 1e5), (1, 2, 2e5), (1, 7, 3e5), (2, 4, 1e5), (2, 10, 1e5)]
    sales = [
        {
            "sale_id": 1,
            "house_id": house_id,
            "sale_date": date(2010, month, 5),
            "price": price,
        }
        for house_id, month, price in repeat_sales
    ]
    result_df = price_index.repeat_sales_index(spark, dir_of(sales))
    levels = {1: 100.0, 4: None, 7: 150.0, 10: None}
    assert_rows(
        result_df, [(date(2010, month, 1), 1, level) for month, level in levels.items()]
    )


def test_listings_are_priced_from_saved_model(spark, data_dir, tmp_path):
    def build_predictors(houses):
        log_sqft = np.log(houses.sqft_living.where(houses.sqft_living > 0))
        return np.column_stack(
            [log_sqft, houses[["grade", "bathrooms", "view", "waterfront"]]]
        )

    sales = load(data_dir, "price >= 1000")
    sales = sales[~np.isnan(build_predictors(sales)).any(axis=1)]
    coefficients, _ = fit(build_predictors(sales), np.log(sales.price))
    residuals = (
        np.log(sales.price) - with_intercept(build_predictors(sales)) @ coefficients
    )
    listings = load(data_dir, table="house_listings")
    offsets = listings.zipcode.map(residuals.groupby(sales.zipcode).mean()).fillna(0)
    estimates = np.exp(
        with_intercept(build_predictors(listings)) @ coefficients + offsets
    )
    ratios = listings.asking_price / estimates
    expected = [
        (int(listing_id), *(None if np.isnan(value) else value for value in values))
        for listing_id, *values in zip(listings.listing_id, estimates, ratios)
    ]

    result_df = listing_model.listing_estimates(spark, data_dir, str(tmp_path))
    assert_rows(result_df, expected, TOLERANCE)
    model_table = listing_model.get_model_table(spark, f"{tmp_path}/listing_model")
    rescored_df = listing_model.predict_listing_prices(
        read_table(spark, data_dir, "house_listings"), model_table
    )
    assert_rows(rescored_df, expected, TOLERANCE)


@pytest.mark.parametrize("tables", ["uniform_dir", "blank_dir", "empty_dir"])
def test_degenerate_sales_produce_no_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    for job in (
        regressions.price_regression,
        regressions.select_features,
        regressions.ridge_cross_validation,
        price_index.repeat_sales_index,
    ):
        assert job(spark, data_dir).isEmpty()
    assert (
        regressions.zipcode_regressions(spark, data_dir)
        .where("r_squared IS NOT NULL")
        .isEmpty()
    )
    assert (
        listing_model.listing_estimates(spark, data_dir)
        .where("estimate IS NOT NULL")
        .isEmpty()
    )
    effects_df = cell_effects.zipcode_year_effects(spark, data_dir)
    assert effects_df.where("abs(interaction_ratio - 1) > 1e-9").isEmpty()
