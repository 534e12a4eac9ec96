"""Tests for models with no exact reference solution, evaluated on held-out sales."""

import math
import random

import numpy as np
import pytest

from deedlens.models import appraisal, cell_effects, importance, segments
from deedlens.operators import clustering
from tests import datasets
from tests.compare import assert_rows, load


def mean_absolute_log_error(estimate, actual):
    return np.abs(np.log(estimate / actual)).mean()


def with_doubled_prices(tmp_path, predicate, *columns):
    """Write the edge-case tables, doubling market prices where ``columns`` match ``predicate``."""

    def double_price(row):
        values = [row[column] for column in columns]
        should_double = (
            (row["price"] or 0) >= 1000 and None not in values and predicate(*values)
        )
        return row | {"price": 2 * row["price"]} if should_double else row

    tables = datasets.make_edge_case_tables()
    tables["house_sales"] = [double_price(row) for row in tables["house_sales"]]
    return datasets.write_tables(tmp_path, **tables)


@pytest.fixture(scope="module")
def regular_dir(tmp_path_factory):
    """Write sales priced by a known formula (see ``datasets.make_sale``)."""
    rng = random.Random(3)
    sales = [datasets.make_sale(rng, n, gaps=0.01) for n in range(4000)]
    listings = datasets.make_edge_case_tables()["house_listings"]
    data_dir = tmp_path_factory.mktemp("regular")
    return datasets.write_tables(
        data_dir, 2, house_sales=sales, house_listings=listings
    )


def test_backtest_outperforms_zipcode_mean_baseline(spark, medium_dir):
    results = appraisal.backtest(spark, medium_dir).toPandas()
    train_sales = load(medium_dir, "price >= 1000 AND sale_date < '2015-01-01'")
    zipcode_means = train_sales.groupby("zipcode").price.mean()
    baseline = results.zipcode.map(zipcode_means).fillna(train_sales.price.mean())
    assert len(results) == len(
        load(medium_dir, "price >= 1000 AND sale_date >= '2015-01-01'")
    )
    assert np.allclose(results.baseline_price, baseline)
    model_error = mean_absolute_log_error(results.predicted_price, results.price)
    assert model_error < 0.55 * mean_absolute_log_error(baseline, results.price)


def test_holdout_prices_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    modified_dir = with_doubled_prices(
        tmp_path, lambda sale_date: sale_date.year >= 2015, "sale_date"
    )
    predictions = appraisal.backtest(spark, awkward_dir).drop("price").collect()
    assert all(0 < row.predicted_price < math.inf for row in predictions)
    assert_rows(
        appraisal.backtest(spark, modified_dir).drop("price"), predictions, 1e-7
    )


def test_price_ranges_have_80_percent_coverage_and_are_narrow(spark, medium_dir):
    ranges = appraisal.price_ranges(spark, medium_dir).toPandas()
    low, high = load(
        medium_dir, "price >= 1000 AND day(sale_date) < 25"
    ).price.quantile([0.1, 0.9])
    assert len(ranges) == len(
        load(medium_dir, "price >= 1000 AND day(sale_date) >= 25")
    )
    assert 0.08 < (ranges.price < ranges.low_price).mean() < 0.12
    assert 0.08 < (ranges.price > ranges.high_price).mean() < 0.12
    assert mean_absolute_log_error(
        ranges.high_price, ranges.low_price
    ) < 0.4 * math.log(high / low)


def test_price_ranges_maintain_coverage_with_five_sales_per_zipcode(spark, dir_of):
    rng = random.Random(6)
    sales = sorted(
        (datasets.make_sale(rng, n) for n in range(20_000)),
        key=lambda row: row["zipcode"],
    )
    sparse_sales = [row | {"zipcode": index // 5} for index, row in enumerate(sales)]
    ranges = appraisal.price_ranges(spark, dir_of(sparse_sales)).toPandas()
    assert 0.08 < (ranges.price < ranges.low_price).mean() < 0.12
    assert 0.08 < (ranges.price > ranges.high_price).mean() < 0.12


def test_holdout_prices_do_not_leak_into_price_ranges(spark, awkward_dir, tmp_path):
    modified_dir = with_doubled_prices(
        tmp_path, lambda sale_date: sale_date.day >= 25, "sale_date"
    )
    ranges = appraisal.price_ranges(spark, awkward_dir).drop("price").collect()
    assert all(0 < row.low_price <= row.high_price < math.inf for row in ranges)
    assert_rows(appraisal.price_ranges(spark, modified_dir).drop("price"), ranges, 1e-7)


def test_matrix_completion_outperforms_neighbouring_year_baseline(spark, medium_dir):
    cells = (
        cell_effects.complete_matrix(spark, medium_dir)
        .toPandas()
        .sort_values("yr_built")
    )
    known_by_zipcode = cells.observed.where(cells.cell_kind == "known").groupby(
        cells.zipcode
    )
    cells["copied"] = known_by_zipcode.bfill().fillna(known_by_zipcode.ffill())
    holdout = cells[cells.cell_kind == "hidden"].dropna(subset="copied")
    assert len(holdout) >= 500
    model_error = mean_absolute_log_error(holdout.estimate, holdout.observed)
    assert model_error < 0.8 * mean_absolute_log_error(holdout.copied, holdout.observed)


def test_matrix_completion_fills_grid_using_only_known_cells(
    spark, awkward_dir, tmp_path
):
    means = load(awkward_dir, "price >= 1000").pivot_table(
        "price", "zipcode", "yr_built"
    )
    expected = [
        (
            (int(zipcode), int(year), "gap", None)
            if np.isnan(mean)
            else (
                int(zipcode),
                int(year),
                "known" if (zipcode + year) % 5 else "hidden",
                mean,
            )
        )
        for (zipcode, year), mean in means.stack(future_stack=True).items()
    ]
    cells_df = cell_effects.complete_matrix(spark, awkward_dir)
    assert_rows(cells_df.drop("estimate"), expected)

    estimates = cells_df.drop("observed").collect()
    assert all(0 < row.estimate < math.inf for row in estimates)
    modified_dir = with_doubled_prices(
        tmp_path, lambda *cell: sum(cell) % 5 == 0, "zipcode", "yr_built"
    )
    assert_rows(
        cell_effects.complete_matrix(spark, modified_dir).drop("observed"),
        estimates,
        1e-7,
    )


def test_segments_are_converged_compact_and_ordered_by_price(spark, medium_dir):
    sales = (
        segments.market_segments(spark, medium_dir)
        .toPandas()
        .sort_values(["price", "sale_id"])
    )
    points = (
        sales[["price", "sqft_living"]].apply(np.log).join(sales[["grade", "yr_built"]])
    )
    points = (points - points.mean()) / points.std()
    centres = points.groupby(sales.segment).mean()
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert list(centres.index) == [1, 2, 3, 4, 5, 6]
    assert sales.groupby("segment").price.mean().is_monotonic_increasing
    assert (distances.argmin(axis=1) + 1 == sales.segment).mean() >= 0.98
    assert compute_inertia(sales.segment) <= 0.7 * compute_inertia(
        np.arange(len(sales)) * 6 // len(sales)
    )


def test_all_valid_sales_are_segmented_and_identical_sales_share_a_segment(
    spark, awkward_dir
):
    result = segments.market_segments(spark, awkward_dir).toPandas()
    valid_sales = load(
        awkward_dir,
        "price >= 1000 AND sqft_living > 0 AND grade + yr_built IS NOT NULL",
    )
    assert result.segment.between(1, 6).sum() == len(result) == len(valid_sales)
    assert (
        result.groupby(["price", "sqft_living", "grade", "yr_built"])
        .segment.nunique()
        .max()
        == 1
    )


def test_two_dense_clusters_still_produce_six_segments(spark, tmp_path):
    house = {"sqft_living": 1000, "grade": 7, "yr_built": 1950}
    sales = [
        house | {"sale_id": n, "price": (1e5, 9e6)[n % 2] + n} for n in range(1200)
    ]
    result_df = segments.market_segments(
        spark, datasets.write_tables(tmp_path, house_sales=sales)
    )
    assert result_df.select("segment").distinct().count() == 6


def test_kmeans_reinitializes_empty_cluster_and_raises_if_not_converged(
    table, monkeypatch
):
    points_df = table("x double", [(0.0,), (1.0,), (10.0,), (11.0,), (30.0,)])
    initial_centres = np.array([[0.0], [12.0], [999.0]])
    cluster_expr = clustering.nearest_centre(
        clustering.refine_kmeans_centres(points_df, ["x"], initial_centres), ["x"]
    )
    expected = [(0.0, 0), (1.0, 0), (10.0, 1), (11.0, 1), (30.0, 2)]
    assert_rows(points_df.selectExpr("x", cluster_expr), expected)
    monkeypatch.setattr(clustering, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.refine_kmeans_centres(points_df, ["x"], initial_centres)


@pytest.mark.parametrize(
    "job", [importance.feature_importance, segments.market_segments]
)
def test_seeded_models_ignore_partitioning_and_row_order(
    spark, settings, tmp_path, job
):
    rng = random.Random(7)
    sales = [datasets.make_sale(rng, n, gaps=0.01) for n in range(1500)]
    expected = job(
        spark, datasets.write_tables(tmp_path / "one", house_sales=sales)
    ).collect()
    settings({"spark.sql.shuffle.partitions": 3})
    reordered_dir = datasets.write_tables(tmp_path / "nine", 9, house_sales=sales[::-1])
    assert_rows(job(spark, reordered_dir), expected)


def test_feature_importance_identifies_true_price_drivers(spark, regular_dir):
    ranked = (
        importance.feature_importance(spark, regular_dir).orderBy("position").collect()
    )
    assert len(ranked) == 19
    assert {row.feature for row in ranked[:3]} == {"sqft_living", "zipcode", "grade"}
    noise_scores = [
        row.importance
        for row in ranked
        if row.feature in ("floors", "view", "sqft_lot")
    ]
    assert max(noise_scores) < 0.02 * ranked[0].importance
    assert ranked[0].model_rmse < 0.5 * np.log(load(regular_dir).price).std()


def test_order_of_magnitude_price_errors_are_detected_and_corrected(spark, tmp_path):
    rng = random.Random(4)
    sales = [datasets.make_sale(rng, n, gaps=0.03 * (n > 2)) for n in range(800)]
    mistyped = [
        row | {"price": row["price"] * factor}
        for row, factor in zip(sales, (10, 100, 0.1))
    ]
    data_dir = datasets.write_tables(tmp_path, house_sales=mistyped + sales[3:])
    result_df = appraisal.suspect_prices(spark, data_dir).select(
        "sale_id", "likely_price"
    )
    assert_rows(result_df, [(row["sale_id"], row["price"]) for row in sales[:3]])


def test_renovation_gains_recover_known_premium(spark, regular_dir):
    gains = appraisal.renovation_gains(spark, regular_dir).toPandas()
    unrenovated = load(
        regular_dir, "(yr_renovated > yr_built) IS NOT TRUE", "house_listings"
    )
    assert sorted(gains.listing_id) == sorted(unrenovated.listing_id)
    assert gains.gain.count() == unrenovated.yr_built.count()
    assert gains.gain_percent.median() == pytest.approx(100 * math.expm1(0.2), abs=2)


@pytest.mark.parametrize("tables", ["uniform_dir", "blank_dir", "empty_dir"])
def test_degenerate_sales_produce_no_spurious_results(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    for job in (
        appraisal.backtest,
        appraisal.price_ranges,
        importance.feature_importance,
    ):
        assert job(spark, data_dir).isEmpty()
    assert appraisal.suspect_prices(spark, data_dir).isEmpty()
    assert (
        appraisal.renovation_gains(spark, data_dir).where("gain IS NOT NULL").isEmpty()
    )
    assert (
        segments.market_segments(spark, data_dir).where("NOT segment <=> 1").isEmpty()
    )
    completed_df = cell_effects.complete_matrix(spark, data_dir)
    assert completed_df.where("abs(estimate / observed - 1) > 1e-9").isEmpty()
