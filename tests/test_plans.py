"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from deedlens.operators import correlation, quantiles
from deedlens.plans import (
    distribution,
    ingest,
    market,
    preparation,
    price_drivers,
    price_matrix,
    quality,
    renovation,
    valuations,
)
from deedlens.schema import FEATURES
from deedlens.scratch import materialize
from tests.compare import plan_of


def scanned_columns(plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (renovation.premium, {"price", "yr_built", "yr_renovated"}),
        (price_matrix.decade_matrix, {"price", "yr_built", "zipcode"}),
        (market.last_known_prices, {"price", "house_id", "sale_date"}),
    ],
)
def test_scan_prunes_unused_columns(spark, small_dir, job, columns):
    assert scanned_columns(plan_of(job(spark, small_dir))) == [columns]


@pytest.mark.parametrize(
    "job",
    [
        price_drivers.drivers_by_zipcode,
        price_drivers.drivers_without_outliers,
        quality.distinct_houses,
        ingest.type_drift,
    ],
)
def test_aggregations_use_single_scan_without_python_udfs(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert count_plan_nodes(plan, "Scan parquet") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepared_sales,
        preparation.fill_from_zipcode_median,
        preparation.standardized_features,
        distribution.extreme_sales,
        valuations.backfilled_valuations,
        valuations.valuation_series,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, small_dir, job):
    assert count_plan_nodes(plan_of(job(spark, small_dir)), "Exchange") == 0


def test_tail_filters_are_pushed_down_to_parquet_scan(spark, small_dir):
    plan = plan_of(distribution.extreme_sales(spark, small_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert (
        "Or(LessThanOrEqual(price," in pushed_filters
        and "GreaterThanOrEqual(price," in pushed_filters
    )


def test_top_k_avoids_global_sort(spark, small_dir):
    plan = plan_of(market.dearest_sales(spark, small_dir))
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject") == 1
        and count_plan_nodes(plan, "Sort") == 0
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (distribution.price_per_sqft_quantiles, {"price", "sqft_living", "zipcode"}),
        (distribution.column_quantiles, {"price", *FEATURES}),
    ],
)
def test_quantiles_use_two_pruned_scans_and_no_single_partition_stage(
    spark, medium_dir, monkeypatch, job, columns
):
    plans = []

    def capture_plan(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(quantiles, "materialize", capture_plan)
    job(spark, medium_dir)
    assert scanned_columns("".join(plans)) == [columns] * 2
    forbidden_pattern = "Python|Arrow|Cartesian|NestedLoop|SinglePartition|Coalesce"
    assert not re.search(forbidden_pattern, "".join(plans))


def test_feature_ranking_rescans_only_columns_with_precision_loss(
    spark, small_dir, monkeypatch
):
    plans = []
    original_power_sums = correlation._power_sums

    def capture_plan(offsets, features):
        plans.append(plan_of(sums_df := original_power_sums(offsets, features)))
        return sums_df

    monkeypatch.setattr(correlation, "_power_sums", capture_plan)
    price_drivers.top_features(spark, small_dir)
    (plan,) = plans
    assert count_plan_nodes(plan, "Scan parquet") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)

    sales_df = preparation.prepared_sales(spark, small_dir).selectExpr(
        "*", "grade + 1e12 AS far"
    )
    actual = correlation.dense_correlations(
        sales_df, "price", ["grade", "far", "view"]
    ).collect()
    assert actual[1].correlation == pytest.approx(actual[0].correlation, rel=1e-12)
    assert scanned_columns(plans[-1]) == [{"price", "grade"}]
