"""Tests for cleaning, summaries, correlations and mergeable moments on synthetic rows."""

import math

import numpy as np
import pytest

from deedlens.operators import cleaning, correlation, effects, moments, summaries
from deedlens.operators.scatter import scatter, scatter_by_key
from deedlens.plans.preparation import with_renovation_flag
from tests.compare import assert_rows


def test_only_int_and_double_columns_are_features(table):
    df = table(
        "price double, i int, d double, l bigint, f float, m decimal(5,2), s string", []
    )
    assert cleaning.numeric_columns(df, exclude=["price"]) == ["i", "d"]


def test_nan_is_kept_by_drop_null_and_replaced_by_fill_constant(table):
    df = table("x double, s string", [(math.nan, None), (None, "a")])
    assert_rows(cleaning.drop_null(df, "x"), [(math.nan, None)])
    assert_rows(cleaning.fill_constant(df), [(0.0, None), (0.0, "a")])


def test_null_renovation_year_is_imputed_with_max_build_year_of_priced_sales(table):
    rows = [(100, 1950, 0), (200, 1960, None), (300, 2000, None), (400, 1970, 1990)]
    sales = table(
        "price double, yr_built int, yr_renovated int", [*rows, (None, 2015, 0)]
    )
    flagged = with_renovation_flag(sales)
    expected = [(100.0, 0, 0), (200.0, 2000, 1), (300.0, 2000, 0), (400.0, 1990, 1)]
    assert_rows(flagged.drop("yr_built"), expected)
    contrast = summaries.contrast(flagged, "IsRenovated", "price")
    assert_rows(contrast, [(2, 300.0, 2, 200.0, 100.0, 50.0, math.sqrt(20000))])


def test_contrast_is_null_when_one_group_is_empty(table):
    contrast = summaries.contrast(table("flag int, v double", [(0, 10.0)]), "flag", "v")
    assert_rows(contrast, [(0, None, 1, 10.0, None, None, None)])


def test_pearson_differs_between_skipped_and_filled_nulls(table):
    df = table("y double, x int", [(1, None), (2, 3), (4, 1)])
    assert_rows(correlation.pearson(df, "x", "y"), [(2, -1.0)])
    assert_rows(correlation.pearson(cleaning.fill_constant(df), "x", "y"), [(3, 1 / 7)])


@pytest.mark.parametrize(
    "method", [correlation.correlations, correlation.dense_correlations]
)
def test_features_rank_by_signed_correlation_with_constants_last(table, method):
    rows = [(n, n, 2 * n, -n, 0.1) for n in range(1, 30)]
    df = table("y double, B int, a int, c int, k double", rows)
    ranked = correlation.rank_features(method(df, "y", df.columns[1:])).drop(
        "pair_count"
    )
    assert_rows(ranked, [("a", 1.0, 1), ("B", 1.0, 2), ("c", -1.0, 3), ("k", None, 4)])


def test_correlations_are_numerically_stable_with_large_offsets(table):
    noise = np.random.default_rng(0).normal(size=(500, 2)) @ [[1, 0.6], [0, 0.8]]
    shifted = noise + [1e9, -1e9]
    expected = np.corrcoef((shifted - [1e9, -1e9]).T)[0, 1]
    df = table("`x.1` double, `the y` double", shifted.tolist())
    for result in (
        correlation.pearson(df, "x.1", "the y"),
        correlation.correlations(df, "the y", ["x.1"]),
        correlation.dense_correlations(df, "the y", ["x.1"]),
        correlation.correlation_matrix(df, df.columns),
    ):
        assert result.first().correlation == pytest.approx(expected, rel=1e-6)


def test_first_row_outlier_does_not_reduce_precision_of_other_groups(table):
    rows = [(0, 1e12), *((1, 0.1 * n) for n in range(11))]
    group_scatter = scatter_by_key(table("part int, x double", rows), ["x"], "part")[1]
    assert group_scatter.products[0, 0] == pytest.approx(1.1)


def test_subset_correlation_is_null_when_feature_is_constant_in_subset(table):
    df = table("y double, x double", [(0, 7.3)] * 20 + [(n, 0.1) for n in range(1, 8)])
    result = correlation.subset_correlations(df, "y", ["x"], "y > 0").first()
    assert (result.subset_count, result.subset_correlation) == (
        7,
        None,
    ) and result.correlation < 0


def test_correlation_matrix_is_independent_of_arrow_batch_size(
    spark, settings, awkward_dir
):
    sales = spark.read.parquet(f"{awkward_dir}/house_sales.parquet")
    columns = ["price", "lat", "sqft_above", "waterfront"]
    expected = correlation.correlation_matrix(sales, columns).collect()
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    assert_rows(correlation.correlation_matrix(sales, columns), expected)


def test_correlation_matrix_detects_constant_columns_per_pair(table):
    rows = [(0.1, 1, 1), (0.1, 2, 2), (0.1, 3, 3), (5, None, 4)]
    df = table("a double, b double, c double", rows)
    pairs = correlation.correlation_matrix(df, df.columns).collect()
    result = {(pair.column_a, pair.column_b): pair.correlation for pair in pairs}
    assert result["a", "b"] is None and result["a", "c"] > 0.7


def test_pooled_moments_match_global_moments(table):
    rng = np.random.default_rng(1)
    rows = [
        (group, rng.normal(1e6 * group), rng.normal(group))
        for group in [0, 1, 2, 3] * 20
    ]
    df = table("part int, x double, y double", rows)
    pooled = moments.pool_moments(
        moments.target_moments(df, "y", ["x"], ["part"]), ["feature"]
    )
    assert_rows(pooled, moments.target_moments(df, "y", ["x"]).collect())


def test_split_weighted_and_merged_scatter_matrices_match_numpy(table, settings):
    values = np.random.default_rng(2).normal(1000, 1, size=(60, 4))
    weights = np.arange(60) % 3 + 1
    rows = [(int(weight), *row) for weight, row in zip(weights, values.tolist())]
    df = table("w int, a double, b double, c double, d double", rows)
    columns = list("abcd")
    settings({"spark.sql.codegen.maxFields": 10})

    first, second, third = scatter_by_key(df, columns, "w").values()
    for result in (scatter(df, columns), first.merge(second).merge(third)):
        assert result.products == pytest.approx(np.cov(values.T) * 59)
        assert (result.count, result.mean) == (60, pytest.approx(values.mean(axis=0)))
    expected_weighted = np.cov(values.T, fweights=weights) * (weights.sum() - 1)
    assert scatter(df, columns, "w").products == pytest.approx(expected_weighted)


def test_cube_stats_preserves_precision_and_null_groups(table):
    rows = [(1, 1, 1e12), (1, 2, 1e12 + 2), (1, 2, 1e12 + 4), (None, 3, None)]
    rows += [(2, b, 0.1) for b in (4, 4, 4, 5)]
    cube = summaries.cube_stats(table("a int, b int, v double", rows), ["a", "b"], "v")
    by_a = cube.filter("left_out = 1").drop("b", "left_out")
    assert_rows(
        by_a, [(1, 3, 1e12 + 2, 2.0), (2, 4, 0.1, 0.0), (None, 0, None, None)], 0
    )
    assert dict(cube.groupBy("left_out").count().collect()) == {0: 5, 1: 3, 2: 5, 3: 1}


@pytest.mark.parametrize("bundles", [[], [["c", "a"]], [["a", "b", "c"]]])
def test_pair_effects_are_independent_of_feature_bundling(table, bundles):
    rows = [
        (a, b, c, 10.0 * (a != b)) for a in (0, 1) for b in (0, 1) for c in (None, 7)
    ]
    df = table("a int, b int, c int, v double", rows)
    expected = [
        ("a", "b", 4, 1.0, 1.0),
        ("a", "c", 4, 0.0, -0.75),
        ("b", "c", 4, 0.0, -0.75),
    ]
    assert_rows(effects.pair_effects(df, ["a", "b", "c"], "v", bundles), expected)
