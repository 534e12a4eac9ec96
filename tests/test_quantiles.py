"""Tests for exact and approximate quantiles and quantile-based tail selection."""

import math
from collections import defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedlens.operators import quantiles, tails
from tests.compare import assert_rows

QUANTILE_LEVELS = {"least": 0, "low": 0.07, "median": 0.5, "high": 0.99, "most": 1}
VALUES = st.one_of(
    st.none(),
    st.just(math.nan),
    st.integers(-30, 30).map(float),
    st.floats(-1e300, 1e300),
)
GROUPED_VALUES = st.lists(
    st.tuples(st.sampled_from([None, 1, 1, 1, 2]), VALUES), min_size=80
)


def reference_quantiles(values):
    values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    ranks = (
        max(1, math.ceil(Fraction(str(level)) * len(values)))
        for level in QUANTILE_LEVELS.values()
    )
    return (len(values), *(values[rank - 1] for rank in ranks)) if values else None


def group_values_by_key(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


@given(GROUPED_VALUES)
def test_exact_quantiles_match_reference(table, any_limits, rows):
    expected = [
        (key, *result)
        for key, values in group_values_by_key(rows).items()
        if (result := reference_quantiles(values))
    ]
    result = quantiles.exact_quantiles(
        table("k int, x double", rows), "x", QUANTILE_LEVELS, ["k"]
    )
    assert_rows(result, expected, tolerance=0)


def test_approximate_quantiles_with_zero_rank_error_match_reference(table, monkeypatch):
    monkeypatch.setattr(quantiles, "SUB_BUCKETS", 16)
    extremes = [0.0, -0.0, 5e-324, -1e308, 1.7e308, math.inf, -math.inf, math.nan, None]
    rows = [(1, 1e6 + n * 37 % 500 / 1000) for n in range(900)] + [(3, None)]
    rows += [(None, value) for value in extremes] + [
        (2, -(1.001**n)) for n in range(200)
    ]
    expected = [
        (key, *result)
        for key, values in group_values_by_key(rows).items()
        if (result := reference_quantiles(values))
    ]
    result = quantiles.approximate_quantiles(
        table("k int, x double", rows), "x", QUANTILE_LEVELS, ["k"], 0
    )
    assert_rows(result, expected, tolerance=0)


def test_overall_quantiles_include_null_keys(table):
    rows = [(1, 1.0), (1, 2.0), (2, 9.0), (None, 5.0), (None, 6.0), (3, None)]
    df = table("k int, x double", rows)
    result = quantiles.exact_quantiles_with_overall(df, "x", {"m": 0.5}, "k")
    assert_rows(result, [(1, 2, 1.0), (2, 1, 9.0), (None, 5, 5.0)])


@pytest.mark.parametrize(
    "method", [quantiles.exact_quantiles, quantiles.approximate_quantiles]
)
def test_ranks_are_rounded_up(spark, method):
    result = method(spark.range(1, 6551), "id", {"low": 0.01, "high": 0.99})
    assert_rows(result, [(6550, 66, 6485)])


def test_exact_rank_is_unaffected_by_floating_point_error(spark):
    assert_rows(
        quantiles.exact_quantiles(spark.range(1, 101), "id", {"q": 0.07}), [(100, 7)]
    )


def test_rejects_quantile_level_outside_unit_interval(spark):
    with pytest.raises(ValueError):
        quantiles.exact_quantiles(spark.range(3), "id", {"q": 1.5})


def test_high_cardinality_quantiles_stay_within_rank_error_regardless_of_partitioning(
    spark,
):
    size = 3_000_017
    levels = {f"p{percent}": percent / 100 for percent in (1, 25, 50, 75, 99)}
    ranks = spark.range(0, size, 1, 16).selectExpr(f"id * 1000003 % {size} + 1 AS x")
    result = quantiles.approximate_quantiles(ranks, "x", levels).first()
    assert result.value_count == size
    assert (
        quantiles.approximate_quantiles(ranks.coalesce(3), "x", levels).first()
        == result
    )
    assert all(
        abs(result[name] - level * size) <= 0.0001 * size
        for name, level in levels.items()
    )


@pytest.mark.parametrize("rank_error", [0, 0.0001])
@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 1, 2, 3, 4, 5, 5, None, math.nan], [(1.0, "low"), (5.0, "high")] * 2),
        ([7, 7, 7], [(7.0, "both")] * 3),
        ([None], []),
        ([], []),
    ],
)
def test_tails_include_ties_without_duplicating_rows(
    table, rank_error, values, expected
):
    df = table("x double", [(value,) for value in values])
    assert_rows(tails.tails(df, "x", 0.1, 0.9, rank_error), expected)
    labelled = tails.label_tails(df, "x", 0.1, 0.9, rank_error).collect()
    assert len(labelled) == len(values)
    assert_rows([row for row in labelled if row.tail], expected)
