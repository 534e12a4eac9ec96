"""Tests for row numbering, running totals and lookup joins, with and without key skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from deedlens.operators import joins, ordering
from tests.compare import assert_rows, plan_of


def partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_rows_are_numbered_in_order_with_nulls_last(table):
    values = [5, None, 3, 3, 9, None, -1] * 30
    numbered_df = ordering.number_rows(
        table("x int", [(v,) for v in values]), ordering.ascending("x")
    )
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert numbered_df.collect() == [
        (value, i) for i, value in enumerate(sorted_values, start=1)
    ]


def test_skewed_sort_key_is_split_across_partitions(spark):
    skewed_df = spark.range(0, 64_000, 1, 32).selectExpr("IF(id % 4 = 0, id, -1) AS x")
    numbered_df = ordering.number_rows(skewed_df, ordering.ascending("x"))
    assert max(partition_sizes(numbered_df)) < 16_000
    assert (
        numbered_df.selectExpr("count(DISTINCT position)", "max(position)").first()
        == (64_000,) * 2
    )


def test_ranking_uses_signed_values_with_nulls_last(table):
    scores_df = table(
        "name string, x double", [("b", 0.02), ("c", -0.05), ("d", None), ("a", 0.02)]
    )
    assert [
        row.name for row in ordering.rank_by(scores_df, "x", ["name"]).collect()
    ] == list("abcd")
    assert [
        row.name for row in ordering.top_k(scores_df, "x", 3, ["name"]).collect()
    ] == list("abc")


@pytest.mark.parametrize(
    ("keys", "sizes"), [(70, [18, 18, 18, 16]), (5, [2, 2, 1]), (0, [])]
)
def test_panels_have_fixed_size_with_remainder_in_last(spark, keys, sizes):
    panel_sizes = Counter(
        row.panel for row in ordering.assign_panels(spark.range(keys), "id").collect()
    )
    assert panel_sizes == dict(enumerate(sizes, start=1))


def test_running_totals_restart_in_each_group(table, any_limits):
    sizes = {None: 100, 1: 3, 2: 45}
    rows = [
        (key, step, step + 1) for key, size in sizes.items() for step in range(size)
    ]
    result_df = ordering.with_running_total(
        table("k int, x int, w bigint", rows), ["k"], "x", "w"
    )
    expected = [
        (k, x, x * (x + 1) // 2, sizes[k] * (sizes[k] + 1) // 2) for k, x, _ in rows
    ]
    assert_rows(result_df.select("k", "x", "weight_before", "weight_total"), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe_and_preserves_duplicates(table, any_limits, how):
    keys = [1] * 50 + [9] * 40 + [None, None, 2, 3, 4]
    names = {1: "one", None: "none", 2: "two", 5: "five"}
    expected = {
        "left": [(key, names.get(key)) for key in keys],
        "inner": [(key, names[key]) for key in keys if key in names],
        "left_semi": [(key,) for key in keys if key in names],
        "left_anti": [(key,) for key in keys if key not in names],
    }[how]
    df = table("k int", [(key,) for key in keys])
    lookup_df = table("k int, name string", names.items())
    assert_rows(joins.lookup_join(df, lookup_df, ["k"], how), expected)


def test_broadcast_size_estimate_includes_strings_and_arrays(table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    df = table("k int", [(1,)])
    schema = "k int, words array<string>"
    small_df, large_df = (
        table(schema, [(1, ["x" * 100] * count)]) for count in (1, 200)
    )
    assert "Union" not in plan_of(joins.lookup_join(df, small_df, ["k"]))
    assert "Union" in plan_of(joins.lookup_join(df, large_df, ["k"]))


def test_hot_key_does_not_skew_join_when_too_large_to_broadcast(
    spark, settings, tiny_limits
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(0, 80_000, 1, 8).selectExpr("IF(id % 2 = 0, 0, id) AS k")
    joined_df = joins.lookup_join(
        skewed_df, spark.range(80_000).selectExpr("id AS k", "-id AS v"), ["k"]
    )
    sizes = partition_sizes(joined_df.filter("v = -k"))
    assert sum(sizes) == 80_000 and max(sizes) < 10_000
