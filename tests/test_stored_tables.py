"""Tests for persistent tables: atomic commits, reruns and incremental loads."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from deedlens import scratch
from deedlens.functions.sql import summarize
from deedlens.operators.changes import (
    earliest_per_key,
    latest_per_key,
    filter_superseding_changes,
)
from deedlens.plans import feed, feed_sql, running_drivers, running_drivers_sql
from deedlens.sources import versioned
from deedlens.sources.tables import read_sales
from deedlens.sources.versioned import VersionedTable
from tests import datasets
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    assert_files_sorted_and_bounded,
    max_partition_rows,
)

ROWS = "k int, v string"
CHANGES_SCHEMA = "k int, v string, deleted boolean"


@pytest.fixture
def stored(spark, table, tmp_path):
    target = VersionedTable(spark, str(tmp_path / "keyed"), ROWS, ["k"])
    target.replace(
        table(ROWS, [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")])
    )
    return target


@pytest.mark.parametrize(("file_rows", "key_spans"), [(1, 2), (2, 100), (100, 100)])
def test_merge_applies_upserts_and_deletes(
    stored, table, monkeypatch, file_rows, key_spans
):
    monkeypatch.setattr(versioned, "FILE_ROWS", file_rows)
    monkeypatch.setattr(versioned, "MAX_KEY_SPANS", key_spans)
    stored.merge(
        table(CHANGES_SCHEMA, [(2, "new", False), (3, None, True), (4, "added", False)])
    )
    stored.merge(
        table(CHANGES_SCHEMA, [(3, "back", False), (4, None, True), (None, None, True)])
    )
    assert_rows(stored.read(), [(1, "a"), (1, "a"), (2, "new"), (3, "back")])
    assert_rows(
        stored.read(before=2),
        [(1, "a"), (1, "a"), (2, "new"), (4, "added"), (None, "e")],
    )


def test_failed_write_leaves_table_unchanged(spark, stored):
    rows_before = stored.read().collect()
    fail_on_last_row = "IF(id = 3, raise_error('stop'), 'x') AS v"
    failing_df = spark.range(0, 4, 1, 4).selectExpr("int(id) AS k", fail_on_last_row)
    with pytest.raises(PySparkException):
        stored.replace(failing_df)
    assert_rows(stored.read(), rows_before)


def test_rows_without_commit_marker_are_not_visible(stored, table, monkeypatch):
    rows_before = stored.read().collect()
    with monkeypatch.context() as patch:
        patch.setattr(versioned.files, "touch", lambda spark, uri: None)
        stored.replace(table(ROWS, [(9, "lost")]))
    assert_rows(stored.read(), rows_before)


def test_writer_expires_only_its_own_old_versions(spark, stored, table, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    second_writer = VersionedTable(spark, stored.root, ROWS, ["k"])
    for key in range(1, 5):
        second_writer.replace(table(ROWS, [(key, "x")]))
    assert sorted(int(path.name[1:10]) for path in Path(stored.root).glob("v*")) == [
        0,
        3,
        4,
    ]
    assert_rows(stored.read(), [(4, "x")])
    with pytest.raises(LookupError, match="before version 3"):
        stored.read(before=3)


def test_read_and_merge_prune_files_by_key(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "FILE_ROWS", 100)
    target = VersionedTable(spark, str(tmp_path), ROWS, ["k"])
    ids = spark.range(0, 1500, 1, 30)
    target.replace(ids.selectExpr("int(IF(id % 3 = 0, -1, id)) AS k", "'old' AS v"))
    files_before = set(target.read().inputFiles())
    assert (
        target.read().filter("k = -1").select("_metadata.file_name").distinct().count()
        >= 4
    )

    changes = scratch.materialize(
        table(CHANGES_SCHEMA, [(200, "new", False), (1300, None, True)])
    )
    assert len(target.read(matching=changes).inputFiles()) == 2
    target.merge(changes)
    assert len(files_before - set(target.read().inputFiles())) == 2
    assert_rows(target.read().groupBy("v").count(), [("old", 1498), ("new", 1)])


def test_wide_rows_are_sorted_by_multiple_tasks(spark, table, tmp_path):
    target = VersionedTable(spark, str(tmp_path), ROWS, ["k"])
    target.replace(
        spark.range(30_000).selectExpr("int(id) AS k", "repeat('x', 10000) AS v")
    )
    assert len(target.read().inputFiles()) == 3
    target.merge(
        table(CHANGES_SCHEMA, [(k, "new", False) for k in (0, 15_000, 29_999)])
    )
    assert len(target.read().inputFiles()) == 3
    assert_rows(
        target.read().selectExpr("count(*)", "count_if(v = 'new')"), [(30_000, 3)]
    )


def test_compaction_skips_full_files_of_wide_rows(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "SORT_BYTES", 100_000)
    monkeypatch.setattr(versioned, "MAX_SMALL_FILES", 0)
    target = VersionedTable(spark, str(tmp_path), ROWS, ["k"])
    target.replace(
        spark.range(400).selectExpr("int(id) AS k", "repeat('x', 1000) AS v")
    )
    files_before = set(target.read().inputFiles())
    target.merge(table(CHANGES_SCHEMA, [(7, "new", False)]))
    assert (
        len(files_before) == 5
        and len(files_before - set(target.read().inputFiles())) == 1
    )


def test_merge_splits_large_file_with_no_size_in_manifest(stored, table, monkeypatch):
    (path,) = Path(stored.root).glob("listings/*.json")
    manifest = json.loads(path.read_text())
    manifest["files"] = [entry[:4] for entry in manifest["files"]]
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "SORT_BYTES", 100)
        patch.setattr(
            versioned.files, "read_text", lambda spark, uri: json.dumps(manifest)
        )
        stored.merge(table(CHANGES_SCHEMA, [(2, "new", False)]))
    assert len(stored.read().inputFiles()) > 1
    assert_rows(stored.read(), [(1, "a"), (1, "a"), (2, "new"), (3, "d"), (None, "e")])


def test_merged_sales_files_are_sorted_and_bounded(
    spark, awkward_dir, tmp_path, sort_bytes
):
    result = feed.merge_feed(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result, feed_sql.MERGE_FEED, awkward_dir)
    assert_files_sorted_and_bounded(tmp_path / "merged_sales", sort_bytes)


def test_counted_sales_files_are_sorted_and_bounded(
    spark, awkward_dir, tmp_path, sort_bytes
):
    result = feed.refresh_price_matrix(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result, feed_sql.REFRESH_PRICE_MATRIX, awkward_dir)
    assert_files_sorted_and_bounded(
        tmp_path / "refreshed_matrix" / "counted", sort_bytes
    )


@pytest.mark.parametrize(
    "third", ["id", "4", "5", "NULL"], ids=["even", "changed", "kept", "null"]
)
def test_large_merge_joins_in_bounded_partitions(
    spark, table, tmp_path, monkeypatch, sort_bytes, few_partitions, third
):
    merged_dfs = []
    apply_changes = versioned.apply_changes

    def spy_apply_changes(*args):
        merged_dfs.append(apply_changes(*args))
        return merged_dfs[-1]

    monkeypatch.setattr(versioned, "apply_changes", spy_apply_changes)
    key_expr = f"int(IF(id % 3 = 0, {third}, id)) AS k"
    existing_df = spark.range(0, 3000, 1, 20).selectExpr(key_expr, "'old' AS v")
    changed_keys = {None, *range(0, 3200, 4)}
    target = VersionedTable(spark, str(tmp_path), ROWS, ["k"])
    target.replace(existing_df)
    target.merge(table(CHANGES_SCHEMA, [(k, "new", k == 8) for k in changed_keys]))
    unchanged_rows = [row for row in existing_df.collect() if row.k not in changed_keys]
    assert_rows(
        target.read(), unchanged_rows + [(k, "new") for k in changed_keys - {8}]
    )
    assert max_partition_rows(merged_dfs[0].filter("v = 'old'")) < 700


def test_large_key_lookup_uses_bounded_partitions(
    spark, tmp_path, sort_bytes, few_partitions
):
    df = spark.range(3000).selectExpr(
        "int(id DIV 2) AS k", "IF(id % 2 = 0, 'x', NULL) AS v"
    )
    target = VersionedTable(spark, str(tmp_path), ROWS, ["k", "v"])
    target.replace(df)
    lookup_keys = scratch.materialize(df.filter("v IS NULL OR k % 3 = 0"))
    result = target.read(matching=lookup_keys)
    assert_rows(result, lookup_keys.collect())
    assert max_partition_rows(result) < 300


def test_superseding_changes_are_filtered_in_bounded_partitions(spark, few_partitions):
    keys = spark.range(4000).selectExpr("id", "nullif(id, 1) AS k")
    changes = scratch.materialize(keys.selectExpr("k", "2L AS revision"))
    existing_df = keys.filter("id < 3000").selectExpr(
        "k", "nullif((id + 2) % 4, 0) AS revision"
    )
    result = filter_superseding_changes(changes, existing_df, ["k"], ["revision"])
    assert_rows(result, [(k, 2) for k in range(4000) if k >= 3000 or (k + 2) % 4 < 2])
    assert max_partition_rows(result) < 300


@pytest.mark.parametrize(
    ("pick", "winner"), [(latest_per_key, 5997), (earliest_per_key, 0)]
)
def test_hot_key_is_pre_aggregated_to_avoid_skew(
    spark, monkeypatch, few_partitions, pick, winner
):
    max_partition_sizes = []

    def spy_summarize(df, group_cols, **measures):
        if "k" in group_cols:
            max_partition_sizes.append(max_partition_rows(df))
        return summarize(df, group_cols, **measures)

    monkeypatch.setattr("deedlens.operators.changes.summarize", spy_summarize)
    df = spark.range(0, 6000, 1, 30).selectExpr("IF(id % 3 = 0, NULL, id) AS k", "id")
    expected = [(None, winner), *((n, n) for n in range(6000) if n % 3)]
    assert_rows(pick(df, ["k"], ["id"]), expected)
    assert max(max_partition_sizes) < 700


def test_partitioned_refresh_is_idempotent(
    spark, awkward_dir, tmp_path, sort_bytes, few_partitions
):
    for _ in range(2):
        result = feed.refresh_price_matrix(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(result, feed_sql.REFRESH_PRICE_MATRIX, awkward_dir)


def test_append_compacts_small_files_and_expires_old_versions(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_SMALL_FILES", 2)
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    log_table = VersionedTable(spark, str(tmp_path), ROWS)
    for key in range(9):
        log_table.append(table(ROWS, [(key, "x")]))
    assert_rows(log_table.read(), [(key, "x") for key in range(9)])
    assert (
        len(log_table.read().inputFiles()) <= 3 and len(list(tmp_path.glob("v*"))) <= 3
    )
    assert len(list(tmp_path.glob("commits/v*"))) == 2


def test_append_skips_duplicate_version_and_rejects_older_version(
    spark, table, tmp_path
):
    log_table = VersionedTable(spark, str(tmp_path / "log"), ROWS)
    assert not log_table.exists() and log_table.read().isEmpty()
    for version in (0, 0, 1, 1):
        log_table.append(table(ROWS, [(version, "x")]), version)
    with pytest.raises(ValueError, match="past version 0"):
        log_table.append(table(ROWS, []), 0)
    assert_rows(log_table.read(), [(0, "x"), (1, "x")])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (feed.merge_feed, feed_sql.MERGE_FEED),
        (feed.refresh_price_matrix, feed_sql.REFRESH_PRICE_MATRIX),
    ],
    ids=["sales", "cells"],
)
@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 0, 1)])
def test_batches_in_any_order_match_full_load(
    spark, tmp_path, monkeypatch, job, sql, order
):
    monkeypatch.setattr(versioned, "FILE_ROWS", 200)
    monkeypatch.setattr(versioned, "MAX_SMALL_FILES", 0)
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    tables = datasets.make_edge_case_tables()
    for run, batch_index in enumerate(order):
        # Only the first run receives the initial sales snapshot.
        inputs = {"sale_feed": tables["sale_feed"][batch_index::3]}
        inputs["house_sales"] = [] if run else tables["house_sales"]
        data_dir = datasets.write_tables(tmp_path / f"run{run}", **inputs)
        result = job(spark, data_dir, str(tmp_path / "work"))
    assert_matches_sql(result, sql, datasets.write_tables(tmp_path / "whole", **tables))


def test_interrupted_refresh_is_completed_before_next_batch(
    spark, tmp_path, monkeypatch
):
    sales = [
        {"sale_id": n, "zipcode": n, "yr_built": 1950, "price": 10.0 * n}
        for n in (1, 2, 3)
    ]
    commit = versioned.files.touch

    def refresh(name, *deliveries):
        inputs = {"house_sales": sales, "sale_feed": list(deliveries)}
        data_dir = datasets.write_tables(tmp_path / name, **inputs)
        return feed.refresh_price_matrix(spark, data_dir, str(tmp_path))

    def fail_on_sales_commit(spark, uri):
        if "/counted/commits/v000000001" in uri:
            raise OSError("stopped by the test")
        commit(spark, uri)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(versioned.files, "touch", fail_on_sales_commit)
        refresh("moved", datasets.make_delivery(1, sales[0] | {"zipcode": 2}))
    result = refresh("raised", datasets.make_delivery(2, sales[2] | {"price": 50.0}))
    expected = [
        (1, 1950, 1, 10.0, 0, None),
        (2, 1950, 1, 20.0, 2, 15.0),
        (3, 1950, 1, 30.0, 1, 50.0),
    ]
    assert_rows(result, expected)
    totals = feed.open_cell_totals(spark, f"{tmp_path}/refreshed_matrix").totals.read()
    assert_rows(totals.select("zipcode"), [(2,), (3,)])


def test_year_reloaded_without_prices_is_removed(spark, dir_of, tmp_path):
    sales = [
        {"sale_id": n, "sale_date": date(2010 + n % 2, 1, 1), "price": 9.0}
        for n in range(5)
    ]
    for rows in (sales, [sales[0] | {"price": None}]):
        running_drivers.overwrite_yearly_moments(
            read_sales(spark, dir_of(rows)), str(tmp_path)
        )
    result = running_drivers.correlations_by_year(spark, str(tmp_path))
    assert_rows(result.select("sale_year", "sale_count"), [(2011, 2)] * 19)


def test_years_can_be_added_and_reloaded_incrementally(spark, awkward_dir, tmp_path):
    sales = read_sales(spark, awkward_dir)
    moments_dir = str(tmp_path / "moments")
    for condition in ("< 2015", "= 2015 AND grade = 7", "= 2015"):
        running_drivers.overwrite_yearly_moments(
            sales.filter(f"year(sale_date) {condition}"), moments_dir
        )
    result = running_drivers.correlations_by_year(spark, moments_dir)
    assert_matches_sql(result, running_drivers_sql.CUMULATIVE_DRIVERS, awkward_dir)


def session_without_checkpoint_dir(master, recorded_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(session_without_checkpoint_dir("yarn", []))


def test_local_session_falls_back_to_temp_dir():
    recorded_dirs = []
    root = scratch.get_checkpoint_root(
        session_without_checkpoint_dir("local[2]", recorded_dirs)
    )
    assert recorded_dirs == [root] and Path(root).is_dir()


def test_scratch_dirs_are_unique_and_under_checkpoint_root(spark):
    first = scratch.create_scratch_dir(spark)
    second = scratch.create_scratch_dir(spark)
    assert first != second and first.startswith(scratch.get_checkpoint_root(spark))
