"""Tests that streams match batch results regardless of micro-batch boundaries or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from deedlens.plans import feed
from deedlens.plans.ingest import LoadTables
from deedlens.sources import files, tables, versioned
from deedlens.sources.versioned import VersionedTable
from deedlens.streaming import analyses, analyses_sql, live_feed, live_feed_sql
from deedlens.streaming.landing import load_landed_files
from tests import datasets
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    assert_files_sorted_and_bounded,
    max_partition_rows,
)
from tests.datasets import FEED_START, VALID_LINE, HEADER

STREAMS = [
    (analyses.live_extreme_groups, "house_sales", analyses_sql.LIVE_EXTREME_GROUPS),
    (analyses.live_renovation_stats, "house_sales", analyses_sql.LIVE_RENOVATION_STATS),
    (analyses.live_price_drivers, "house_sales", analyses_sql.LIVE_PRICE_DRIVERS),
    (live_feed.current_sales, "sale_feed", live_feed_sql.CURRENT_SALES),
    (live_feed.live_price_matrix, "sale_feed", live_feed_sql.LIVE_PRICE_MATRIX),
    (live_feed.weekly_prices, "sale_feed", live_feed_sql.WEEKLY_PRICES),
    (live_feed.price_alerts, "sale_feed", live_feed_sql.PRICE_ALERTS),
]


def crash_after_first_commit(monkeypatch, run_stream):
    """Run a stream and inject a failure after one of its tables commits the next batch."""
    commit, remaining_commits = files.touch, [True]

    def commit_then_fail(spark, uri):
        if remaining_commits and remaining_commits.pop():
            commit(spark, uri)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "touch", commit_then_fail)
        run_stream()


@pytest.mark.parametrize(
    ("job", "source", "sql"), STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_restart_processes_rows_exactly_once(
    spark, tmp_path, monkeypatch, job, source, sql
):
    monkeypatch.setattr(tables, "BATCH_BYTES", 1)
    monkeypatch.setattr(versioned, "FILE_ROWS", 150)
    monkeypatch.setattr(versioned, "MAX_SMALL_FILES", 1)
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    inputs = datasets.make_edge_case_tables()
    # The newest houses arrive last, forcing rows from earlier batches to be reclassified.
    rows = sorted(inputs[source], key=lambda row: row.get("yr_built") or 0)
    data_dir = datasets.write_tables(
        tmp_path / "data", **{**inputs, source: rows[:150]}
    )

    def run_stream():
        return job(spark, data_dir, str(tmp_path / "work"))

    run_stream()
    for batch in (rows[150:250], rows[250:350], rows[350:]):
        datasets.add_file(data_dir, source, batch)
    crash_after_first_commit(monkeypatch, run_stream)
    assert_matches_sql(run_stream(), sql, data_dir)
    assert_matches_sql(run_stream(), sql, data_dir)


def test_large_micro_batch_writes_sorted_bounded_files(
    spark, awkward_dir, tmp_path, sort_bytes
):
    result = live_feed.current_sales(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result, live_feed_sql.CURRENT_SALES, awkward_dir)
    assert_files_sorted_and_bounded(tmp_path / "current_sales" / "sales", sort_bytes)


def test_large_micro_batch_is_deduplicated_in_bounded_partitions(
    spark, tmp_path, monkeypatch, few_partitions
):
    max_partition_sizes = []
    latest_per_key = feed.latest_per_key

    def spy_latest_per_key(*args):
        max_partition_sizes.append(
            max_partition_rows(latest_df := latest_per_key(*args))
        )
        return latest_df

    monkeypatch.setattr(feed, "latest_per_key", spy_latest_per_key)
    deliveries = [
        datasets.make_delivery(n, {"sale_id": n if n % 3 else 0}) for n in range(600)
    ]
    data_dir = datasets.write_tables(tmp_path / "data", 3, sale_feed=deliveries)
    result = live_feed.current_sales(spark, data_dir, str(tmp_path))
    assert_matches_sql(result, live_feed_sql.CURRENT_SALES, data_dir)
    assert max(max_partition_sizes) < 60


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path):
    first, second = (datasets.make_delivery(n, {"sale_id": n}) for n in (1, 2))
    data_dir = datasets.write_tables(tmp_path / "data", sale_feed=[first])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(live_feed.current_sales, spark, data_dir, every="1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        datasets.add_file(data_dir, "sale_feed", [second])
        query.processAllAvailable()
        query.stop()
    assert_rows(future.result().select("sale_id"), [(1,), (2,)])


def test_small_state_uses_few_partitions_without_changing_session_conf(
    spark, settings, uniform_dir, tmp_path, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": 500})
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "set", lambda name, value: pytest.fail(f"{name} was changed")
        )
        analyses.live_renovation_stats(spark, uniform_dir, str(tmp_path))
    assert (
        len(list(tmp_path.glob("*/progress/state/0/[0-9]*")))
        == analyses.STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_unbounded_state_uses_all_shuffle_partitions(
    spark, settings, uniform_dir, tmp_path
):
    settings({"spark.sql.shuffle.partitions": 19})
    analyses.live_extreme_groups(spark, uniform_dir, str(tmp_path))
    assert len(list(tmp_path.glob("*/progress/state/0/[0-9]*"))) == 19


def test_extreme_prices_are_aggregated_and_retracted_without_precision_loss(
    spark, tmp_path
):
    cell = {"zipcode": 1, "yr_built": 1950}
    prices = enumerate([250_000.01, 1e25, 1e29, 1.5e308, 1.5e308])
    deliveries = [
        datasets.make_delivery(n, {"sale_id": n, "price": price, **cell})
        for n, price in prices
    ]
    data_dir = datasets.write_tables(tmp_path / "data", sale_feed=deliveries)
    assert_rows(
        live_feed.live_price_matrix(spark, data_dir, str(tmp_path)),
        [(1, 1950, 5, 6e307)],
    )
    retractions = [
        datasets.make_delivery(9 + n, {"sale_id": n}, 2, voided=True)
        for n in range(1, 5)
    ]
    datasets.add_file(data_dir, "sale_feed", retractions)
    cells = live_feed.live_price_matrix(spark, data_dir, str(tmp_path))
    assert_rows(cells, [(1, 1950, 1, 250_000.01)], tolerance=0)


def test_out_of_order_on_time_delivery_removes_report_from_late_table(spark, tmp_path):
    late_fields = {
        "price": 5.0,
        "zipcode": 1,
        "received_at": FEED_START.replace(day=20),
    }
    deliveries = [
        datasets.make_delivery(n, {"sale_id": n, **late_fields}) for n in (1, 2)
    ]
    data_dir = datasets.write_tables(tmp_path / "data", sale_feed=deliveries)
    live_feed.weekly_prices(spark, data_dir, str(tmp_path))
    late_dir = f"{tmp_path}/weekly_prices/late_reports"
    late_table = VersionedTable(spark, late_dir, "sale_id bigint", ["sale_id"])
    assert_rows(late_table.read(), [(1,), (2,)])

    on_time_delivery = datasets.make_delivery(
        3, {"sale_id": 1, "price": 7.0, "zipcode": 1}
    )
    datasets.add_file(data_dir, "sale_feed", [on_time_delivery])
    weekly_prices = live_feed.weekly_prices(spark, data_dir, str(tmp_path))
    assert_rows(weekly_prices, [(1, FEED_START.date(), 1, 1, 7.0)])
    assert_rows(late_table.read(), [(2,)])


def test_landed_files_are_loaded_exactly_once_and_reconciled(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    work_dir = str(tmp_path / "work")
    landing_dir.mkdir()

    def run_stream():
        return load_landed_files(spark, str(landing_dir), work_dir)

    # The malformed lines are synthetic test data.
    (landing_dir / "a b+c.csv").write_text(
        "\r\n".join([HEADER, VALID_LINE, "", HEADER, VALID_LINE])
    )
    run_stream()
    (landing_dir / "late.csv").write_text(
        f"{HEADER}\n{VALID_LINE.replace('5e5', '')}\noops\n"
    )
    (landing_dir / "bare.csv").write_text(HEADER + "\n")
    crash_after_first_commit(monkeypatch, run_stream)

    expected_ledger = [
        ("a b+c.csv", 2, 2, 5e5),
        ("late.csv", 1, 1, None),
        ("bare.csv", 0, 0, None),
    ]
    assert_rows(run_stream(), expected_ledger)
    load_tables = LoadTables.under(spark, work_dir)
    lineage = load_tables.sales.read().select("file_name", "line_no")
    assert_rows(lineage, [("a b+c.csv", 2), ("a b+c.csv", 5), ("late.csv", 2)])
    expected_quarantine = [
        ("a b+c.csv", 3, ""),
        ("a b+c.csv", 4, HEADER),
        ("late.csv", 3, "oops"),
    ]
    assert_rows(load_tables.quarantine.read(), expected_quarantine)
