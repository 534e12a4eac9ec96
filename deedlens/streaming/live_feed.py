"""Streaming jobs on the change feed of sale reports, corrections and withdrawals.

Deliveries are processed however late they arrive, so there is no watermark. The streaming queries
are stateless: each micro-batch is compared with the stored sales, and only the files containing
affected sales and totals are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession

from deedlens.concurrency import run_in_parallel
from deedlens.functions.calendar import utc_week_start
from deedlens.functions.sql import with_sql_columns, double
from deedlens.operators.changes import earliest_per_key, filter_superseding_changes
from deedlens.operators.joins import lookup_join
from deedlens.operators.quantiles import exact_quantiles_with_overall
from deedlens.operators.tails import HIGH_TAIL, LOW_TAIL
from deedlens.plans import feed
from deedlens.plans.preparation import priced
from deedlens.plans.price_totals import DECIMAL_PRICE_EXPR, PriceTotals
from deedlens.scratch import resolve_job_dir, materialize
from deedlens.sources import files
from deedlens.sources.tables import read_sales, stream_table
from deedlens.sources.versioned import VersionedTable
from deedlens.streaming.runner import run_stream

ARRIVAL_ORDER = ("received_at", "delivery_id")
WEEK_KEYS = ("zipcode", "week_start")
WEEKLY_MEASURES = {
    "sale_count": "IF(late, 0L, 1L)",
    "late_count": "IF(late, 1L, 0L)",
    "price_total": f"IF(late, 0, {DECIMAL_PRICE_EXPR})",
}

# Zipcodes with fewer historical prices than this fall back to the market-wide thresholds.
MIN_ALERT_HISTORY = 100


def current_sales(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table with the latest version of each reported sale.

    Withdrawals are kept as tombstones, so a late-arriving older revision can't restore a sale.
    """
    job_dir = resolve_job_dir(spark, work_dir, "current_sales")
    store = feed.SaleStore(spark, files.join(job_dir, "sales"))
    run_stream(
        stream_table(spark, data_dir, "sale_feed"), job_dir, store.merge, every=every
    )
    return store.read()


def live_price_matrix(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain mean prices by zipcode and build year, retracting corrected sales from their old cells."""
    job_dir = resolve_job_dir(spark, work_dir, "live_price_matrix")
    cell_totals = feed.open_cell_totals(spark, job_dir)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        cell_totals.recount(
            feed.build_change_set(batch_df, cell_totals.counted, batch_id), batch_id
        )

    run_stream(
        stream_table(spark, data_dir, "sale_feed"), job_dir, update_totals, every=every
    )
    return cell_totals.means()


def weekly_prices(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish the weekly count and mean price of initial sale reports per zipcode.

    Deliveries are deduplicated to the earliest received per sale, regardless of processing order.
    Reports delayed by over 72 hours are counted separately and also written to ``late_reports``.
    """
    job_dir = resolve_job_dir(spark, work_dir, "weekly_prices")
    deliveries = priced(stream_table(spark, data_dir, "sale_feed"), "recorded_at")
    reports = deliveries.filter("revision = 1 AND NOT voided").selectExpr(
        "sale_id",
        *ARRIVAL_ORDER,
        "recorded_at",
        "zipcode",
        "price",
        f"{utc_week_start('recorded_at')} AS week_start",
        f"{feed.DELAY_HOURS} > {feed.LATE_AFTER_HOURS} AS late",
    )
    weekly_totals = PriceTotals(
        spark, job_dir, reports.schema, WEEK_KEYS, WEEKLY_MEASURES
    )
    schema = reports.drop("late").schema
    late_reports = VersionedTable(
        spark, files.join(job_dir, "late_reports"), schema, ["sale_id"]
    )

    def update_tables(batch_df: DataFrame, batch_id: int) -> None:
        earliest_reports = earliest_per_key(batch_df, ["sale_id"], ARRIVAL_ORDER)
        candidates = materialize(with_sql_columns(earliest_reports, deleted="false"))
        existing = weekly_totals.counted.read(batch_id, candidates)
        changes = filter_superseding_changes(
            candidates, existing, ["sale_id"], ARRIVAL_ORDER, latest_wins=False
        )
        run_in_parallel(
            spark,
            lambda: weekly_totals.recount(changes, batch_id),
            lambda: late_reports.merge(
                with_sql_columns(changes, deleted="NOT late"), batch_id
            ),
        )

    run_stream(reports, job_dir, update_tables, every=every)
    return weekly_totals.means()


def price_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record an alert for each delivery priced in the top or bottom 1% of its zipcode's past sales.

    Thresholds are persisted on the first run, so a restarted stream uses the same values.
    """
    job_dir = resolve_job_dir(spark, work_dir, "price_alerts")
    bounds_schema = "low_price double, high_price double"
    thresholds_table = VersionedTable(
        spark, files.join(job_dir, "thresholds"), f"zipcode int, {bounds_schema}"
    )
    if not thresholds_table.exists():
        thresholds_table.replace(alert_thresholds(read_sales(spark, data_dir)))
    thresholds = thresholds_table.read()
    _, market_low, market_high = thresholds.filter("zipcode IS NULL").first() or (
        None,
        None,
        None,
    )

    schema = f"delivery_id bigint, sale_id bigint, zipcode int, price double, {bounds_schema}"
    alerts = VersionedTable(spark, files.join(job_dir, "alerts"), schema)

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with_thresholds = with_sql_columns(
            lookup_join(batch_df, thresholds, ["zipcode"]),
            low_price=f"nvl(low_price, {double(market_low)})",
            high_price=f"nvl(high_price, {double(market_high)})",
        )
        alerts.append(
            with_thresholds.filter("price <= low_price OR price >= high_price"),
            batch_id,
        )

    deliveries = priced(stream_table(spark, data_dir, "sale_feed")).filter("NOT voided")
    reports = deliveries.select("delivery_id", "sale_id", "zipcode", "price")
    run_stream(reports, job_dir, append_alerts, every=every)
    return alerts.read()


def alert_thresholds(sales: DataFrame) -> DataFrame:
    """Return the exact 1st and 99th price percentiles for each zipcode with enough history.

    The row with a null zipcode holds the market-wide thresholds.
    """
    quantiles = {"low_price": LOW_TAIL, "high_price": HIGH_TAIL}
    thresholds = exact_quantiles_with_overall(sales, "price", quantiles, "zipcode")
    return thresholds.filter(f"zipcode IS NULL OR value_count >= {MIN_ALERT_HISTORY}")
