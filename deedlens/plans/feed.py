"""Incremental merges of new, corrected and withdrawn sales into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.calendar import hours_between, utc_week_start
from deedlens.functions.sql import with_sql_columns, summarize
from deedlens.operators.changes import latest_per_key, filter_superseding_changes
from deedlens.plans.preparation import priced
from deedlens.plans.price_totals import DECIMAL_PRICE_EXPR, PriceTotals
from deedlens.schema import CELL_KEYS, SALE_COLUMNS, TABLE_TYPES, to_ddl
from deedlens.scratch import resolve_job_dir, materialize
from deedlens.sources import files
from deedlens.sources.tables import read_sales, read_table
from deedlens.sources.versioned import VersionedTable

PRECEDENCE = ("revision", "delivery_id")
DELAY_HOURS = hours_between("recorded_at", "received_at")
LATE_AFTER_HOURS = 72
CELL_AMOUNTS = {"sale_count": "1L", "price_total": DECIMAL_PRICE_EXPR}


class SaleStore:
    """A sales table that tracks each row's source revision and delivery id, if any.

    Withdrawals are kept as tombstones, so feed batches can be replayed or applied out of order.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = _feed_schema(["sale_id", *PRECEDENCE, *SALE_COLUMNS[1:], "voided"])
        self.table = VersionedTable(spark, root, schema, ["sale_id"])

    def replace(self, sales: DataFrame) -> None:
        """Overwrite the table with baseline sales, which any delivery supersedes."""
        self.table.replace(_with_default_feed_metadata(sales))

    def merge(self, feed: DataFrame, version: int | None = None) -> None:
        """Upsert a batch of deliveries, reading and rewriting only the affected files."""
        self.table.merge(build_change_set(feed, self.table, version), version)

    def read(self) -> DataFrame:
        """Return the current sales, excluding withdrawals."""
        return self.table.read().filter("NOT voided").drop("voided")


def build_change_set(
    feed: DataFrame, table: VersionedTable, version: int | None
) -> DataFrame:
    """Build a batch's change set against the sales table's snapshot before ``version``.

    For each sale, the highest revision across the batch and the table takes precedence, with ties
    broken by the highest delivery id. A withdrawal is kept as a tombstone with a null price.
    """
    deliveries = with_sql_columns(feed, price="IF(voided, NULL, price)").select(
        *table.schema.names
    )
    latest = latest_per_key(deliveries, ["sale_id"], PRECEDENCE)
    changes = materialize(with_sql_columns(latest, deleted="false"))
    return filter_superseding_changes(
        changes, table.read(version, changes), ["sale_id"], PRECEDENCE
    )


def open_cell_totals(spark: SparkSession, root: str) -> PriceTotals:
    """Open the stored price matrix: totals for each zipcode and build year with a priced sale."""
    schema = _feed_schema(["sale_id", *PRECEDENCE, *CELL_KEYS, "price"])
    return PriceTotals(spark, root, schema, CELL_KEYS, CELL_AMOUNTS)


def merge_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored sales table and return the current sales.

    The source sales are read only for the initial load. The feed may be any batch of deliveries.
    """
    store = SaleStore(spark, resolve_job_dir(spark, work_dir, "merged_sales"))
    if not store.table.exists():
        store.replace(read_sales(spark, data_dir))
    store.merge(read_table(spark, data_dir, "sale_feed"))
    return store.read().select(*SALE_COLUMNS)


def refresh_price_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the stored price matrix and return each cell's initial and current values.

    The source sales are read only for the initial load. The feed may be any batch of deliveries.
    """
    root = resolve_job_dir(spark, work_dir, "refreshed_matrix")
    cell_totals = open_cell_totals(spark, root)
    initial_totals = VersionedTable(
        spark, files.join(root, "first_totals"), cell_totals.totals.schema
    )
    if not initial_totals.exists():
        cell_totals.start_from(
            _with_default_feed_metadata(priced(read_sales(spark, data_dir)))
        )
        initial_totals.replace(cell_totals.totals.read())

    # Stage each batch before applying it, so the next run can finish it after an interruption.
    schema = f"{_feed_schema(cell_totals.counted.schema.names)}, deleted boolean"
    staged_batch = VersionedTable(spark, files.join(root, "last_batch"), schema)
    if staged_batch.version > cell_totals.version:
        cell_totals.recount(staged_batch.read(), staged_batch.version)
    changes = build_change_set(
        read_table(spark, data_dir, "sale_feed"), cell_totals.counted, None
    )
    staged_batch.replace(changes, cell_totals.version + 1)
    cell_totals.recount(changes, staged_batch.version)

    initial_means = cell_totals.means(initial_totals.read()).toDF(
        *CELL_KEYS, "old_count", "old_avg_price"
    )
    current_means = cell_totals.means().toDF(*CELL_KEYS, "new_count", "new_avg_price")
    return summarize(
        initial_means.unionByName(current_means, allowMissingColumns=True),
        CELL_KEYS,
        old_count="nvl(max(old_count), 0)",
        old_avg_price="max(old_avg_price)",
        new_count="nvl(max(new_count), 0)",
        new_avg_price="max(new_avg_price)",
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed volume and latency by UTC week of arrival.

    ``bad_clock_count`` counts deliveries whose ``recorded_at`` is null or after ``received_at``;
    they are excluded from the latency metrics.
    """
    deliveries = with_sql_columns(
        read_table(spark, data_dir, "sale_feed"),
        week_start=utc_week_start("received_at"),
        delay=f"IF(recorded_at <= received_at, {DELAY_HOURS}, NULL)",
    )
    return summarize(
        deliveries,
        ["week_start"],
        report_count="count_if(NOT voided AND revision <= 1)",
        correction_count="count_if(NOT voided AND revision > 1)",
        withdrawal_count="count_if(voided)",
        late_count=f"count_if(delay > {LATE_AFTER_HOURS})",
        bad_clock_count="count_if(delay IS NULL)",
        avg_delay_hours="avg(delay)",
        max_delay_hours="max(delay)",
    )


def _with_default_feed_metadata(sales: DataFrame) -> DataFrame:
    return with_sql_columns(
        sales, revision="int(NULL)", delivery_id="bigint(NULL)", voided="false"
    )


def _feed_schema(columns: Sequence[str]) -> str:
    return to_ddl({column: TABLE_TYPES["sale_feed"][column] for column in columns})
