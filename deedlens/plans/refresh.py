"""End-to-end refresh job: ingest the CSV deliveries, merge the feed, and write the report."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.concurrency import run_in_parallel
from deedlens.plans import ingest, report
from deedlens.plans.charts import write_charts
from deedlens.plans.feed import SaleStore
from deedlens.plans.report import ReportOptions
from deedlens.schema import SALE_COLUMNS
from deedlens.scratch import resolve_job_dir, stage
from deedlens.sources import files
from deedlens.sources.tables import from_rows, read_sales, read_table

BROAD_OPTIONS = ReportOptions(
    low_tail=0.1, high_tail=0.9, rank_error=0, top_features=10
)


def load_merge_report(
    sales: DataFrame,
    lines: DataFrame,
    feed: DataFrame,
    output_root: str,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Build the sales table from all three inputs, write the report, and return a one-row summary.

    ``lines`` are the numbered lines of delivered CSV files (see ``sources.deliveries``). Writes
    ``stored_sales``, the ``quarantine`` of malformed lines, five report directories and three chart
    tables under ``output_root``. A rerun rebuilds all of them, including after an interruption.
    """
    spark = sales.sparkSession
    store = SaleStore(spark, files.join(output_root, "stored_sales"))
    parsed = stage(ingest.parse_sales(lines.filter("line_no > 1")))
    valid_sales = parsed.filter("well_formed").select(*SALE_COLUMNS)
    quarantine = ingest.LoadTables.under(spark, output_root).quarantine
    run_in_parallel(
        spark,
        lambda: store.replace(sales.select(*SALE_COLUMNS).unionByName(valid_sales)),
        lambda: quarantine.replace(parsed.filter("NOT well_formed")),
    )
    store.merge(feed)

    merged = store.read().select(*SALE_COLUMNS)
    outputs, _ = run_in_parallel(
        spark,
        lambda: report.write_report(merged, output_root, options),
        lambda: write_charts(merged, output_root, options),
    )
    *metrics, findings = run_in_parallel(
        spark,
        merged.count,
        outputs.extreme_groups.count,
        lambda: report.sum_matrix_cells(outputs.matrix),
        outputs.findings,
    )
    schema = (
        f"sale_count bigint, q1_rows bigint, q2_sum double, {report.FINDINGS_SCHEMA}"
    )
    return from_rows(spark, [(*metrics, *findings)], schema)


def refresh_folder(
    spark: SparkSession,
    tables_dir: str,
    output_root: str,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Run ``load_merge_report`` on the sales, CSV lines and feed tables in ``tables_dir``."""
    lines, feed = (
        read_table(spark, tables_dir, name) for name in ("house_csv_lines", "sale_feed")
    )
    return load_merge_report(
        read_sales(spark, tables_dir), lines, feed, output_root, options
    )


def broad_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full refresh with exact 10% tails and the top ten features."""
    return refresh_folder(
        spark, data_dir, resolve_job_dir(spark, work_dir, "broad_report"), BROAD_OPTIONS
    )
