"""Incremental ingestion of sale CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.concurrency import run_in_parallel
from deedlens.functions.sql import with_sql_columns, summarize
from deedlens.plans.ingest import LoadTables, parse_sales
from deedlens.scratch import materialize
from deedlens.sources import deliveries, files
from deedlens.sources.versioned import VersionedTable
from deedlens.streaming.runner import run_stream

_LEDGER_SCHEMA = """file_name string, loaded_lines bigint, rejected_lines bigint,
             price_count bigint, price_sum double"""


def load_landed_files(
    spark: SparkSession, landing_dir: str, work_dir: str, every: str | None = None
) -> DataFrame:
    """Append well-formed lines from new files to ``sales`` and malformed lines to ``quarantine``.

    Returns the ingestion ledger: loaded and rejected line counts and mean loaded price per file.
    """
    tables = LoadTables.under(spark, work_dir)
    ledger = VersionedTable(spark, files.join(work_dir, "ledger"), _LEDGER_SCHEMA)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized = materialize(parse_sales(deliveries.with_sequence_ids(batch_df)))
        # A header is neither loaded nor rejected, but keeping it ensures its file has a ledger entry.
        well_formed_expr = "IF(line_no > 1, well_formed, NULL)"
        parsed = with_sql_columns(
            deliveries.number_lines(materialized, landing_dir),
            well_formed=well_formed_expr,
        )
        ledger_entries = summarize(
            parsed,
            ["file_name"],
            loaded_lines="count_if(well_formed)",
            rejected_lines="count_if(NOT well_formed)",
            price_count="count(price) FILTER (WHERE well_formed)",
            price_sum="sum(price) FILTER (WHERE well_formed)",
        )
        run_in_parallel(
            spark,
            lambda: tables.sales.append(parsed.filter("well_formed"), batch_id),
            lambda: tables.quarantine.append(
                parsed.filter("NOT well_formed"), batch_id
            ),
            lambda: ledger.append(ledger_entries, batch_id),
        )

    run_stream(
        deliveries.stream_text(spark, landing_dir), work_dir, load_batch, every=every
    )
    return summarize(
        ledger.read(),
        ["file_name"],
        loaded_lines="sum(loaded_lines)",
        rejected_lines="sum(rejected_lines)",
        avg_price="try_divide(sum(price_sum), sum(price_count))",
    )
