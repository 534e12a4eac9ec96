"""Deduplicate and validate sales, and publish the cleaned table."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.concurrency import run_in_parallel
from deedlens.functions.sql import with_sql_columns, summarize
from deedlens.operators.joins import lookup_join
from deedlens.schema import MIN_MARKET_PRICE, SALE_COLUMNS
from deedlens.scratch import resolve_job_dir, materialize, stage
from deedlens.sources.tables import read_sales, write_table

_STATUS = f"""CASE WHEN versions > 1 THEN 'conflicting_id'
                   WHEN price IS NULL THEN 'no_price'
                   WHEN price < {MIN_MARKET_PRICE} THEN 'token_price'
                   ELSE 'kept' END"""


def screen(sales: DataFrame) -> DataFrame:
    """Deduplicate sales, adding each distinct row's ``copy_count`` and validation ``status``.

    The status is the first that applies: 'conflicting_id' if a different row has the same id,
    'no_price', 'token_price' for a gift, or else 'kept'. Null equals null, and NaN equals NaN.
    """
    deduped = stage(summarize(sales, SALE_COLUMNS, copy_count="count(*)"))
    conflicts = summarize(deduped, ["sale_id"], versions="count(*)").filter(
        "versions > 1"
    )
    joined = lookup_join(deduped, materialize(conflicts), ["sale_id"])
    return with_sql_columns(joined, status=_STATUS).drop("versions")


def clean_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish valid sales, quarantine the rest, and return every distinct row with its status.

    Writes the ``house_sales`` and ``quarantine`` tables to the job directory, which can then be the
    ``data_dir`` of any analysis. Nothing is published unless row counts reconcile with the input.
    A rerun overwrites both tables, even after an interrupted run.
    """
    sales = read_sales(spark, data_dir)
    screened = stage(screen(sales))
    valid = screened.filter("status = 'kept'")
    quarantined = screened.filter("status != 'kept'")
    total, *counts = run_in_parallel(
        spark,
        sales.count,
        valid.count,
        quarantined.count,
        lambda: screened.selectExpr("nvl(sum(copy_count - 1), 0)").first()[0],
    )
    if sum(counts) != total:
        raise RuntimeError(
            f"the kept, quarantined and repeated rows {counts} aren't {total} in all"
        )

    job_dir = resolve_job_dir(spark, work_dir, "clean_sales")
    run_in_parallel(
        spark,
        lambda: write_table(valid.select(*SALE_COLUMNS), job_dir, "house_sales"),
        lambda: write_table(quarantined, job_dir, "quarantine"),
    )
    return screened
