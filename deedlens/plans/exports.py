"""CSV exports. Each job returns the rows read back from its output files."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.operators.ordering import ascending, number_rows
from deedlens.operators.summaries import group_mean
from deedlens.scratch import resolve_job_dir
from deedlens.sources.csv import write_csv
from deedlens.sources.tables import read_sales, read_table

EXPORT_ORDER = ("zipcode", "yr_built", "sale_id", "price")


def export_sorted_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all sales as part files, globally sorted by zipcode when read in file name order."""
    sales = read_sales(spark, data_dir).select(*EXPORT_ORDER)
    numbered = number_rows(sales, ascending(*EXPORT_ORDER)).select(
        "position", *EXPORT_ORDER
    )
    return write_csv(
        numbered,
        resolve_job_dir(spark, work_dir, "sorted_sales.csv"),
        single_file=False,
    )


def export_listings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the listings, preserving free text except that empty remarks read back as null."""
    listings = read_table(spark, data_dir, "house_listings")
    return write_csv(
        listings, resolve_job_dir(spark, work_dir, "listings.csv"), single_file
    )


def export_zipcode_prices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the count of priced sales and the mean price per zipcode to a single file."""
    means = group_mean(
        read_sales(spark, data_dir), ["zipcode"], "price", "avg_price", "sale_count"
    )
    return write_csv(
        means,
        resolve_job_dir(spark, work_dir, "zipcode_prices.csv"),
        order_by=["zipcode"],
    )
