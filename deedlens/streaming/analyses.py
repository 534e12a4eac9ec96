"""Streaming versions of the report's analyses. State holds only aggregates, never individual sales."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import with_sql_columns, double, summarize
from deedlens.operators.moments import SAMPLE_STD_DEV_Y, moment_aggregates, pool_moments
from deedlens.plans import running_drivers
from deedlens.plans.combinations import combination_means, filter_extreme_means
from deedlens.plans.preparation import priced
from deedlens.scratch import resolve_job_dir
from deedlens.sources import files
from deedlens.sources.tables import stream_table
from deedlens.sources.versioned import VersionedTable
from deedlens.streaming.runner import create_session_with_capped_partitions, run_stream

# Shuffle partition cap for state that has a few rows per build year, regardless of sales volume.
STATE_PARTITIONS = 16


def live_extreme_groups(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Republish the feature combinations with extreme mean prices after each micro-batch."""
    job_dir = resolve_job_dir(spark, work_dir, "live_extreme_groups")
    means = combination_means(priced(stream_table(spark, data_dir, "house_sales")))
    output_table = VersionedTable(
        spark, files.join(job_dir, "extreme_groups"), means.schema
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.replace(filter_extreme_means(batch_df), batch_id)

    run_stream(means, job_dir, publish_batch, "complete", every)
    return output_table.read()


def live_renovation_stats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Republish price statistics by renovation status after each micro-batch.

    Sales with an unknown renovation year are aggregated separately by build year, because a house
    with a later build year can still arrive and reclassify them as renovated.
    """
    job_dir = resolve_job_dir(spark, work_dir, "live_renovation_stats")
    group_moments = summarize(
        running_drivers.with_pending_renovation(
            _stream_sales_with_capped_partitions(spark, data_dir)
        ),
        ["IsRenovated", "pending_built"],
        n="count(*)",
        newest_built="max(yr_built)",
        **moment_aggregates("price"),
    )
    schema = (
        "IsRenovated int, sale_count bigint, AveragePrice double, PriceStdDev double"
    )
    output_table = VersionedTable(
        spark, files.join(job_dir, "renovation_stats"), schema
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_build_year = double(batch_df.selectExpr("max(newest_built)").first()[0])
        resolved = with_sql_columns(
            batch_df,
            IsRenovated=f"IF({max_build_year} > pending_built, 1, IsRenovated)",
        )
        stats = pool_moments(resolved, ["IsRenovated"])
        result = with_sql_columns(
            stats, sale_count="n", AveragePrice="mean_y", PriceStdDev=SAMPLE_STD_DEV_Y
        )
        output_table.replace(result, batch_id)

    run_stream(group_moments, job_dir, publish_batch, "complete", every)
    return output_table.read()


def live_price_drivers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Republish every feature's correlation with price after each micro-batch."""
    job_dir = resolve_job_dir(spark, work_dir, "live_price_drivers")
    moments = running_drivers.feature_moments(
        _stream_sales_with_capped_partitions(spark, data_dir)
    )
    schema = "Feature string, sale_count bigint, Correlation double"
    output_table = VersionedTable(spark, files.join(job_dir, "price_drivers"), schema)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.replace(
            running_drivers.compute_overall_correlations(batch_df), batch_id
        )

    run_stream(moments, job_dir, publish_batch, "complete", every)
    return output_table.read()


def _stream_sales_with_capped_partitions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return stream_table(
        create_session_with_capped_partitions(spark, STATE_PARTITIONS),
        data_dir,
        "house_sales",
    )
