"""Feature correlations, updated incrementally without rereading earlier sales.

A null renovation year is imputed with the latest build year, which later sales can increase. Such
rows are therefore aggregated separately per build year, and their renovation year and flag are
resolved only when the aggregates are read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import array, with_sql_columns, over, text
from deedlens.operators.cleaning import fill_constant, flag
from deedlens.operators.moments import (
    CORRELATION,
    PAIR_MOMENT_TYPES,
    pool_moments,
    target_moments,
)
from deedlens.operators.reshape import collect_axis_values, slot_name
from deedlens.operators.summaries import fill_missing_slots
from deedlens.plans.preparation import RANKED_FEATURES, RENOVATED_CONDITION, priced
from deedlens.schema import FEATURES, to_ddl
from deedlens.scratch import resolve_job_dir
from deedlens.sources.tables import read_sales

_GROUP_KEY_TYPES = {
    "pending": "boolean",
    "pending_built": "int",
    "built_known": "boolean",
}
_STORED_TYPES = {
    **_GROUP_KEY_TYPES,
    "feature": "string",
    **PAIR_MOMENT_TYPES,
    "sale_year": "int",
}


def with_pending_renovation(sales: DataFrame) -> DataFrame:
    """Return the priced sales with a provisional ``IsRenovated`` flag.

    Rows with a null renovation year are ``pending``, and ``pending_built`` is their build year.
    """
    return with_sql_columns(
        flag(priced(sales), "IsRenovated", RENOVATED_CONDITION),
        pending="yr_renovated IS NULL",
        pending_built="IF(yr_renovated IS NULL, yr_built, NULL)",
    )


def feature_moments(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate batch or streaming sales into a few thousand rows of moments per group."""
    flagged = with_sql_columns(
        with_pending_renovation(sales), built_known="yr_built IS NOT NULL"
    )
    filled = fill_constant(flagged, 0, FEATURES)
    return target_moments(filled, "price", RANKED_FEATURES, [*keys, *_GROUP_KEY_TYPES])


def finalize_correlations(moments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``sale_count`` and ``correlation`` per group and feature from ``feature_moments``."""
    max_build_year = (
        f"max(IF(feature = 'yr_built' AND built_known, max_x, NULL)) {over(keys)}"
    )
    imputed_value = """CASE WHEN pending AND feature = 'yr_renovated' THEN newest
                      WHEN pending AND feature = 'IsRenovated' THEN int(newest > pending_built)
                 END"""
    # Both features are constant within a pending group, so only their mean, min and max change.
    overrides = {
        stat: f"coalesce({imputed_value}, {stat})"
        for stat in ("mean_x", "min_x", "max_x")
    }
    pooled = pool_moments(
        with_sql_columns(with_sql_columns(moments, newest=max_build_year), **overrides),
        [*keys, "feature"],
    )
    return pooled.selectExpr(
        *keys, "feature", "n AS sale_count", f"{CORRELATION} AS correlation"
    )


def compute_overall_correlations(moments: DataFrame) -> DataFrame:
    """Run ``finalize_correlations`` on all moments. Every feature gets a row, even with no sales."""
    correlations = finalize_correlations(moments)
    slot = f"int(array_position({array(map(text, RANKED_FEATURES))}, feature) - 1)"
    return fill_missing_slots(
        with_sql_columns(correlations, slot=slot), len(RANKED_FEATURES)
    ).selectExpr(
        f"{slot_name(RANKED_FEATURES)} AS Feature",
        "nvl(sale_count, 0) AS sale_count",
        "correlation AS Correlation",
    )


def overwrite_yearly_moments(sales: DataFrame, moments_path: str) -> None:
    """Write moments partitioned by sale year, overwriting only the years present in ``sales``."""
    dated = with_sql_columns(
        sales.filter("sale_date IS NOT NULL"), sale_year="year(sale_date)"
    )
    # A placeholder row per year overwrites its partition even if it no longer has any priced sales.
    years = dated.select("sale_year").distinct()
    moments = feature_moments(dated, ["sale_year"]).unionByName(
        years, allowMissingColumns=True
    )
    writer = moments.repartition("sale_year").write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        moments_path, "overwrite", "sale_year"
    )


def correlations_by_year(spark: SparkSession, moments_path: str) -> DataFrame:
    """Compute cumulative correlations up to and including each stored year."""
    moments = (
        spark.read.schema(to_ddl(_STORED_TYPES)).parquet(moments_path).filter("n > 0")
    )
    years = array(collect_axis_values(moments, "sale_year"), "int")
    exploded = with_sql_columns(
        moments, up_to=f"explode(filter({years}, later -> later >= sale_year))"
    )
    return finalize_correlations(exploded, ["up_to"]).withColumnRenamed(
        "up_to", "sale_year"
    )


def cumulative_drivers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each feature's cumulative correlation with price, by sale year."""
    moments_path = resolve_job_dir(spark, work_dir, "feature_moments")
    overwrite_yearly_moments(read_sales(spark, data_dir), moments_path)
    return correlations_by_year(spark, moments_path)
