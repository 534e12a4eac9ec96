"""Renovation premium estimates, from a simple difference in means to repeat-sales analysis."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import with_sql_columns, double, summarize
from deedlens.operators.cleaning import flag
from deedlens.operators.joins import lookup_join
from deedlens.operators.resampling import bootstrap_means
from deedlens.operators.reshape import slot_name
from deedlens.operators.summaries import (
    contrast,
    fill_missing_slots,
    group_stats,
    matched_contrast,
)
from deedlens.plans.preparation import (
    RENOVATED_CONDITION,
    priced,
    build_resale_pairs,
    with_renovation_flag,
)
from deedlens.plans.publishing import publish
from deedlens.scratch import materialize
from deedlens.sources.tables import read_sales

PEER_SQFT_BUCKET_WIDTH = 500
BOOTSTRAP_RESAMPLES = 200

_COLUMN_RENAMES = {"flagged_count": "renovated_count", "flagged_mean": "renovated_mean"}


def write_renovation_stats(flagged: DataFrame, root: str | None) -> DataFrame:
    """Write price statistics for the output of ``with_renovation_flag`` to ``q3.csv``."""
    stats = group_stats(flagged, ["IsRenovated"], "price")
    renamed = stats.selectExpr(
        "IsRenovated", "mean AS AveragePrice", "std_dev AS PriceStdDev"
    )
    return publish(renamed, root, "q3.csv")


def renovation_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute price mean and standard deviation by renovation status and write ``q3.csv``."""
    return write_renovation_stats(_read_flagged_sales(spark, data_dir), work_dir)


def premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and percent difference in mean price of renovated vs. other houses."""
    comparison = contrast(
        _read_flagged_sales(spark, data_dir), "IsRenovated", "price"
    ).withColumnsRenamed(_COLUMN_RENAMES)
    return comparison.select("renovated_mean", "other_mean", "difference", "percent")


def premium_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renovation premium and its standard error for each zipcode."""
    comparison = contrast(
        _read_flagged_sales(spark, data_dir), "IsRenovated", "price", ["zipcode"]
    )
    return comparison.withColumnsRenamed(_COLUMN_RENAMES).select(
        "zipcode",
        "renovated_count",
        "other_count",
        "difference",
        "percent",
        "std_error",
    )


def matched_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium over unrenovated houses matched on zipcode, grade and size bucket."""
    sales = with_sql_columns(
        _read_flagged_sales(spark, data_dir),
        size_class=f"floor(sqft_living / {PEER_SQFT_BUCKET_WIDTH})",
    )
    comparison = matched_contrast(
        sales, "IsRenovated", "price", ["zipcode", "grade", "size_class"]
    )
    return comparison.withColumnsRenamed(_COLUMN_RENAMES)


def bootstrap_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the premium, its standard error and a 95% CI from 200 resamples of both groups."""
    means = bootstrap_means(
        _read_flagged_sales(spark, data_dir),
        "IsRenovated",
        [0, 1],
        "price",
        BOOTSTRAP_RESAMPLES,
    )
    diff_expr = (
        "max(IF(IsRenovated = 1, mean, NULL)) - max(IF(IsRenovated = 0, mean, NULL))"
    )
    resampled = "IF(resample > 0, gap, NULL)"
    tail_size = BOOTSTRAP_RESAMPLES // 40
    return summarize(
        summarize(means, ["resample"], gap=diff_expr),
        difference="max(IF(resample = 0, gap, NULL))",
        std_error=f"stddev_samp({resampled})",
        ci_low=f"get(sort_array(collect_list({resampled})), {tail_size - 1})",
        ci_high=f"get(sort_array(collect_list({resampled})), {BOOTSTRAP_RESAMPLES - tail_size - 1})",
    )


def fill_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare premiums with null renovation years set to the latest build year or 0, or dropped."""
    year_columns = ["yr_built", "yr_renovated"]
    totals = summarize(
        priced(read_sales(spark, data_dir)),
        year_columns,
        n="count(*)",
        total="sum(price)",
    )
    totals = materialize(totals)
    max_build_year = totals.selectExpr("max(yr_built)").first()[0]
    strategies = {"newest_year": double(max_build_year), "zero": "0", "drop": "NULL"}

    fills_expr = f"posexplode(array({', '.join(strategies.values())})) AS (slot, fill)"
    exploded = totals.selectExpr("*", fills_expr).filter(
        f"yr_renovated IS NOT NULL OR {slot_name(list(strategies))} != 'drop'"
    )
    flagged = flag(
        with_sql_columns(exploded, yr_renovated="nvl(yr_renovated, fill)"),
        "mark",
        RENOVATED_CONDITION,
    )
    stats = summarize(
        flagged,
        ["slot"],
        renovated_count="sum(n * mark)",
        other_count="sum(n * (1 - mark))",
        renovated_mean="try_divide(sum(total * mark), sum(n * mark))",
        other_mean="try_divide(sum(total * (1 - mark)), sum(n * (1 - mark)))",
    )
    all_stats = fill_missing_slots(stats, len(strategies)).fillna(
        0, ["renovated_count", "other_count"]
    )
    return all_stats.selectExpr(
        f"{slot_name(list(strategies))} AS treatment",
        "* EXCEPT (slot)",
        "renovated_mean - other_mean AS difference",
    )


def before_and_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resale after a renovation with resales over the same years without one.

    ``market_ratio`` is the geometric mean price ratio of those controls, and ``excess_ratio`` is
    the house's own ratio divided by it.
    """
    period_keys = ["year_before", "year_after"]
    pairs = build_resale_pairs(read_sales(spark, data_dir)).filter(
        "yr_renovated_after >= yr_renovated_before"
    )
    pairs = with_sql_columns(
        pairs, year_before="year(date_before)", year_after="year(date_after)"
    )
    pairs = materialize(pairs)
    market_ratios = summarize(
        pairs.filter("yr_renovated_after = yr_renovated_before"),
        period_keys,
        market_ratio="exp(avg(ln(price_after / price_before)))",
    )
    renovated = pairs.filter("yr_renovated_after > yr_renovated_before")
    return lookup_join(renovated, materialize(market_ratios), period_keys).selectExpr(
        "house_id",
        "date_after",
        "date_before",
        "price_before",
        "price_after",
        "market_ratio",
        "price_after / price_before / market_ratio AS excess_ratio",
    )


def _read_flagged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_renovation_flag(read_sales(spark, data_dir))
