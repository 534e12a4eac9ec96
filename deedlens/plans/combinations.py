"""Find combinations of bedrooms, bathrooms and living area with unusually high or low prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlens.functions.sql import with_sql_columns, summarize
from deedlens.operators import tails
from deedlens.operators.effects import pair_effects
from deedlens.operators.quantiles import drop_missing
from deedlens.operators.reshape import slot_name, stack_columns
from deedlens.operators.series import with_rate_of_change
from deedlens.operators.summaries import cube_stats, group_mean
from deedlens.operators.tails import HIGH_TAIL, LOW_TAIL
from deedlens.plans.preparation import priced
from deedlens.plans.publishing import publish
from deedlens.schema import COMBINATION_KEYS
from deedlens.scratch import materialize
from deedlens.sources.tables import read_sales

PAIRED_FEATURES = (
    *COMBINATION_KEYS,
    "floors",
    "waterfront",
    "view",
    "condition",
    "grade",
    "yr_built",
    "zipcode",
)
ROOMS = ("bedrooms", "bathrooms")
LOW_CARDINALITY_GROUPS = (
    ROOMS,
    ("floors", "waterfront", "view"),
    ("condition", "grade"),
)
GRID_SQFT = 500

# A combination is common if it accounts for at least 1 / COMMON_ONE_IN of all sales.
COMMON_ONE_IN = 2000


def combination_means(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Return ``sale_count`` (non-null prices) and ``avg_price`` per combination, including null keys."""
    return group_mean(
        sales, [*extra_keys, *COMBINATION_KEYS], "price", "avg_price", "sale_count"
    )


def filter_extreme_means(
    means: DataFrame,
    low: float = LOW_TAIL,
    high: float = HIGH_TAIL,
    rank_error: float = 0,
) -> DataFrame:
    """Return the ``combination_means`` rows in either tail, weighting all combinations equally."""
    return tails.tails(materialize(means), "avg_price", low, high, rank_error).drop(
        "tail"
    )


def label_combination_tails(
    sales: DataFrame,
    low: float = LOW_TAIL,
    high: float = HIGH_TAIL,
    rank_error: float = 0,
) -> DataFrame:
    """Return each combination's mean price and whether it falls in either tail."""
    means = materialize(combination_means(sales))
    labelled = tails.label_tails(means, "avg_price", low, high, rank_error)
    return labelled.selectExpr(
        *COMBINATION_KEYS, "avg_price", "tail IS NOT NULL AS is_significant"
    )


def write_extreme_groups(
    sales: DataFrame,
    output_root: str | None,
    low: float,
    high: float,
    rank_error: float,
) -> DataFrame:
    """Write the combinations with extreme mean prices to ``q1.csv``."""
    extreme_means = filter_extreme_means(
        combination_means(priced(sales)), low, high, rank_error
    )
    return publish(extreme_means.drop("sale_count"), output_root, "q1.csv")


def extreme_groups(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    low_tail: float = LOW_TAIL,
    high_tail: float = HIGH_TAIL,
    rank_error: float = 0,
) -> DataFrame:
    """Return combinations in either mean-price tail (1% by default) and write them to ``q1.csv``."""
    sales = read_sales(spark, data_dir)
    return write_extreme_groups(sales, work_dir, low_tail, high_tail, rank_error)


def mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price of each combination."""
    return group_mean(
        read_sales(spark, data_dir), COMBINATION_KEYS, "price", "avg_price"
    )


def labelled_groups(
    spark: SparkSession,
    data_dir: str,
    low_tail: float = LOW_TAIL,
    high_tail: float = HIGH_TAIL,
    rank_error: float = 0,
) -> DataFrame:
    """Return the scatter chart data: every combination, flagged if its mean price is in a tail."""
    return label_combination_tails(
        read_sales(spark, data_dir), low_tail, high_tail, rank_error
    )


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the scatter chart data and count combinations, extreme combinations and sales per bin."""
    binned = with_sql_columns(
        _label_combination_tails(priced(read_sales(spark, data_dir))),
        bathrooms_from="floor(bathrooms)",
        sqft_from=f"floor(sqft_living / {GRID_SQFT}) * {GRID_SQFT}",
    )
    return summarize(
        binned,
        ["bedrooms", "bathrooms_from", "sqft_from"],
        group_count="count(*)",
        low_groups="count_if(tail IN ('low', 'both'))",
        high_groups="count_if(tail IN ('high', 'both'))",
        sale_count="sum(sale_count)",
    )


def extreme_groups_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom and top 1% of combinations by mean price within each zipcode."""
    means = materialize(
        combination_means(priced(read_sales(spark, data_dir)), "zipcode")
    )
    return tails.tails_by_group(means, ["zipcode"], "avg_price")


def combination_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics for every subset of the three features, including the grand total.

    ``left_out`` is a bitmask of excluded features: bedrooms = 4, bathrooms = 2, living area = 1.
    """
    return cube_stats(
        priced(read_sales(spark, data_dir)), COMBINATION_KEYS, "price"
    ).selectExpr(
        "left_out",
        *COMBINATION_KEYS,
        "value_count AS sale_count",
        "mean AS avg_price",
        "std_dev AS price_std_dev",
    )


def feature_pair_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of price variance explained by each pair of features."""
    return pair_effects(
        read_sales(spark, data_dir), PAIRED_FEATURES, "price", LOW_CARDINALITY_GROUPS
    )


def room_marginal_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in mean price per additional bedroom or bathroom, at each room count."""
    rooms = drop_missing(
        stack_columns(priced(read_sales(spark, data_dir)), ROOMS, ["price"]), "value"
    )
    means = group_mean(rooms, ["slot", "value"], "price", "avg_price", "sale_count")
    return with_rate_of_change(means, ["slot"], "value", "avg_price").selectExpr(
        f"{slot_name(ROOMS)} AS feature",
        "value AS room_count",
        "sale_count",
        "avg_price",
        "gain AS gain_per_room",
    )


def common_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations that each account for at least 0.05% of all sales.

    There are far fewer combinations than sales, so exact counts shuffle no more data than a sketch.
    """
    counts = summarize(
        read_sales(spark, data_dir), COMBINATION_KEYS, estimated_count="count(*)"
    )
    counts = materialize(counts)
    total_rows = counts.select(F.sum("estimated_count")).scalar()
    is_common = f"estimated_count * {COMMON_ONE_IN} >= total_rows"
    return counts.withColumn("total_rows", total_rows).filter(is_common)


def _label_combination_tails(sales: DataFrame) -> DataFrame:
    return tails.label_tails(materialize(combination_means(sales)), "avg_price")
