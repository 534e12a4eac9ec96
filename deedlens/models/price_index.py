"""A repeat-sales price index (Bailey, Muth and Nourse, 1963)."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.calendar import quarter_number
from deedlens.functions.kernels import label_components
from deedlens.functions.sql import with_sql_columns, summarize
from deedlens.plans.preparation import build_resale_pairs
from deedlens.sources.tables import from_rows, read_sales

# The driver collects one row per pair of quarters. This limit covers three centuries.
MAX_QUARTER_PAIRS = 1_000_000


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index from resales, with the first quarter as base 100.

    Each house is compared only with itself, so changes in the mix of houses sold don't affect
    the index. It is null for quarters not connected to the first by a chain of resales.
    """
    resale_pairs = with_sql_columns(
        build_resale_pairs(read_sales(spark, data_dir)),
        bought=quarter_number("date_before"),
        sold=quarter_number("date_after"),
    )
    quarter_pairs = summarize(
        resale_pairs.filter("bought != sold"),
        ["bought", "sold"],
        pairs="count(*)",
        growth="sum(ln(price_after / price_before))",
    )
    arrow_table = quarter_pairs.limit(MAX_QUARTER_PAIRS + 1).toArrow()
    if len(arrow_table) > MAX_QUARTER_PAIRS:
        raise ValueError("the sale dates span too many quarters for an index")

    rows = (
        _solve_index_levels(*(column.to_numpy() for column in arrow_table.columns))
        if len(arrow_table)
        else []
    )
    levels = from_rows(spark, rows, "quarter int, pair_count bigint, level double")
    return levels.selectExpr(
        "make_date(int(quarter DIV 4), quarter % 4 * 3 + 1, 1) AS quarter_start",
        "pair_count",
        "100 * exp(nanvl(level, NULL)) AS price_index",
    )


def _solve_index_levels(
    buy_quarters: np.ndarray,
    sell_quarters: np.ndarray,
    pair_counts: np.ndarray,
    log_growth: np.ndarray,
) -> list:
    """Return (quarter, resale pair count, least-squares log level or NaN) for each quarter."""
    quarters, roots = label_components(buy_quarters, sell_quarters)
    pair_indices = np.searchsorted(quarters, buy_quarters), np.searchsorted(
        quarters, sell_quarters
    )
    adjacency, log_returns = np.zeros((2, len(quarters), len(quarters)))
    adjacency[pair_indices], log_returns[pair_indices] = pair_counts, log_growth
    adjacency = adjacency + adjacency.T
    log_returns = (log_returns - log_returns.T).sum(axis=0)
    degrees = adjacency.sum(axis=0)

    free_indices = np.flatnonzero(roots == quarters[0])[1:]
    levels = np.full(len(quarters), np.nan)
    levels[0] = 0.0
    levels[free_indices] = np.linalg.solve(
        (np.diag(degrees) - adjacency)[np.ix_(free_indices, free_indices)],
        log_returns[free_indices],
    )
    return list(
        zip(quarters.tolist(), degrees.astype("int64").tolist(), levels.tolist())
    )
