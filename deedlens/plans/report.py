"""The price report: four analyses of one sales dataset, written as CSV directories under one root.

``q1.csv`` holds the extreme feature combinations, ``q2.csv`` the zipcode by build-year matrix,
``q2_more.csv`` that matrix with its gaps filled, ``q3.csv`` the renovation statistics and
``q4.csv`` the feature ranking. A rerun overwrites every directory, even after an interrupted run.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deedlens.concurrency import run_in_parallel
from deedlens.operators.cleaning import fill_constant
from deedlens.operators.reshape import stack_columns
from deedlens.operators.tails import HIGH_TAIL, LOW_TAIL
from deedlens.plans import ingest
from deedlens.plans.combinations import write_extreme_groups
from deedlens.plans.preparation import with_renovation_flag
from deedlens.plans.price_drivers import (
    NUM_TOP_FEATURES,
    select_top_features,
    write_ranking,
)
from deedlens.plans.price_matrix import PriceMatrix, write_filled_matrix, write_matrix
from deedlens.plans.renovation import write_renovation_stats
from deedlens.schema import SALE_COLUMNS
from deedlens.scratch import stage
from deedlens.sources import deliveries, files
from deedlens.sources.tables import from_rows

log = logging.getLogger(__name__)

# Input and output directories of the cluster job, relative to its storage root.
INPUT_FOLDER = "input"
OUTPUT_FOLDER = "output"

FINDINGS_SCHEMA = "q3_difference double, q4_top array<string>"


@dataclass(frozen=True)
class ReportOptions:
    """Tail quantile thresholds, their rank error tolerance, and the number of top features."""

    low_tail: float = LOW_TAIL
    high_tail: float = HIGH_TAIL
    rank_error: float = 0.0
    top_features: int = NUM_TOP_FEATURES

    @property
    def tails(self) -> tuple[float, float, float]:
        return self.low_tail, self.high_tail, self.rank_error


@dataclass(frozen=True)
class Report:
    """The report's results, read back from their output directories."""

    extreme_groups: DataFrame
    matrix: DataFrame
    filled_matrix: DataFrame | None
    renovation_stats: DataFrame
    ranking: DataFrame
    options: ReportOptions

    def findings(self) -> tuple[float | None, list[str]]:
        """Log and return the renovation premium and the top features."""
        mean_prices = {
            row.IsRenovated: row.AveragePrice for row in self.renovation_stats.collect()
        }
        premium = mean_prices[1] - mean_prices[0] if len(mean_prices) == 2 else None
        top_ranked = select_top_features(self.ranking, self.options.top_features)
        top_features = [row.Feature for row in top_ranked.orderBy("position").collect()]
        log.info(
            "mean price: %s if renovated, %s if not",
            mean_prices.get(1),
            mean_prices.get(0),
        )
        log.info("renovation premium: %s", premium)
        log.info("features most correlated with price: %s", ", ".join(top_features))
        return premium, top_features


def write_report(
    sales: DataFrame,
    output_root: str,
    options: ReportOptions = ReportOptions(),
    filled: bool = True,
) -> Report:
    """Run and write the analyses in parallel. Pass columnar input so each can prune columns."""
    spark = sales.sparkSession

    def write_matrices() -> list:
        matrix = PriceMatrix.of(sales)
        return run_in_parallel(
            spark,
            lambda: write_matrix(matrix, output_root),
            lambda: write_filled_matrix(matrix, output_root) if filled else None,
        )

    def write_renovation_and_ranking() -> list:
        flagged = with_renovation_flag(sales)
        return run_in_parallel(
            spark,
            lambda: write_renovation_stats(flagged, output_root),
            lambda: write_ranking(
                fill_constant(flagged), output_root, options.top_features
            ),
        )

    extreme_groups, matrices, stats_and_ranking = run_in_parallel(
        spark,
        lambda: write_extreme_groups(sales, output_root, *options.tails),
        write_matrices,
        write_renovation_and_ranking,
    )
    return Report(extreme_groups, *matrices, *stats_and_ranking, options)


def run_report(
    spark: SparkSession,
    input_uri: str,
    output_root: str,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Write all five outputs for a sales CSV with a header, and return a one-row summary.

    The CSV is parsed once and staged as Parquet. Extra numeric columns are included in the ranking.
    """
    report = write_report(
        stage(ingest.read_sales_csv(spark, input_uri)), output_root, options
    )
    *metrics, findings = run_in_parallel(
        spark,
        report.extreme_groups.count,
        report.matrix.count,
        lambda: sum_matrix_cells(report.matrix),
        lambda: sum_matrix_cells(report.filled_matrix),
        report.findings,
    )
    schema = f"q1_rows bigint, q2_rows bigint, q2_sum double, q2_more_sum double, {FINDINGS_SCHEMA}"
    return from_rows(spark, [(*metrics, *findings)], schema)


def run_cluster_report(
    spark: SparkSession, root: str, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Write the report to ``root/output`` from the well-formed CSV lines in ``root/input``.

    Skips the filled matrix, which only the charts need. Returns a one-row summary.
    """
    lines = deliveries.with_sequence_ids(
        deliveries.read_text(spark, files.join(root, INPUT_FOLDER))
    )
    parsed = stage(ingest.parse_sales(lines).drop("line_text"))
    sales = (
        deliveries.drop_header_lines(parsed).filter("well_formed").select(*SALE_COLUMNS)
    )
    report = write_report(sales, files.join(root, OUTPUT_FOLDER), options, filled=False)
    *row_counts, findings = run_in_parallel(
        spark,
        sales.count,
        report.extreme_groups.count,
        report.matrix.count,
        report.findings,
    )
    schema = f"sales_read bigint, q1_rows bigint, q2_rows bigint, q2_years bigint, {FINDINGS_SCHEMA}"
    return from_rows(
        spark, [(*row_counts, len(report.matrix.columns) - 1, *findings)], schema
    )


def sum_matrix_cells(matrix: DataFrame) -> float | None:
    """Sum all cells of a wide matrix, as a checksum of its content."""
    return stack_columns(matrix, matrix.columns[1:]).selectExpr("sum(value)").first()[0]
