"""Write the report's chart data as three tables under one root (see ``sources.tables``)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deedlens.concurrency import run_in_parallel
from deedlens.plans.combinations import label_combination_tails
from deedlens.plans.ingest import read_sales_csv
from deedlens.plans.price_matrix import PriceMatrix
from deedlens.plans.report import ReportOptions
from deedlens.schema import CELL_KEYS, COMBINATION_KEYS
from deedlens.scratch import stage
from deedlens.sources.tables import write_table


@dataclass(frozen=True)
class ChartTables:
    """The chart tables, read back from storage after writing."""

    scatter: DataFrame
    flipped_matrix: DataFrame
    lines: DataFrame

    def points(self) -> DataFrame:
        """Union the scatter and line chart points, filling missing columns with nulls."""
        scatter = self.scatter.selectExpr("'scatter' AS chart", "*")
        lines = self.lines.selectExpr("'lines' AS chart", "*")
        all_points = scatter.unionByName(lines, allowMissingColumns=True)
        return all_points.select(
            "chart",
            *COMBINATION_KEYS,
            *CELL_KEYS,
            "avg_price",
            "is_significant",
            "panel"
        )


def write_charts(
    sales: DataFrame, output_root: str, options: ReportOptions = ReportOptions()
) -> ChartTables:
    """Write the labelled combinations, transposed gap-filled matrix and series with their panels.

    A rerun overwrites all three tables, including after an interrupted run.
    """
    spark = sales.sparkSession

    def write_scatter_table() -> DataFrame:
        return write_table(
            label_combination_tails(sales, *options.tails), output_root, "chart_scatter"
        )

    def write_matrix_tables() -> list:
        matrix = PriceMatrix.of(sales)
        return run_in_parallel(
            spark,
            lambda: write_table(matrix.flipped(), output_root, "chart_flipped_matrix"),
            lambda: write_table(matrix.in_panels(), output_root, "chart_lines"),
        )

    scatter_table, matrix_tables = run_in_parallel(
        spark, write_scatter_table, write_matrix_tables
    )
    return ChartTables(scatter_table, *matrix_tables)


def run_charts(
    spark: SparkSession,
    input_uri: str,
    output_root: str,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Write the chart tables for a sales CSV with a header row, and return both charts' points."""
    sales = stage(
        read_sales_csv(spark, input_uri).select(*COMBINATION_KEYS, *CELL_KEYS, "price")
    )
    return write_charts(sales, output_root, options).points()
