"""Mean price by zipcode and build year: sparse and gap-filled matrices, and derived analyses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import with_sql_columns, over, summarize
from deedlens.functions.statistics import mean
from deedlens.operators import reshape
from deedlens.operators.effects import one_way_anova
from deedlens.operators.gaps import fill_gaps
from deedlens.operators.ordering import ascending, assign_panels, number_rows
from deedlens.operators.series import linear_trend, with_neighbour_median
from deedlens.operators.summaries import group_mean
from deedlens.plans.preparation import priced
from deedlens.plans.publishing import publish
from deedlens.schema import CELL_KEYS
from deedlens.scratch import materialize
from deedlens.sources.tables import read_sales

DECADES = range(1900, 2020, 10)
NUM_PANELS = 4

_DECADE_EXPR = "floor(yr_built / 10) * 10"

# A spike exceeds SPIKE_FACTOR times the median price of nearby years, given enough neighbours.
SPIKE_FACTOR = 2
SPIKE_MIN_NEIGHBOURS = 3
SPIKE_RADIUS_YEARS = 5


@dataclass(frozen=True)
class PriceMatrix:
    """Price matrix in long format. Unpriced sales still add a zipcode row and a year column."""

    cells: DataFrame
    years: list[int | None]
    row_keys: tuple[str, ...] = ("zipcode",)

    @classmethod
    def of(cls, sales: DataFrame) -> "PriceMatrix":
        """Aggregate the sales into cells in one pass and materialize them for reuse."""
        cells = materialize(group_mean(sales, CELL_KEYS, "price", "avg_price"))
        return cls(cells, reshape.collect_axis_values(cells, "yr_built"))

    def filled(self) -> "PriceMatrix":
        """Expand each zipcode to all non-null years, then backfill and forward-fill its prices."""
        years = [year for year in self.years if year is not None]
        cells = fill_gaps(
            self.cells, self.row_keys, "yr_built", "avg_price", steps=years
        )
        return PriceMatrix(cells, years, self.row_keys)

    def wide(self) -> DataFrame:
        """Pivot to one row per zipcode and one column per year."""
        by_zipcode = self.cells.repartition("zipcode")
        return reshape.pivot_mean(
            by_zipcode, "zipcode", "yr_built", "avg_price", self.years
        )

    def flipped(self) -> DataFrame:
        """Transpose the filled matrix to one row per build year, with zipcode and price arrays."""
        num_zipcodes = self.cells.select("zipcode").distinct().count()
        transposed = reshape.transpose_to_lists(
            self.filled().cells, *CELL_KEYS, "avg_price", num_zipcodes
        )
        return transposed.toDF("yr_built", "zipcodes", "prices")

    def in_panels(self, num_panels: int = NUM_PANELS) -> DataFrame:
        """Return the filled cells with each zipcode's ``position`` and ``panel``."""
        cells = assign_panels(self.cells, "zipcode", num_panels)
        panel_matrix = PriceMatrix(cells, self.years, ("zipcode", "position", "panel"))
        return panel_matrix.filled().cells.select(
            *CELL_KEYS, "avg_price", "position", "panel"
        )


def write_matrix(matrix: PriceMatrix, root: str | None) -> DataFrame:
    """Write the sparse matrix to ``q2.csv``."""
    return publish(matrix.wide(), root, "q2.csv")


def write_filled_matrix(matrix: PriceMatrix, root: str | None) -> DataFrame:
    """Write the filled matrix to ``q2_more.csv``."""
    return publish(matrix.filled().wide(), root, "q2_more.csv")


def sparse_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the zipcode by build-year matrix to ``q2.csv`` and return it in long format."""
    written = write_matrix(PriceMatrix.of(read_sales(spark, data_dir)), work_dir)
    year_columns = written.columns[1:]
    return reshape.stack_columns(written, year_columns, ["zipcode"]).selectExpr(
        "zipcode",
        f"{reshape.slot_name(year_columns)} AS year_label",
        "slot + 1 AS position",
        "value AS avg_price",
    )


def filled_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the gap-filled matrix to ``q2_more.csv`` and return it in long format."""
    written = write_filled_matrix(PriceMatrix.of(read_sales(spark, data_dir)), work_dir)
    return reshape.to_series(written, ["zipcode"], "yr_built", "avg_price")


def series_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line chart data, assigning each zipcode's filled series to one of four panels."""
    return PriceMatrix.of(read_sales(spark, data_dir)).in_panels()


def transposed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the filled matrix to one row per build year, with zipcode and price arrays."""
    return PriceMatrix.of(read_sales(spark, data_dir)).flipped()


def gap_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the imputed cells in each zipcode's series and estimate the imputation error.

    ``fill_error`` is the leave-one-out mean absolute error of imputing the observed prices.
    """
    matrix = PriceMatrix.of(read_sales(spark, data_dir))
    window = over(["zipcode"], "yr_built")
    next_price = f"lead(IF(source >= yr_built, avg_price, NULL)) {window}"
    prev_price = f"lag(IF(source = yr_built, avg_price, NULL)) IGNORE NULLS {window}"
    audit = summarize(
        with_sql_columns(
            matrix.filled().cells, substitute=f"coalesce({next_price}, {prev_price})"
        ),
        ["zipcode"],
        observed_cells="count_if(source = yr_built)",
        backward_cells="count_if(source > yr_built)",
        forward_cells="count_if(source < yr_built)",
        empty_cells="count_if(source IS NULL)",
        longest_reach="nullif(max(abs(bigint(source) - yr_built)), 0)",
        fill_error="avg(IF(source = yr_built, abs(avg_price - substitute), NULL))",
    )
    if any(year is not None for year in matrix.years):
        return audit
    # If every year is null there are no filled cells, but each zipcode still needs a row.
    all_zipcodes = audit.unionByName(
        matrix.cells.select("zipcode"), allowMissingColumns=True
    )
    return all_zipcodes.fillna(
        0, [column for column in audit.columns if column.endswith("_cells")]
    )


def decade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean price by zipcode and build decade, with a fixed set of twelve decade columns."""
    return _pivot_by_decade(read_sales(spark, data_dir), "zipcode")


def sorted_decade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the decade matrix by zipcode, nulls last, and add each row's ``position``."""
    return number_rows(decade_matrix(spark, data_dir), ascending("zipcode"))


def decade_prices_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the grade by build-decade matrix to one row per decade and one column per grade.

    Both axes are derived from the data. Sales with a null build year fall in the null decade, and
    those with a null grade in the first grade column, ``no_grade``.
    """
    with_decade = with_sql_columns(read_sales(spark, data_dir), decade=_DECADE_EXPR)
    cells = materialize(
        group_mean(with_decade, ["grade", "decade"], "price", "avg_price")
    )
    grades = reshape.collect_axis_values(cells, "grade")
    by_grade = reshape.pivot_mean(cells, "grade", "decade", "avg_price")
    transposed = reshape.transpose(by_grade, "grade", "decade", grades)
    grade_columns = [
        "no_grade" if grade is None else f"grade{grade}" for grade in grades
    ]
    return with_sql_columns(
        transposed.toDF("decade", *grade_columns), decade="try_cast(decade AS BIGINT)"
    )


def location_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of price across zipcodes for each build year."""
    sales = priced(read_sales(spark, data_dir), *CELL_KEYS)
    return one_way_anova(sales, ["yr_built"], "zipcode", "price").withColumnsRenamed(
        {
            "value_count": "sale_count",
            "level_count": "zipcode_count",
            "level_spread": "zipcode_spread",
        }
    )


def zipcode_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of mean price on build year per zipcode, weighting years equally."""
    cells = _aggregate_observed_cells(read_sales(spark, data_dir))
    return linear_trend(cells, ["zipcode"], "yr_built", "avg_price").withColumnsRenamed(
        {
            "point_count": "year_count",
            "first_step": "first_year",
            "last_step": "last_year",
        }
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells priced above twice the median of the zipcode's other cells within five years."""
    cells = _aggregate_observed_cells(read_sales(spark, data_dir))
    return with_neighbour_median(
        cells, ["zipcode"], "yr_built", "avg_price", SPIKE_RADIUS_YEARS
    ).filter(
        f"neighbour_count >= {SPIKE_MIN_NEIGHBOURS} AND baseline > 0"
        f" AND avg_price > {SPIKE_FACTOR} * baseline"
    )


def _aggregate_observed_cells(sales: DataFrame) -> DataFrame:
    return summarize(
        priced(sales, *CELL_KEYS),
        CELL_KEYS,
        sale_count="count(*)",
        avg_price=mean("price"),
    )


def _pivot_by_decade(sales: DataFrame, key: str) -> DataFrame:
    with_decade = with_sql_columns(sales, decade=_DECADE_EXPR)
    pivoted = reshape.pivot_mean(with_decade, key, "decade", "price", DECADES)
    return pivoted.toDF(key, *(f"d{decade}" for decade in DECADES))
