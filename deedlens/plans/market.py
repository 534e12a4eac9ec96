"""Time series and geospatial analysis of the housing market."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.calendar import month_number
from deedlens.functions.geo import quantize_degrees, is_valid_coordinate
from deedlens.functions.sql import with_sql_columns, double, over, summarize
from deedlens.operators.gaps import FORWARD, fill_gaps
from deedlens.operators.joins import lookup_join
from deedlens.operators.nearest import nearest_points
from deedlens.operators.ordering import rank_by, top_k
from deedlens.operators.quantiles import (
    exact_quantiles,
    quantile_aggregate,
    ranked_values,
)
from deedlens.operators.regions import label_regions
from deedlens.operators.reshape import collect_axis_values
from deedlens.operators.summaries import group_mean
from deedlens.plans.preparation import priced
from deedlens.scratch import materialize
from deedlens.sources.tables import read_sales, read_table

NUM_COMPARABLES = 5
NUM_TOP_SALES = 10

# Grid cells are 0.01 degrees wide. The top 10% of cells by mean price count as expensive.
GRID_STEPS_PER_CELL = 100
EXPENSIVE_QUANTILE = 0.9


def zipcode_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zipcodes by mean price, highest first."""
    means = group_mean(
        read_sales(spark, data_dir), ["zipcode"], "price", "avg_price", "sale_count"
    )
    return rank_by(means, "avg_price", ["zipcode"])


def dearest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced sales."""
    sales = priced(read_sales(spark, data_dir)).select(
        "sale_id", "sale_date", "zipcode", "price"
    )
    return top_k(sales, "price", NUM_TOP_SALES, ["sale_id", "sale_date", "zipcode"])


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly median price, trailing 12-month mean and year-over-year ratio per zipcode."""
    sales = priced(read_sales(spark, data_dir), "sale_date")
    keys = ["zipcode", "month_start"]
    monthly_stats = summarize(
        ranked_values(
            with_sql_columns(sales, month_start="trunc(sale_date, 'month')"),
            "price",
            keys,
        ),
        keys,
        sale_count="sum(weight)",
        total="sum(weight * price)",
        median_price=quantile_aggregate("price", 0.5),
    )
    month_index = month_number("month_start")
    trailing_window = over(
        ["zipcode"], month_index, "RANGE BETWEEN 11 PRECEDING AND CURRENT ROW"
    )
    year_ago_window = over(
        ["zipcode"], month_index, "RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    )
    return with_sql_columns(
        monthly_stats,
        trailing_avg_price=f"sum(total) {trailing_window} / sum(sale_count) {trailing_window}",
        year_ratio=f"try_divide(median_price, max(median_price) {year_ago_window})",
    ).drop("total")


def last_known_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each house's yearly mean sale price, forward-filling years without a sale."""
    sales = read_sales(spark, data_dir).filter(
        "house_id IS NOT NULL AND sale_date IS NOT NULL"
    )
    sales_with_year = with_sql_columns(sales, sale_year="year(sale_date)")
    yearly_means = group_mean(
        sales_with_year, ["house_id", "sale_year"], "price", "last_price"
    )
    years = collect_axis_values(sales_with_year, "sale_year")
    filled = fill_gaps(
        yearly_means, ["house_id"], "sale_year", "last_price", [FORWARD], years
    )
    return filled.withColumnRenamed("source", "source_year")


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing prices from the five nearest sales matching on zipcode and bedroom count."""
    join_keys = ["zipcode", "bedrooms"]
    listings = read_table(spark, data_dir, "house_listings")
    listing_keys = materialize(
        _with_grid_coordinates(listings).select(*join_keys).distinct()
    )
    sales = lookup_join(
        _with_grid_coordinates(priced(read_sales(spark, data_dir), *join_keys)),
        listing_keys,
        join_keys,
        "left_semi",
    )
    neighbors = nearest_points(
        _with_grid_coordinates(listings),
        sales,
        "listing_id",
        join_keys,
        ["sale_id", "price"],
        NUM_COMPARABLES,
    )
    all_listings = neighbors.unionByName(
        listings.select("listing_id"), allowMissingColumns=True
    )
    sorted_comps_expr = (
        "sort_array(collect_list(IF(rank IS NOT NULL, struct(rank, sale_id), NULL)))"
    )
    return summarize(
        all_listings,
        ["listing_id"],
        comp_count="int(count(rank))",
        comp_sale_ids=f"{sorted_comps_expr}.sale_id",
        estimate="avg(price)",
    )


def expensive_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the top 10% of grid cells by mean price into connected areas."""
    sales_with_cell = with_sql_columns(
        _with_grid_coordinates(priced(read_sales(spark, data_dir))),
        cell_y=f"int(floor(y / {GRID_STEPS_PER_CELL}))",
        cell_x=f"int(floor(x / {GRID_STEPS_PER_CELL}))",
    )
    cells = materialize(
        group_mean(sales_with_cell, ["cell_y", "cell_x"], "price", "avg_price")
    )
    threshold = (
        exact_quantiles(cells, "avg_price", {"price": EXPENSIVE_QUANTILE}).first().price
    )
    areas = label_regions(
        cells.filter(f"avg_price >= {double(threshold)}"), "cell_y", "cell_x"
    )
    return areas.selectExpr(
        *cells.columns,
        "region_y AS area_y",
        "region_x AS area_x",
        "region_size AS area_cells",
    )


def _with_grid_coordinates(houses: DataFrame) -> DataFrame:
    """Filter to houses with valid coordinates and add quantized grid columns ``y`` and ``x``."""
    return with_sql_columns(
        houses.filter(is_valid_coordinate("lat", "long")),
        y=quantize_degrees("lat"),
        x=quantize_degrees("long"),
    )
