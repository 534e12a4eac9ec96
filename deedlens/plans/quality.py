"""Profiling and data quality checks for the sales table: size, schema, nulls and violations."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import array, with_sql_columns, summarize, text
from deedlens.operators import summaries
from deedlens.operators.joins import lookup_join
from deedlens.operators.ordering import preview
from deedlens.schema import (
    CELL_KEYS,
    COMBINATION_KEYS,
    FEATURES,
    MIN_MARKET_PRICE,
    SALE_COLUMNS,
)
from deedlens.scratch import materialize
from deedlens.sources.tables import read_sales, read_table

# Row-level data quality rules; each predicate matches the failing rows.
ROW_RULES = {
    "no_price": "price IS NULL",
    "token_price": f"price < {MIN_MARKET_PRICE}",
    "missing_key": " OR ".join(
        f"{column} IS NULL" for column in (*COMBINATION_KEYS, *CELL_KEYS)
    ),
    "unknown_renovation": "yr_renovated IS NULL",
    "renovated_before_built": "yr_renovated > 0 AND yr_renovated < yr_built",
    "area_mismatch": "bigint(sqft_above) + sqft_basement != sqft_living",
}

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def sale_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the sales table."""
    return summaries.row_count(read_sales(spark, data_dir))


def column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name, type and null count of each column in the table's files."""
    return summaries.schema_report(
        read_table(spark, data_dir, "house_sales", declared=False)
    )


def first_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the three rows with the lowest sale ids."""
    return preview(read_sales(spark, data_dir), order_by=SALE_COLUMNS)


def newest_build_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest build year across all sales and across priced sales."""
    return summarize(
        read_sales(spark, data_dir),
        newest_year="max(yr_built)",
        newest_priced_year="max(IF(price IS NOT NULL, yr_built, NULL))",
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile price and each feature: missing, zero and distinct counts, range and moments."""
    return summaries.profile_columns(read_sales(spark, data_dir), ["price", *FEATURES])


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and fraction of rows failing each rule; a row can fail several.

    In addition to ``ROW_RULES``, 'repeated_row' counts rows that have an exact duplicate, and
    'conflicting_id' counts rows that share their sale id with a different row.
    """
    sales = read_sales(spark, data_dir)
    row_rule_counts = summarize(
        sales,
        rows="count(*)",
        **{name: f"count_if({expr})" for name, expr in ROW_RULES.items()},
    )

    # Whole rows are compared only for the few ids that occur more than once.
    duplicate_ids = (
        summarize(sales, ["sale_id"], rows="count(*)").filter("rows > 1").drop("rows")
    )
    candidates = lookup_join(
        sales, materialize(duplicate_ids), ["sale_id"], "left_semi"
    )
    duplicate_counts = summarize(
        summarize(candidates, SALE_COLUMNS, copies="count(*)"),
        ["sale_id"],
        repeated_row="sum(IF(copies > 1, copies, 0))",
        conflicting_id="IF(count(*) > 1, sum(copies), 0)",
    )

    rules = [*ROW_RULES, "repeated_row", "conflicting_id"]
    failures = array(
        f"struct({text(rule)} AS rule_name, nvl(sum({rule}), 0) AS failed_rows)"
        for rule in rules
    )
    all_counts = row_rule_counts.unionByName(duplicate_counts, allowMissingColumns=True)
    totals = summarize(all_counts, rows="sum(rows)", failures=failures)
    per_rule = totals.selectExpr("inline(failures)", "rows")
    return with_sql_columns(
        per_rule, failed_share="try_divide(failed_rows, rows)"
    ).drop("rows")


def distinct_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of houses and feature combinations per zipcode and in total.

    The total merges the per-zipcode HyperLogLog sketches, so the sales are scanned once.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        f"{column} IS NULL, {column}" for column in COMBINATION_KEYS
    )
    sketches = summarize(
        read_sales(spark, data_dir),
        ["zipcode"],
        sales="count(*)",
        houses=f"hll_sketch_agg(house_id, {_HLL_PRECISION_BITS})",
        combinations=f"hll_sketch_agg(xxhash64({hash_inputs}), {_HLL_PRECISION_BITS})",
    )
    rollup_input = with_sql_columns(sketches, is_total="explode(array(false, true))")
    total_placeholder = spark.range(0, 1, 1, 1).selectExpr("true AS is_total")
    rollup_input = rollup_input.unionByName(total_placeholder, allowMissingColumns=True)
    return summarize(
        with_sql_columns(rollup_input, zipcode="IF(is_total, NULL, zipcode)"),
        ["is_total", "zipcode"],
        sale_count="nvl(sum(sales), 0)",
        house_count="hll_sketch_estimate(hll_union_agg(houses, true))",
        combination_count="hll_sketch_estimate(hll_union_agg(combinations, true))",
    )
