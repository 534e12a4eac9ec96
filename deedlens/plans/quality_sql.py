"""DuckDB SQL equivalents of the ``quality`` plans."""

from deedlens.schema import FEATURES, SALE_COLUMNS, SALE_TYPES

SALE_COUNT = "SELECT count(*) AS row_count FROM house_sales"

COLUMN_REPORT = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {position} AS position, '{sql_type}' AS data_type,
               true AS nullable, count(*) FILTER ("{column}" IS NULL) AS null_count
        FROM house_sales"""
    for position, (column, sql_type) in enumerate(SALE_TYPES.items(), start=1)
)

FIRST_SALES = "SELECT * FROM house_sales ORDER BY ALL NULLS LAST LIMIT 3"

NEWEST_BUILD_YEAR = """
SELECT max(yr_built) AS newest_year, max(yr_built) FILTER (price IS NOT NULL) AS newest_priced_year
FROM house_sales"""

NUMERIC_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) - count(x) AS missing_count,
               count(x) AS value_count, count(*) FILTER (x = 0) AS zero_count,
               count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value,
               avg(x) AS mean_value, stddev_samp(x) AS std_dev
        FROM (SELECT if(isnan("{column}"), NULL, "{column}"::DOUBLE) AS x FROM house_sales)"""
    for column in ("price", *FEATURES)
)

QUALITY_AUDIT = f"""
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY sale_id) AS same_id,
         count(*) OVER (PARTITION BY {", ".join(f'"{c}"' for c in SALE_COLUMNS)}) AS same_row
  FROM house_sales),
failures AS (
  SELECT count(*) FILTER (price IS NULL) AS no_price,
         count(*) FILTER (price < 1000) AS token_price,
         count(*) - count(bathrooms + bedrooms + sqft_living + zipcode + yr_built) AS missing_key,
         count(*) FILTER (yr_renovated IS NULL) AS unknown_renovation,
         count(*) FILTER (yr_renovated > 0 AND yr_renovated < yr_built) AS renovated_before_built,
         count(*) FILTER (sqft_above::BIGINT + sqft_basement != sqft_living) AS area_mismatch,
         count(*) FILTER (same_row > 1) AS repeated_row,
         count(*) FILTER (same_id > same_row) AS conflicting_id
  FROM counted)
SELECT *, failed_rows / (SELECT nullif(count(*), 0) FROM house_sales) AS failed_share
FROM (UNPIVOT failures ON COLUMNS(*) INTO NAME rule_name VALUE failed_rows)"""
