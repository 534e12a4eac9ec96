"""DuckDB SQL equivalent of ``valuations``, for the years 2004 to 2015."""

from deedlens.plans.preparation_sql import quantile_sql

_YEARS = range(2004, 2016)

_BACKFILLED_COLUMNS = ", ".join(
    f"coalesce({', '.join(f'y{source_year}' for source_year in _YEARS if source_year >= year)}) AS y{year}"
    for year in _YEARS
)

BACKFILLED_VALUATIONS = (
    f"SELECT house_id, zipcode, {_BACKFILLED_COLUMNS} FROM house_valuations"
)

VALUATION_SERIES = " UNION ALL ".join(
    f"""SELECT house_id, {year} AS valuation_year, zipcode, y{year} AS valuation
        FROM house_valuations""" for year in _YEARS
)

ASSESSMENT_RATIOS = f"""
WITH ratios AS (
  SELECT s.zipcode, valuation / price AS ratio
  FROM (FROM house_sales WHERE price >= 1000 AND sale_date IS NOT NULL) s
  ASOF JOIN (FROM ({VALUATION_SERIES}) WHERE valuation IS NOT NULL) v
    ON s.house_id = v.house_id AND year(sale_date) >= valuation_year)
SELECT zipcode, count(*) AS sale_count, {quantile_sql("ratio", 1, 2)} AS median_ratio,
       ({quantile_sql("ratio", 3, 4)} - {quantile_sql("ratio", 1, 4)}) / median_ratio AS quartile_spread
FROM ratios WHERE ratio > 0 GROUP BY zipcode"""
