"""DuckDB SQL equivalent of ``running_drivers``."""

from deedlens.plans.preparation import RANKED_FEATURES
from deedlens.plans.preparation_sql import pearson_sql, unpivot_sql

CUMULATIVE_DRIVERS = f"""
WITH dated AS (SELECT * FROM house_sales WHERE price IS NOT NULL AND sale_date IS NOT NULL),
so_far AS (
  SELECT * REPLACE (coalesce(yr_renovated, max(yr_built) OVER (PARTITION BY sale_year))
                      AS yr_renovated)
  FROM (SELECT DISTINCT year(sale_date)::INT AS sale_year FROM dated)
  JOIN dated ON year(sale_date) <= sale_year),
flagged AS (SELECT *, (yr_renovated > yr_built)::INT AS IsRenovated FROM so_far),
filled AS (
  SELECT * REPLACE (CASE WHEN x IS NULL OR isnan(x) THEN 0 ELSE x END AS x)
  FROM {unpivot_sql("flagged", RANKED_FEATURES, "sale_year, price")})
SELECT sale_year, feature, count(*) AS sale_count, {pearson_sql("x", "price")} AS correlation
FROM filled GROUP BY sale_year, feature"""
