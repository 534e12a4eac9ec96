"""DuckDB SQL equivalents of the ``renovation`` plans."""

from deedlens.plans.preparation_sql import CLEANING_CTES

_RENOVATION_AGGREGATES = """
count(*) FILTER (IsRenovated = 1) AS renovated_count,
count(*) FILTER (IsRenovated = 0) AS other_count,
avg(price) FILTER (IsRenovated = 1) AS renovated_mean,
avg(price) FILTER (IsRenovated = 0) AS other_mean,
renovated_mean - other_mean AS difference"""

RENOVATION_STATS = f"""
WITH {CLEANING_CTES}
SELECT IsRenovated, avg(price) AS AveragePrice, stddev_samp(price) AS PriceStdDev
FROM flagged GROUP BY ALL"""

PREMIUM = f"""
WITH {CLEANING_CTES}
SELECT renovated_mean, other_mean, difference, 100 * difference / nullif(other_mean, 0) AS "percent"
FROM (SELECT {_RENOVATION_AGGREGATES} FROM flagged)"""

PREMIUM_BY_ZIPCODE = f"""
WITH {CLEANING_CTES}
SELECT * EXCLUDE (renovated_mean, other_mean) FROM (
  SELECT zipcode, {_RENOVATION_AGGREGATES}, 100 * difference / nullif(other_mean, 0) AS "percent",
         sqrt(var_samp(price) FILTER (IsRenovated = 1) / renovated_count
              + var_samp(price) FILTER (IsRenovated = 0) / other_count) AS std_error
  FROM flagged GROUP BY zipcode)"""

MATCHED_PREMIUM = f"""
WITH {CLEANING_CTES},
renovated AS (
  SELECT price, (SELECT avg(price) FROM flagged p
                 WHERE p.IsRenovated = 0 AND p.zipcode = r.zipcode AND p.grade = r.grade
                   AND floor(p.sqft_living / 500) = floor(r.sqft_living / 500)) AS peers
  FROM flagged r WHERE IsRenovated = 1)
SELECT count(peers) AS matched_count, count(*) - count(peers) AS unmatched_count,
       avg(price) FILTER (peers IS NOT NULL) AS renovated_mean, avg(peers) AS peer_mean,
       renovated_mean - peer_mean AS difference
FROM renovated"""

FILL_SENSITIVITY = f"""
WITH {CLEANING_CTES},
zeroed AS (SELECT *, coalesce(coalesce(yr_renovated, 0) > yr_built, false)::INT AS IsRenovated
           FROM priced)
SELECT 'newest_year' AS treatment, {_RENOVATION_AGGREGATES} FROM flagged
UNION ALL SELECT 'zero', {_RENOVATION_AGGREGATES} FROM zeroed
UNION ALL SELECT 'drop', {_RENOVATION_AGGREGATES} FROM zeroed WHERE yr_renovated IS NOT NULL"""

BEFORE_AND_AFTER = """
WITH daily AS (
  SELECT house_id, sale_date, avg(price) AS price, max(yr_renovated) AS renovated FROM house_sales
  WHERE house_id IS NOT NULL AND sale_date IS NOT NULL AND house_sales.price >= 1000 GROUP BY ALL),
pairs AS (
  SELECT house_id, lead(sale_date) OVER w AS date_after, sale_date AS date_before,
         price AS price_before, lead(price) OVER w AS price_after,
         lead(renovated::BIGINT) OVER w - renovated AS rise
  FROM daily WINDOW w AS (PARTITION BY house_id ORDER BY sale_date))
SELECT *, price_after / price_before / market_ratio AS excess_ratio FROM (
  SELECT * EXCLUDE (rise),
         (SELECT exp(avg(ln(c.price_after / c.price_before))) FROM pairs c
          WHERE c.rise = 0 AND year(c.date_before) = year(p.date_before)
            AND year(c.date_after) = year(p.date_after)) AS market_ratio
  FROM pairs p WHERE rise > 0)"""
