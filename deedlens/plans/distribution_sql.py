"""DuckDB SQL equivalents of the ``distribution`` jobs that produce exact results."""

from deedlens.plans.preparation_sql import quantile_sql

PRICE_QUANTILES = f"""
SELECT count(price) AS value_count, {quantile_sql("price", 1, 100)} AS p01,
       {quantile_sql("price", 1, 2)} AS p50, {quantile_sql("price", 99, 100)} AS p99
FROM house_sales"""

EXTREME_SALES = f"""
SELECT sale_id, house_id, zipcode, price,
       CASE WHEN price > p01 THEN 'high' WHEN price < p99 THEN 'low' ELSE 'both' END AS tail
FROM house_sales JOIN ({PRICE_QUANTILES}) ON price <= p01 OR price >= p99"""

PRICES_TO_CHECK = """
SELECT sale_id, house_id, zipcode, price FROM house_sales WHERE price <= 1000 OR price >= 3000000"""

GRADE_PRICE_STATS = """
SELECT grade, count(price) AS sale_count, avg(price) AS avg_price,
       stddev_samp(price) AS price_std_dev
FROM house_sales GROUP BY grade"""

WATERFRONT_PREMIUM = """
SELECT count(wet) AS flagged_count, avg(wet) AS flagged_mean,
       count(dry) AS other_count, avg(dry) AS other_mean, avg(wet) - avg(dry) AS difference,
       100 * difference / nullif(avg(dry), 0) AS "percent",
       sqrt(var_samp(wet) / count(wet) + var_samp(dry) / count(dry)) AS std_error
FROM (SELECT if(waterfront = 1, price, NULL) AS wet, if(waterfront = 0, price, NULL) AS dry
      FROM house_sales)"""

CLIPPED_PRICES = """
WITH RECURSIVE clipping AS (
  SELECT zipcode, 0 AS done, list(price) AS kept, count(*) AS total
  FROM house_sales WHERE price IS NOT NULL GROUP BY zipcode
  UNION ALL
  SELECT zipcode, done + 1, rest, total FROM (
    SELECT *, list_filter(kept, lambda price: abs(price - mean) <= 3 * deviation) AS rest
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipping
          WHERE done < 20 AND list_min(kept) < list_max(kept)))
  WHERE len(rest) < len(kept))
SELECT zipcode, done AS rounds, len(kept) AS kept_count, total - len(kept) AS removed_count,
       list_avg(kept) AS avg_price, list_stddev_samp(kept) AS price_std_dev
FROM clipping QUALIFY done = max(done) OVER (PARTITION BY zipcode)"""
