"""DuckDB SQL equivalents of the ``combinations`` jobs."""

from itertools import combinations

from deedlens.plans.combinations import PAIRED_FEATURES, ROOMS
from deedlens.plans.preparation_sql import PRICED_SALES, quantile_sql, unpivot_sql

MEAN_PRICES = """
SELECT bedrooms, bathrooms, sqft_living, avg(price) AS avg_price FROM house_sales GROUP BY ALL"""

TAIL_FLAGS_CTES = f"""
means AS (
  SELECT bedrooms, bathrooms, sqft_living, count(price) AS sale_count, avg(price) AS avg_price
  FROM house_sales GROUP BY ALL),
marked AS (
  SELECT *, avg_price <= (SELECT {quantile_sql("avg_price", 1, 100)} FROM means) AS is_low,
            avg_price >= (SELECT {quantile_sql("avg_price", 99, 100)} FROM means) AS is_high
  FROM means)"""

# The job's quantile sketch is exact up to 65,535 combinations; beyond that a few rows may differ.
EXTREME_GROUPS = f"""
WITH {TAIL_FLAGS_CTES}
SELECT bedrooms, bathrooms, sqft_living, avg_price FROM marked WHERE is_low OR is_high"""

LABELLED_GROUPS = f"""
WITH {TAIL_FLAGS_CTES}
SELECT bedrooms, bathrooms, sqft_living, avg_price,
       coalesce(is_low OR is_high, false) AS is_significant
FROM marked"""

DENSITY_GRID = f"""
WITH {TAIL_FLAGS_CTES}
SELECT bedrooms, floor(bathrooms)::BIGINT AS bathrooms_from,
       floor(sqft_living / 500)::BIGINT * 500 AS sqft_from, count(*) AS group_count,
       count(*) FILTER (is_low) AS low_groups, count(*) FILTER (is_high) AS high_groups,
       sum(sale_count)::BIGINT AS sale_count
FROM marked WHERE avg_price IS NOT NULL GROUP BY ALL"""

EXTREME_GROUPS_BY_ZIPCODE = f"""
WITH means AS (
  SELECT zipcode, bedrooms, bathrooms, sqft_living, count(*) AS sale_count, avg(price) AS avg_price
  FROM ({PRICED_SALES}) GROUP BY ALL),
bounds AS (
  SELECT zipcode, {quantile_sql("avg_price", 1, 100)} AS low, {quantile_sql("avg_price", 99, 100)} AS high
  FROM means GROUP BY zipcode)
SELECT m.*, CASE WHEN avg_price > low THEN 'high' WHEN avg_price < high THEN 'low' ELSE 'both' END
              AS tail
FROM means m JOIN bounds b ON m.zipcode IS NOT DISTINCT FROM b.zipcode
WHERE avg_price <= low OR avg_price >= high"""

COMBINATION_TOTALS = f"""
SELECT grouping(bedrooms, bathrooms, sqft_living)::INT AS left_out,
       bedrooms, bathrooms, sqft_living,
       count(*) AS sale_count, avg(price) AS avg_price, stddev_samp(price) AS price_std_dev
FROM ({PRICED_SALES}) GROUP BY CUBE (bedrooms, bathrooms, sqft_living) HAVING count(*) > 0"""

_PAIR_SUMS = " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b,
               count(*) AS group_count, sum(part) AS explained
        FROM (SELECT count(*) * pow(avg(price) - (SELECT mean FROM overall), 2) AS part
              FROM priced GROUP BY "{a}", "{b}")"""
    for a, b in combinations(PAIRED_FEATURES, 2)
)

FEATURE_PAIR_EFFECTS = f"""
WITH priced AS ({PRICED_SALES}),
overall AS (
  SELECT count(*) AS n, avg(price) AS mean,
         CASE WHEN min(price) < max(price) THEN var_pop(price) * count(*) END AS total
  FROM priced)
SELECT feature_a, feature_b, group_count, explained / total AS explained_share,
       1 - (1 - explained / total) * (n - 1) / nullif(n - group_count, 0) AS adjusted_share
FROM ({_PAIR_SUMS}), overall"""

ROOM_MARGINAL_PRICE = f"""
SELECT *, (avg_price - lag(avg_price) OVER w) / (room_count - lag(room_count) OVER w)
            AS gain_per_room
FROM (SELECT feature, x AS room_count, count(*) AS sale_count, avg(price) AS avg_price
      FROM {unpivot_sql("house_sales", ROOMS)} WHERE price IS NOT NULL AND x IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY feature ORDER BY room_count)"""

COMMON_COMBINATIONS = """
SELECT bedrooms, bathrooms, sqft_living, count(*) AS estimated_count,
       (SELECT count(*) FROM house_sales) AS total_rows
FROM house_sales GROUP BY 1, 2, 3 HAVING count(*) * 2000 >= (SELECT count(*) FROM house_sales)"""
