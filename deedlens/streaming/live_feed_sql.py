"""DuckDB reference queries for the final results of ``live_feed``."""

from deedlens.plans.feed_sql import LATEST_DELIVERIES
from deedlens.plans.preparation_sql import quantile_sql

CURRENT_SALES = f"""
SELECT sale_id, revision, * EXCLUDE (sale_id, revision) FROM ({LATEST_DELIVERIES})"""

LIVE_PRICE_MATRIX = f"""
SELECT zipcode, yr_built, count(*) AS sale_count, avg(price) AS avg_price
FROM ({LATEST_DELIVERIES}) WHERE price IS NOT NULL GROUP BY ALL"""

WEEKLY_PRICES = """
WITH kept AS (
  SELECT *, epoch_us(received_at) - epoch_us(recorded_at) > 72 * 3600000000 AS late FROM sale_feed
  WHERE revision = 1 AND NOT voided AND price IS NOT NULL AND recorded_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at, delivery_id) = 1)
SELECT zipcode, date_trunc('week', make_timestamp(epoch_us(recorded_at)))::DATE AS week_start,
       count(*) FILTER (NOT late) AS sale_count, count(*) FILTER (late) AS late_count,
       avg(price) FILTER (NOT late) AS avg_price
FROM kept GROUP BY ALL"""

_BOUNDS = (
    f"{quantile_sql('price', 1, 100)} AS low, {quantile_sql('price', 99, 100)} AS high"
)

PRICE_ALERTS = f"""
SELECT delivery_id, sale_id, zipcode, price,
       coalesce(own.low, market.low) AS low_price, coalesce(own.high, market.high) AS high_price
FROM sale_feed
LEFT JOIN (SELECT zipcode, {_BOUNDS} FROM house_sales GROUP BY 1 HAVING count(price) >= 100) own
  USING (zipcode)
JOIN (SELECT {_BOUNDS} FROM house_sales) market ON true
WHERE NOT voided AND (price <= low_price OR price >= high_price)"""
