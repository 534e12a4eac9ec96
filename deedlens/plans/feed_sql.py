"""DuckDB SQL equivalents of the ``feed`` jobs."""

LATEST_DELIVERIES = """
SELECT * EXCLUDE (received_at, recorded_at, voided) FROM sale_feed
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY revision DESC, delivery_id DESC) = 1
    AND NOT voided"""

MERGE_FEED = f"""
SELECT * FROM house_sales WHERE sale_id NOT IN (SELECT sale_id FROM sale_feed)
UNION ALL SELECT * EXCLUDE (delivery_id, revision) FROM ({LATEST_DELIVERIES})"""

REFRESH_PRICE_MATRIX = f"""
SELECT zipcode, yr_built, count(was) AS old_count, avg(was) AS old_avg_price,
       count(now) AS new_count, avg(now) AS new_avg_price
FROM (SELECT zipcode, yr_built, price AS was, NULL AS now FROM house_sales
      UNION ALL SELECT zipcode, yr_built, NULL, price FROM ({MERGE_FEED}))
GROUP BY ALL HAVING old_count + new_count > 0"""

FEED_HEALTH = """
SELECT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start,
       count(*) FILTER (NOT voided AND revision <= 1) AS report_count,
       count(*) FILTER (NOT voided AND revision > 1) AS correction_count,
       count(*) FILTER (voided) AS withdrawal_count,
       count(*) FILTER (delay > 72) AS late_count,
       count(*) FILTER (delay IS NULL OR delay < 0) AS bad_clock_count,
       avg(delay) FILTER (delay >= 0) AS avg_delay_hours,
       max(delay) FILTER (delay >= 0) AS max_delay_hours
FROM (SELECT *, (epoch_us(received_at) - epoch_us(recorded_at)) / 3.6e9 AS delay FROM sale_feed)
GROUP BY ALL"""
