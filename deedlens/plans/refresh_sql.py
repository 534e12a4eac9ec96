"""DuckDB SQL equivalents of the ``refresh`` plans."""

from deedlens.plans.feed_sql import LATEST_DELIVERIES
from deedlens.plans.ingest_sql import LINE_VALIDATION_CTES
from deedlens.plans.price_drivers_sql import RANKED_FEATURES
from deedlens.plans.renovation_sql import PREMIUM

BROAD_REPORT = f"""
WITH {LINE_VALIDATION_CTES},
recorded AS (FROM main.house_sales UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM loaded),
house_sales AS MATERIALIZED (
    FROM recorded WHERE sale_id NOT IN (SELECT sale_id FROM sale_feed)
    UNION ALL SELECT * EXCLUDE (delivery_id, revision) FROM ({LATEST_DELIVERIES})),
ranked_means AS (
    SELECT mean, row_number() OVER (ORDER BY mean) AS place, count(*) OVER () AS n
    FROM (SELECT avg(price) AS mean FROM house_sales WHERE price IS NOT NULL
          GROUP BY bedrooms, bathrooms, sqft_living))
SELECT (SELECT count(*) FROM house_sales) AS sale_count,
       (SELECT count(*) FROM ranked_means
        WHERE mean <= (SELECT mean FROM ranked_means WHERE place = (n + 9) // 10)
           OR mean >= (SELECT mean FROM ranked_means WHERE place = (9 * n + 9) // 10)) AS q1_rows,
       (SELECT sum(mean) FROM (SELECT avg(price) AS mean FROM house_sales
                               GROUP BY zipcode, yr_built)) AS q2_sum,
       (SELECT difference FROM ({PREMIUM})) AS q3_difference,
       (SELECT coalesce(list(Feature ORDER BY position), []) FROM ({RANKED_FEATURES})
        WHERE position <= 10 AND Correlation IS NOT NULL) AS q4_top"""
