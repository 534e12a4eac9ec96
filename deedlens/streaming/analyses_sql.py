"""DuckDB reference queries for the final results of ``analyses``."""

from deedlens.plans.combinations_sql import TAIL_FLAGS_CTES
from deedlens.plans.preparation_sql import CLEANING_CTES
from deedlens.plans.price_drivers_sql import RANKED_FEATURES

LIVE_EXTREME_GROUPS = f"""
WITH {TAIL_FLAGS_CTES} SELECT * EXCLUDE (is_low, is_high) FROM marked WHERE is_low OR is_high"""

LIVE_RENOVATION_STATS = f"""
WITH {CLEANING_CTES}
SELECT IsRenovated, count(*) AS sale_count, avg(price) AS AveragePrice,
       stddev_samp(price) AS PriceStdDev
FROM flagged GROUP BY ALL"""

LIVE_PRICE_DRIVERS = f"""
SELECT Feature, (SELECT count(price) FROM house_sales) AS sale_count, Correlation
FROM ({RANKED_FEATURES})"""
