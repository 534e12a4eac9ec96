"""DuckDB SQL equivalent of ``screening``."""

CLEAN_SALES = """
SELECT *, CASE WHEN count(*) OVER (PARTITION BY sale_id) > 1 THEN 'conflicting_id'
               WHEN price IS NULL THEN 'no_price'
               WHEN price < 1000 THEN 'token_price' ELSE 'kept' END AS status
FROM (SELECT *, count(*) AS copy_count FROM house_sales GROUP BY ALL)"""
