"""DuckDB SQL equivalents of the ``exports`` jobs."""

EXPORT_SORTED_SALES = """
SELECT row_number() OVER w AS position, zipcode, yr_built, sale_id, price FROM house_sales
WINDOW w AS (ORDER BY zipcode NULLS LAST, yr_built NULLS LAST, sale_id, price NULLS LAST)"""

EXPORT_LISTINGS = (
    "SELECT * REPLACE (nullif(remarks, '') AS remarks) FROM house_listings"
)

EXPORT_ZIPCODE_PRICES = """
SELECT zipcode, count(price) AS sale_count, avg(price) AS avg_price FROM house_sales GROUP BY ALL"""
