"""DuckDB SQL equivalents of the ``market`` jobs."""

from deedlens.plans.preparation_sql import quantile_sql


def _grid_coordinates_sql(table: str) -> str:
    return f"""
    SELECT *, try(round(lat * 10000)::BIGINT) AS y, try(round(long * 10000)::BIGINT) AS x
    FROM {table} WHERE NOT isnan(lat + long) AND abs(lat) <= 90 AND abs(long) <= 180"""


ZIPCODE_RANKING = """
SELECT zipcode, count(price) AS sale_count, avg(price) AS avg_price,
       row_number() OVER (ORDER BY avg(price) DESC NULLS LAST, zipcode NULLS LAST) AS position
FROM house_sales GROUP BY zipcode"""

DEAREST_SALES = """
SELECT sale_id, sale_date, zipcode, price FROM house_sales WHERE price IS NOT NULL
ORDER BY price DESC, sale_id, sale_date NULLS LAST, zipcode NULLS LAST LIMIT 10"""

MONTHLY_PRICE_TREND = f"""
WITH months AS (
  SELECT zipcode, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS sale_count,
         {quantile_sql("price", 1, 2)} AS median_price, sum(price) AS total
  FROM house_sales WHERE price IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2)
SELECT m.* EXCLUDE (total), sum(e.total) / sum(e.sale_count) AS trailing_avg_price,
       m.median_price / nullif(any_value(y.median_price), 0) AS year_ratio
FROM months m
JOIN months e ON e.zipcode IS NOT DISTINCT FROM m.zipcode
             AND date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 11
LEFT JOIN months y ON y.zipcode IS NOT DISTINCT FROM m.zipcode
                  AND y.month_start + INTERVAL 12 MONTH = m.month_start
GROUP BY 1, 2, 3, 4"""

LAST_KNOWN_PRICES = """
WITH yearly AS (
  SELECT house_id, year(sale_date)::INT AS sale_year, avg(price) AS price FROM house_sales
  WHERE house_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
grid AS (FROM (SELECT DISTINCT house_id FROM yearly), (SELECT DISTINCT sale_year FROM yearly))
SELECT g.*, s.price AS last_price, s.sale_year AS source_year
FROM grid g ASOF LEFT JOIN (FROM yearly WHERE price IS NOT NULL) s
  ON g.house_id = s.house_id AND g.sale_year >= s.sale_year"""

COMPARABLE_SALES = f"""
WITH nearest AS (
  SELECT listing_id, sale_id, price,
         row_number() OVER (PARTITION BY listing_id
                            ORDER BY pow(l.y - s.y, 2) + pow(l.x - s.x, 2), sale_id, price) AS place
  FROM ({_grid_coordinates_sql("house_listings")}) l JOIN ({_grid_coordinates_sql("house_sales")}) s USING (zipcode, bedrooms)
  WHERE price IS NOT NULL QUALIFY place <= 5)
SELECT listing_id, count(place)::INT AS comp_count,
       coalesce(list(sale_id ORDER BY place) FILTER (place IS NOT NULL), []) AS comp_sale_ids,
       avg(price) AS estimate
FROM house_listings LEFT JOIN nearest USING (listing_id) GROUP BY listing_id"""

EXPENSIVE_AREAS = f"""
WITH RECURSIVE cells AS (
  SELECT floor(y / 100)::INT AS cell_y, floor(x / 100)::INT AS cell_x, avg(price) AS avg_price
  FROM ({_grid_coordinates_sql("house_sales")}) WHERE price IS NOT NULL GROUP BY ALL),
dear AS (FROM cells WHERE avg_price >= (SELECT {quantile_sql("avg_price", 9, 10)} FROM cells)),
reach AS (
  SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM dear
  UNION
  SELECT r.cell_y, r.cell_x, d.cell_y, d.cell_x
  FROM reach r JOIN dear d ON abs(d.cell_y - y) <= 1 AND abs(d.cell_x - x) <= 1)
SELECT dear.*, min([y, x])[1] AS area_y, min([y, x])[2] AS area_x, count(*) AS area_cells
FROM dear JOIN reach USING (cell_y, cell_x) GROUP BY 1, 2, 3"""
