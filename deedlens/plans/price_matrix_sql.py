"""DuckDB SQL equivalents of the ``price_matrix`` plans."""

from deedlens.plans.preparation_sql import quantile_sql, pearson_sql
from deedlens.plans.price_matrix import DECADES

_GRID_CTES = """
cells AS (SELECT zipcode, yr_built, avg(price) AS observed FROM house_sales GROUP BY ALL),
zipcodes AS (SELECT DISTINCT zipcode FROM house_sales),
grid AS (
  SELECT z.zipcode, y.yr_built, observed, CASE WHEN observed IS NOT NULL THEN y.yr_built END AS seen
  FROM zipcodes z JOIN (SELECT DISTINCT yr_built FROM house_sales) y ON true
  LEFT JOIN cells c
    ON c.zipcode IS NOT DISTINCT FROM z.zipcode AND c.yr_built IS NOT DISTINCT FROM y.yr_built),
filled AS (
  SELECT *, coalesce(lead(observed IGNORE NULLS) OVER w, lag(observed IGNORE NULLS) OVER w) AS lent,
         coalesce(observed, lent) AS avg_price,
         coalesce(seen, lead(seen IGNORE NULLS) OVER w, lag(seen IGNORE NULLS) OVER w) AS source
  FROM grid WHERE yr_built IS NOT NULL WINDOW w AS (PARTITION BY zipcode ORDER BY yr_built))"""

_OBSERVED_CELLS_CTES = """
located AS (
  SELECT * FROM house_sales
  WHERE price IS NOT NULL AND zipcode IS NOT NULL AND yr_built IS NOT NULL),
cells AS (
  SELECT zipcode, yr_built, count(*) AS sale_count, avg(price) AS avg_price
  FROM located GROUP BY ALL)"""

SPARSE_MATRIX = f"""
WITH {_GRID_CTES}
SELECT zipcode, coalesce(yr_built::VARCHAR, 'null') AS year_label,
       (dense_rank() OVER (ORDER BY yr_built NULLS FIRST))::INT AS position, observed AS avg_price
FROM grid"""

FILLED_MATRIX = f"WITH {_GRID_CTES} SELECT zipcode, yr_built, avg_price FROM filled"

SERIES_PANELS = f"""
WITH {_GRID_CTES}
SELECT *, (floor((position - 1) / ceil((SELECT count(*) FROM zipcodes) / 4)) + 1)::INT AS panel
FROM (SELECT zipcode, yr_built, avg_price,
             (dense_rank() OVER (ORDER BY zipcode NULLS LAST))::INT AS position FROM filled)"""

TRANSPOSED_MATRIX = f"""
WITH {_GRID_CTES}
SELECT yr_built, list(zipcode ORDER BY zipcode NULLS LAST) AS zipcodes,
       list(avg_price ORDER BY zipcode NULLS LAST) AS prices
FROM filled GROUP BY yr_built"""

GAP_FILL_AUDIT = f"""
WITH {_GRID_CTES}
SELECT z.zipcode, count(observed) AS observed_cells,
       count(*) FILTER (source > yr_built) AS backward_cells,
       count(*) FILTER (source < yr_built) AS forward_cells,
       count(yr_built) - count(source) AS empty_cells,
       max(abs(source::BIGINT - yr_built)) FILTER (observed IS NULL) AS longest_reach,
       avg(abs(observed - lent)) AS fill_error
FROM zipcodes z LEFT JOIN filled f ON z.zipcode IS NOT DISTINCT FROM f.zipcode GROUP BY ALL"""

_DECADE_MEANS = ", ".join(
    f"avg(price) FILTER (yr_built BETWEEN {start} AND {start + 9}) AS d{start}"
    for start in DECADES
)

DECADE_MATRIX = f"SELECT zipcode, {_DECADE_MEANS} FROM house_sales GROUP BY zipcode"

SORTED_DECADE_MATRIX = f"""
SELECT *, row_number() OVER (ORDER BY zipcode NULLS LAST) AS position FROM ({DECADE_MATRIX})"""

LOCATION_EFFECT = f"""
WITH {_OBSERVED_CELLS_CTES},
sums AS (
  SELECT yr_built, count(*) AS n, count(DISTINCT zipcode) AS k, min(price) < max(price) AS differs,
         bool_or(cell_differs) AS any_cell_differs,
         sum(pow(cell_mean - year_mean, 2)) AS b, sum(pow(price - cell_mean, 2)) AS w
  FROM (SELECT *, avg(price) OVER (PARTITION BY yr_built) AS year_mean,
               avg(price) OVER cell AS cell_mean, price > min(price) OVER cell AS cell_differs
        FROM located WINDOW cell AS (PARTITION BY yr_built, zipcode))
  GROUP BY yr_built)
SELECT yr_built, n AS sale_count, k AS zipcode_count, zipcode_spread,
       CASE WHEN k > 1 AND differs THEN b / (b + w) END AS explained_share,
       CASE WHEN k > 1 AND any_cell_differs THEN (b / (k - 1)) / (w / (n - k)) END AS f_statistic
FROM sums
JOIN (SELECT yr_built, stddev_samp(avg_price) AS zipcode_spread FROM cells GROUP BY ALL)
  USING (yr_built)"""

ZIPCODE_PRICE_TREND = f"""
WITH {_OBSERVED_CELLS_CTES}
SELECT zipcode, count(*) AS year_count, min(yr_built) AS first_year, max(yr_built) AS last_year,
       CASE WHEN count(*) > 1 THEN regr_slope(avg_price, yr_built) END AS slope,
       {pearson_sql("yr_built", "avg_price")} AS correlation
FROM cells GROUP BY zipcode"""

PRICE_SPIKES = f"""
WITH {_OBSERVED_CELLS_CTES}
SELECT * FROM (
  SELECT c.*, count(*)::INT AS neighbour_count, {quantile_sql("n.avg_price", 1, 2)} AS baseline
  FROM cells c
  JOIN cells n ON c.zipcode = n.zipcode AND abs(c.yr_built - n.yr_built) BETWEEN 1 AND 5
  GROUP BY 1, 2, 3, 4)
WHERE neighbour_count >= 3 AND baseline > 0 AND avg_price > 2 * baseline"""
