"""DuckDB SQL equivalents of the ``price_drivers`` plans."""

from itertools import combinations

from deedlens.plans.preparation_sql import (
    CLEANING_CTES,
    PRICED_SALES,
    quantile_sql,
    pearson_sql,
    unpivot_sql,
)
from deedlens.plans.price_drivers import CATEGORICAL_COLUMNS
from deedlens.schema import FEATURES


def _pair_correlation_sql(column_a: str, column_b: str) -> str:
    x, y = f'"{column_a}"', f'"{column_b}"'
    return f"""count(*) AS pair_count, {pearson_sql(x, y)} AS correlation
               FROM house_sales WHERE NOT isnan({x}) AND NOT isnan({y})"""


_RANKING_CTES = f"""
{CLEANING_CTES},
ranking AS (
  SELECT *,
         (row_number() OVER (ORDER BY round(Correlation, 9) DESC NULLS LAST, lower(Feature)))::INT
           AS position
  FROM (SELECT feature AS Feature, {pearson_sql("x", "price")} AS Correlation
        FROM (SELECT unnest({[*FEATURES, "IsRenovated"]}) AS feature)
        LEFT JOIN feature_values USING (feature) GROUP BY 1)),
leaders AS (SELECT * FROM ranking WHERE position <= 5 AND Correlation IS NOT NULL)"""

RANKED_FEATURES = f"WITH {_RANKING_CTES} SELECT * FROM ranking"

RANKING_SNAPSHOT = RANKED_FEATURES

TOP_FEATURES = f"WITH {_RANKING_CTES} SELECT * FROM leaders"

SIZE_CORRELATION = f"SELECT {_pair_correlation_sql('sqft_living', 'price')}"

UNFILLED_CORRELATIONS = " UNION ALL ".join(
    f"SELECT '{feature}' AS feature, {_pair_correlation_sql(feature, 'price')}"
    for feature in FEATURES
)

CORRELATION_MATRIX = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_pair_correlation_sql(a, b)}"
    for a, b in combinations(["price", *FEATURES], 2)
)

DRIVERS_BY_ZIPCODE = f"""
WITH {CLEANING_CTES},
scores AS (
  SELECT area, feature, {pearson_sql("x", "price")} AS correlation, count(*) AS sale_count
  FROM feature_values WHERE feature != 'zipcode' GROUP BY area, feature)
SELECT area AS zipcode,
       (row_number() OVER (PARTITION BY area
                           ORDER BY round(correlation, 6) DESC, lower(feature)))::INT AS position,
       feature, correlation, sale_count
FROM scores WHERE correlation IS NOT NULL QUALIFY position <= 5"""

DRIVERS_BY_RANK = f"""
WITH {_RANKING_CTES},
ranks AS (
  SELECT feature,
         rank() OVER (PARTITION BY feature ORDER BY x)
           + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS own,
         rank() OVER (PARTITION BY feature ORDER BY price)
           + (count(*) OVER (PARTITION BY feature, price) - 1) / 2 AS of_price
  FROM feature_values)
SELECT ranking.Feature AS feature, {pearson_sql("own", "of_price")} AS rank_correlation
FROM ranking LEFT JOIN ranks USING (feature) GROUP BY 1"""

DRIVERS_WITHOUT_OUTLIERS = f"""
WITH {_RANKING_CTES},
trimmed AS (
  SELECT feature, count(*) AS kept_count, {pearson_sql("x", "price")} AS trimmed_correlation
  FROM feature_values
  WHERE price > (SELECT {quantile_sql("price", 1, 100)} FROM priced)
    AND price < (SELECT {quantile_sql("price", 99, 100)} FROM priced)
  GROUP BY feature)
SELECT ranking.Feature AS feature, coalesce(kept_count, 0) AS kept_count,
       Correlation AS full_correlation, trimmed_correlation
FROM ranking LEFT JOIN trimmed USING (feature)"""

TOP_DRIVER_CURVES = f"""
WITH {_RANKING_CTES},
banded AS (
  SELECT *, 1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1)
                // count(*) OVER (PARTITION BY feature) AS band
  FROM feature_values WHERE feature IN (SELECT Feature FROM leaders))
SELECT feature, band::INT AS band, count(*) AS sale_count, min(x) AS min_value, max(x) AS max_value,
       avg(price) AS avg_price
FROM banded GROUP BY ALL"""

CATEGORY_DRIVERS = f"""
WITH priced AS ({PRICED_SALES}),
coded AS {unpivot_sql("priced", CATEGORICAL_COLUMNS)},
marks AS (
  SELECT feature, c.x::INT AS category, price, (r.x IS NOT DISTINCT FROM c.x)::INT AS mark
  FROM (SELECT DISTINCT feature, x FROM coded) c JOIN coded r USING (feature))
SELECT feature, category, sum(mark)::BIGINT AS sale_count,
       avg(price) FILTER (mark = 1) AS avg_price, {pearson_sql("mark", "price")} AS correlation
FROM marks GROUP BY feature, category"""
