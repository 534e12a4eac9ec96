"""DuckDB SQL equivalents of the ``preparation`` jobs, plus fragments shared by other queries."""

from collections.abc import Sequence

from deedlens.plans.preparation import (
    MEDIAN_IMPUTED_COLUMNS,
    RANKED_FEATURES,
    STANDARDIZED_COLUMNS,
)
from deedlens.schema import FEATURES


def pearson_sql(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def quantile_sql(column: str, numerator: int, denominator: int) -> str:
    """Build a nearest-rank quantile aggregate.

    It selects the non-null value at ascending rank ceil(n * numerator / denominator).
    """
    rank = f"(count({column}) * {numerator} + {denominator - 1}) // {denominator}"
    return f"list({column} ORDER BY {column} NULLS LAST)[{rank}]"


def unpivot_sql(table: str, columns: Sequence[str], id_columns: str = "price") -> str:
    """Build a subquery that unpivots ``columns`` into (``feature``, ``x``) rows."""
    selects = [
        f"""SELECT {id_columns}, '{c}' AS feature, "{c}"::DOUBLE AS x FROM {table}"""
        for c in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


_ZERO_FILLED_COLUMNS = ", ".join(
    f'CASE WHEN "{c}" IS NULL OR isnan("{c}") THEN 0 ELSE "{c}" END AS "{c}"'
    for c in ("house_id", "price", *FEATURES)
)

CLEANING_CTES = f"""
priced AS (SELECT * FROM house_sales WHERE price IS NOT NULL),
dated AS (
  SELECT * REPLACE (coalesce(yr_renovated, (SELECT max(yr_built) FROM priced)) AS yr_renovated)
  FROM priced),
flagged AS (
  SELECT *, CASE WHEN yr_renovated > yr_built THEN 1 ELSE 0 END AS IsRenovated FROM dated),
prepared AS (SELECT * REPLACE ({_ZERO_FILLED_COLUMNS}), zipcode AS area FROM flagged),
feature_values AS {unpivot_sql("prepared", RANKED_FEATURES, "price, area")}"""

PRICED_SALES = "SELECT * FROM house_sales WHERE price IS NOT NULL"

COMBINATION_PRICES = "SELECT bedrooms, bathrooms, sqft_living, price FROM house_sales"

NUMERIC_FEATURES = (
    "SELECT * EXCLUDE (sale_id, house_id, sale_date, price) FROM house_sales"
)

RECORDED_RENOVATIONS = """
SELECT sale_id, yr_built, yr_renovated,
       CASE WHEN yr_renovated > yr_built THEN 1 ELSE 0 END AS IsRenovated
FROM house_sales"""

FILLED_RENOVATION_YEARS = f"WITH {CLEANING_CTES} SELECT * FROM dated"

ZERO_FILLED_SALES = f"SELECT * REPLACE ({_ZERO_FILLED_COLUMNS}) FROM house_sales"

PREPARED_SALES = f"WITH {CLEANING_CTES} SELECT * EXCLUDE (area) FROM prepared"

_MEDIANS = ", ".join(f"{quantile_sql(c, 1, 2)} AS {c}" for c in MEDIAN_IMPUTED_COLUMNS)

FILL_FROM_ZIPCODE_MEDIAN = f"""
SELECT s.sale_id, s.zipcode,
       {", ".join(f"coalesce(s.{c}, z.{c}, m.{c}) AS {c}" for c in MEDIAN_IMPUTED_COLUMNS)},
       {" + ".join(f"(s.{c} IS NULL AND m.{c} IS NOT NULL)::INT" for c in MEDIAN_IMPUTED_COLUMNS)}
         AS filled_count
FROM house_sales s
LEFT JOIN (SELECT zipcode, {_MEDIANS} FROM house_sales GROUP BY zipcode) z ON s.zipcode = z.zipcode
JOIN (SELECT {_MEDIANS} FROM house_sales) m ON true"""


def _winsorize_sql(column: str) -> str:
    low, high = (
        f"(SELECT {quantile_sql(column, percentile, 100)} FROM priced)"
        for percentile in (1, 99)
    )
    return f"""CASE WHEN {column} < {low} THEN {low} WHEN {column} > {high} THEN {high}
                    ELSE {column} END"""


def _zscore_sql(column: str) -> str:
    return f"""CASE WHEN {column} IS NULL THEN NULL
                    WHEN min({column}) OVER () = max({column}) OVER () THEN 0
                    ELSE ({column} - avg({column}) OVER ()) / stddev_samp({column}) OVER () END"""


STANDARDIZED_FEATURES = f"""
WITH priced AS ({PRICED_SALES}),
capped AS (SELECT sale_id, {", ".join(f"{_winsorize_sql(c)} AS {c}" for c in STANDARDIZED_COLUMNS)} FROM priced)
SELECT sale_id, {", ".join(f"{_zscore_sql(c)} AS z_{c}" for c in STANDARDIZED_COLUMNS)} FROM capped"""
