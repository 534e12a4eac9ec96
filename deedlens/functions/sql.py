"""Helpers for building expressions as SQL strings.

A long expression passed to Spark as one string takes a single JVM call; building it from
``Column`` operators takes several calls per operator.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Build a double literal that round-trips exactly, or a typed null for ``None``."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array(items: Iterable[object], sql_type: str | None = None) -> str:
    """Build an array of the given expressions. Pass ``sql_type`` if ``items`` may be empty."""
    untyped = f"array({', '.join(map(str, items))})"
    return f"CAST({untyped} AS ARRAY<{sql_type}>)" if sql_type else untyped


def lookup_double(key: str, mapping: Mapping[int, float]) -> str:
    """Look up an integer expression in a small map of doubles; null if the key is missing."""
    values = array(map(double, mapping.values()), "double")
    return f"map_from_arrays({array(mapping, 'bigint')}, {values})[{key}]"


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause partitioned by ``keys``."""
    partition = f"PARTITION BY {', '.join(map(quote, keys))}" if keys else ""
    order = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition} {order} {frame})"


def with_sql_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as an SQL expression."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def summarize(df: DataFrame, keys: Sequence[str] = (), /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute measures, each given as an SQL aggregate."""
    aggregates = [F.expr(f"{sql} AS {quote(name)}") for name, sql in measures.items()]
    return df.groupBy(*map(quote, keys)).agg(*aggregates)
