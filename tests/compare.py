"""Helpers for comparing Spark results with expected rows or DuckDB reference queries."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        pattern = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS FROM read_parquet('{pattern}')"
        )
    return connection


def load(
    data_dir: str, where: str = "true", table: str = "house_sales"
) -> pd.DataFrame:
    """Load a table into pandas, casting numeric columns to float with nulls as NaN."""
    with connect(data_dir) as connection:
        pdf = connection.sql(f"FROM {table} WHERE {where}").df()
    return pdf.astype(dict.fromkeys(pdf.select_dtypes("number"), float))


def plan_of(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types, column order and rows match DuckDB, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == list(
            zip(expected.columns, map(_to_spark_type, expected.types))
        )
        assert_rows(df, expected.fetchall())


def assert_rows(
    df: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Doubles may differ within ``tolerance``; NaN equals NaN."""
    actual_rows = sorted(
        map(tuple, df.collect() if isinstance(df, DataFrame) else df), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(row, expected_row, tolerance), f"{row} != {expected_row}"


def _to_spark_type(duck_type: object) -> str:
    name = str(duck_type)
    if name.endswith("[]"):
        return f"array<{_to_spark_type(name[:-2])}>"
    return _SPARK_TYPES.get(name, name.lower())


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error rarely affects the order."""
    exact = [
        repr(value) if not isinstance(value, (float, list)) else "" for value in row
    ]
    rounded = [
        f"{round(value, 6) + 0.0:.8g}" for value in row if isinstance(value, float)
    ]
    return exact, rounded, repr(row)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_files_sorted_and_bounded(root: Path, sort_bytes: int) -> None:
    """Assert that each file in every version is sorted by ``sale_id`` and roughly fits ``sort_bytes``."""
    parts = [pq.read_table(path) for path in root.glob("v*/*.parquet")]
    assert (
        max(8 * part.num_columns * part.num_rows for part in parts) <= 1.5 * sort_bytes
    )
    for part in parts:
        ids = part["sale_id"].to_pylist()
        assert ids == sorted(ids)
