"""Reshape between long format (key, axis, value) and wide format (one column per axis value)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlens.functions.sql import array, with_sql_columns, quote, summarize, text

# Axis values become matrix columns or a query plan literal, so their cardinality is limited.
MAX_AXIS_VALUES = 10_000

# Maximum number of keys that ``transpose_to_lists`` collects into one row.
MAX_LIST_KEYS = 2_000_000


def collect_axis_values(df: DataFrame, axis: str, limit: int = MAX_AXIS_VALUES) -> list:
    """Collect the distinct values of a low-cardinality axis (e.g. year), ascending, nulls first."""
    values = [row[0] for row in df.select(quote(axis)).distinct().take(limit + 1)]
    if len(values) > limit:
        raise ValueError(
            f"{axis} has more than {limit} distinct values, too many for an axis"
        )
    return sorted(values, key=lambda value: (value is not None, value))


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    sql_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, a zero-based ``slot`` index and ``value``.

    Grouping by slot is cheaper than grouping by name; ``slot_name`` restores the name afterwards.
    """
    values = array(
        (f"CAST({quote(column)} AS {sql_type})" for column in columns), sql_type
    )
    return df.selectExpr(
        *map(quote, id_columns), f"posexplode({values}) AS (slot, value)"
    )


def slot_name(columns: Sequence[str], slot: str = "slot") -> str:
    """Return a SQL expression that maps a slot index to its column name."""
    return f"{array(map(text, columns), 'string')}[{slot}]"


def pivot_mean(
    df: DataFrame, key: str, axis: str, value: str, axis_values: Sequence | None = None
) -> DataFrame:
    """Pivot to one row per key and one column per axis value, holding the mean value or null.

    Passing ``axis_values`` fixes the schema and saves a scan. A null axis value produces a leading
    column named 'null'.
    """
    axis_values = (
        collect_axis_values(df, axis) if axis_values is None else list(axis_values)
    )
    return (
        df.groupBy(quote(key)).pivot(quote(axis), axis_values).agg(F.avg(quote(value)))
    )


def to_series(
    wide_df: DataFrame, keys: Sequence[str], axis: str, value: str, prefix: str = ""
) -> DataFrame:
    """Unpivot the ``numbered_columns`` into one row per cell, including null cells."""
    columns = numbered_columns(wide_df, prefix)
    axis_values = array((int(column.removeprefix(prefix)) for column in columns), "int")
    return stack_columns(wide_df, columns, keys).selectExpr(
        *map(quote, keys),
        f"{axis_values}[slot] AS {quote(axis)}",
        f"value AS {quote(value)}",
    )


def numbered_columns(wide_df: DataFrame, prefix: str = "") -> list[str]:
    """Return the column names of the form ``<prefix><integer>``, in numeric order."""
    suffixes = {
        name: name.removeprefix(prefix)
        for name in wide_df.columns
        if name.startswith(prefix)
    }
    numbered = [
        name
        for name, suffix in suffixes.items()
        if suffix.removeprefix("-").isdecimal()
    ]
    return sorted(numbered, key=lambda name: int(suffixes[name]))


def transpose(
    wide_df: DataFrame, key: str, label: str, key_values: Sequence | None = None
) -> DataFrame:
    """Transpose a numeric matrix: one row per input column, named in ``label``, one column per key."""
    columns = [column for column in wide_df.columns if column != key]
    long_df = with_sql_columns(
        stack_columns(wide_df, columns, [key]), **{label: slot_name(columns)}
    )
    return pivot_mean(
        long_df,
        label,
        key,
        "value",
        collect_axis_values(wide_df, key) if key_values is None else key_values,
    )


def transpose_to_lists(
    long_df: DataFrame, key: str, axis: str, value: str, key_count: int
) -> DataFrame:
    """Transpose into ``keys`` and ``values`` arrays per axis value, for too many keys to pivot.

    Both arrays have ``key_count`` entries, sorted by key in ascending order with nulls last.
    """
    if key_count > MAX_LIST_KEYS:
        raise ValueError(
            f"{key_count} values of {key} don't fit one row; keep the long form"
        )
    entry = f"struct({quote(key)} IS NULL AS last, {quote(key)} AS key, {quote(value)} AS value)"
    entries_by_axis = summarize(
        long_df, [axis], entries=f"sort_array(collect_list({entry}))"
    )
    return entries_by_axis.selectExpr(
        quote(axis), "entries.key AS keys", "entries.value AS values"
    )
