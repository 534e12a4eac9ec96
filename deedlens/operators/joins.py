"""Skew-resistant joins between a large DataFrame and a lookup table."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from deedlens.concurrency import get_shuffle_partitions
from deedlens.functions.sql import with_sql_columns, quote, summarize
from deedlens.scratch import materialize

# Maximum estimated size of a table to broadcast.
BROADCAST_BYTES = 64 * 2**20

# For larger tables, broadcast only the entries for this many of the most frequent keys. Any other
# key then accounts for less than 1 / HOT_KEYS of the rows and is safe to shuffle.
HOT_KEYS = 10_000

# Target estimated size per partition when a table is repartitioned.
PART_BYTES = 64 * 2**20


class PartitionHints(NamedTuple):
    """Partitioning and skew information that is known without scanning the data.

    ``parts`` is the number of partitions required. ``hot`` is an SQL predicate on the join keys
    that matches every key too large for one task, or None if there are no hot keys. The predicate
    must never evaluate to null.
    """

    parts: int
    hot: str | None


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    costly_rows: bool = False,
    layout: PartitionHints | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys, using null-safe equality.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. The table is scanned to estimate its
    size, so it should be stored or materialized. If it is too large to broadcast, ``rows`` is
    scanned three times: to count keys, to join hot keys and to join the rest. Set ``costly_rows``
    to materialize it in that case. Passing ``layout`` skips the key count and scales the number of
    tasks with the input instead of their size.
    """
    size = estimate_size_bytes(table)
    if size <= BROADCAST_BYTES:
        return join_null_safe(rows, F.broadcast(table), keys, how)

    rows = materialize(rows) if costly_rows else rows
    if layout:
        cold_df = rows.filter(f"NOT ({layout.hot})") if layout.hot else rows
        joined_df = join_partitioned(
            cold_df, table, keys, how, max(layout.parts, partition_count_for_size(size))
        )
        if not layout.hot:
            return joined_df
        hot_df = lookup_join(
            rows.filter(layout.hot), table.filter(layout.hot), keys, how
        )
        return hot_df.unionByName(joined_df)

    key_counts_df = summarize(rows, keys, _rows="count(*)")
    hot_keys_df = materialize(
        key_counts_df.orderBy(F.desc("_rows")).limit(HOT_KEYS).drop("_rows")
    )

    def join_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return join_null_safe(df, F.broadcast(hot_keys_df), keys, join_type)

    hot_df = join_null_safe(
        join_hot_keys(rows, "left_semi"),
        F.broadcast(join_hot_keys(table, "left_semi")),
        keys,
        how,
    )
    return hot_df.unionByName(
        join_null_safe(join_hot_keys(rows, "left_anti"), table, keys, how)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def join_partitioned(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, parts: int
) -> DataFrame:
    """Perform a null-safe join in at least ``parts`` partitions, regardless of session settings.

    ``table`` is the build side of the shuffle hash join and must have unique keys. ``rows`` is the
    streamed side.
    """
    if parts <= 1:
        return join_null_safe(rows, table, keys, how)
    # Struct equality is also null-safe. Joining on <=> would trigger a second shuffle.
    join_key = f"struct({', '.join(map(quote, keys))})"
    lookup_df = with_sql_columns(table, _right_key=join_key).drop(*keys)
    build_df = lookup_df.repartition(
        max(parts, get_shuffle_partitions(rows.sparkSession)), "_right_key"
    )
    joined_df = rows.join(
        build_df.hint("shuffle_hash"), F.expr(f"{join_key} = _right_key"), how
    )
    return joined_df.drop("_right_key")


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's in-memory size in a join or sort. Triggers a scan."""
    return summarize(df, bytes=f"sum({row_bytes(df.schema)})").first().bytes or 0


def partition_count_for_size(size: int) -> int:
    """Return the number of partitions needed for an estimated size in bytes."""
    return math.ceil(size / PART_BYTES)


def row_bytes(schema: StructType, prefix: str = "") -> str:
    """Build an SQL expression that estimates a row's in-memory size in a join or sort."""
    field_sizes = [
        _value_bytes(prefix + quote(field.name), field.dataType) for field in schema
    ]
    return " + ".join(["16L", *field_sizes])


def _value_bytes(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return row_bytes(data_type, f"{value}.")
    if isinstance(data_type, ArrayType):
        item_bytes = _value_bytes("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (bytes, item) -> bytes + {item_bytes}), 8)"
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(f"map_keys({value})", ArrayType(data_type.keyType))
        return f"{key_bytes} + {_value_bytes(f'map_values({value})', ArrayType(data_type.valueType))}"
    return "8"
