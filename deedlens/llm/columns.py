"""Column helpers shared by the operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from deedlens.llm.strings import batch_by_bytes, release_memory


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def map_batches(
    func: Callable[[pa.Array], pa.Array], sql_type: str, values: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must return an array of the same length as its input."""
    spark_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        result = func(batch).cast(arrow_type)
        release_memory()
        return result

    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it to filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(values)


def map_texts(
    func: Callable[[pa.Array], pa.Array], sql_type: str, text_col: str = "text"
) -> Column:
    """Apply ``map_batches`` to a text column in byte-limited batches, without splitting texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in batch_by_bytes(texts)])

    return map_batches(apply_in_chunks, sql_type, sanitize_text(text_col))


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing any with the same names."""
    temp_col = temp_column_name()
    struct_df = docs.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: struct_df[temp_col][name] for name in fields}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def doc_id_sort_key(*tiebreakers: str) -> Column:
    """Build a struct sort key that orders by ``doc_id`` ascending, with nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *tiebreakers)
