"""Table I/O for a data directory: plain ``<table>.parquet`` data or published versioned tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedlens.schema import TABLE_TYPES, to_ddl
from deedlens.sources import files
from deedlens.sources.versioned import VersionedTable

# Process a backlog in micro-batches of about this size, to limit reprocessing after a failure.
BATCH_BYTES = 256 * 2**30


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read a table with its declared schema, or with the schema stored in its files.

    Tables that gain columns over time, such as the yearly valuations, have no declared schema.
    """
    if published := VersionedTable.find(spark, files.join(data_dir, name)):
        return published.read()
    reader = spark.read
    if declared and name in TABLE_TYPES:
        reader = reader.schema(to_ddl(TABLE_TYPES[name]))
    return reader.parquet(files.join(data_dir, f"{name}.parquet"))


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Atomically publish a new version of a table, and read it back."""
    table = VersionedTable(df.sparkSession, files.join(data_dir, name), df.schema)
    table.replace(df)
    return table.read()


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``house_sales`` table."""
    return read_table(spark, data_dir, "house_sales")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of the files added to it."""
    # The file source accepts a single file only through a glob; this one also matches a directory.
    pattern = files.join(data_dir, f"{{{name}}}.parquet")
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(pattern)


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as fitted coefficients.

    The rows are serialized with Arrow, so reading the DataFrame doesn't start a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
