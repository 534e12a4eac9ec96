"""Read and write UTF-8 CSV files with a header row, at a local path or a storage URI."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedlens.sources import files

# Quotes are doubled rather than escaped with a backslash, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Name prefixes of Spark's data files, markers, staging directories and checksums.
_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".spark-staging", ".part-", "._")


def read_csv(
    spark: SparkSession,
    uri: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files. If no schema is given it is inferred, which costs an extra pass.

    Set ``multiline`` for files from ``write_csv`` whose values contain line breaks. Such files are
    not splittable, so large tables of free text should be written as many files.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(uri, schema=schema, inferSchema=schema is None)


def write_csv(
    df: DataFrame,
    uri: str,
    single_file: bool = True,
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite a directory with ``columns`` of ``df`` as CSV, and read the result back.

    Nulls become empty fields, and ``order_by`` sorts the rows of each file. A single file suits
    summaries: its rows are still computed in parallel, but one task writes them. Otherwise each
    partition becomes a file, and the file names sort in partition order.

    Raises ``FileExistsError`` if the directory contains anything other than previous Spark output.
    """
    unexpected = [
        name
        for name in files.list_names(df.sparkSession, uri)
        if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"{uri} holds {unexpected[0]}, which no earlier run wrote"
        )
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    if columns is not None:
        df = df.select(*columns)
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(uri, mode="overwrite")
    has_string_cols = any(sql_type == "string" for _, sql_type in df.dtypes)
    return read_csv(df.sparkSession, uri, df.schema, multiline=has_string_cols)
