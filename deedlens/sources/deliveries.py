"""Read raw CSV deliveries as numbered lines: ``file_name``, 1-based ``line_no`` and ``line_text``.

Spark's CSV reader silently skips blank lines and repeated headers, and doesn't expose line
numbers. Deliveries are therefore read as text, so that every line is either loaded or reported.
"""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import with_sql_columns, over, summarize, text
from deedlens.operators.joins import lookup_join
from deedlens.scratch import materialize
from deedlens.sources import files, tables

# A restored file with more data lines than this is split into parts, each written by its own task.
PART_LINES = 500_000


def restore_files(lines: DataFrame, folder: str, header: str) -> None:
    """Reconstruct CSV files from a table of numbered lines, under a landing directory.

    Each file is written to ``restored/file_name=<name>/skipped=<n>/part-*``, where n is the number
    of data lines in earlier parts. Every part starts with a header: the file's own line 1, or else
    ``header``. Overwrites any previous restore and leaves delivered files untouched.
    """
    partition_cols = ["file_name", "skipped"]
    chunked = with_sql_columns(
        lines, skipped=f"greatest(line_no - 2, 0) DIV {PART_LINES} * {PART_LINES}"
    )
    headerless_parts = summarize(
        chunked, partition_cols, line_no="min(line_no)"
    ).filter("line_no > 1")
    headers = with_sql_columns(headerless_parts, line_no="1", line_text=text(header))
    all_lines = headers.unionByName(chunked.select(*headers.columns))
    sorted_lines = (
        all_lines.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
    )
    sorted_lines.write.partitionBy(*partition_cols).mode("overwrite").text(
        files.join(folder, "restored")
    )


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read all delivered or restored files under ``folder`` as ``line_text`` with file metadata."""
    return _with_file_metadata(spark.read.text(folder, recursiveFileLookup=True))


def stream_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they arrive, with the same columns as ``read_text``."""
    reader = spark.readStream.option("maxBytesPerTrigger", tables.BATCH_BYTES)
    return _with_file_metadata(reader.text(folder, recursiveFileLookup=True))


def with_sequence_ids(lines: DataFrame) -> DataFrame:
    """Add a ``serial`` ID to each line of a text scan, increasing in read order within a task.

    A second scan might split the files differently. Persist the result, after any per-line
    transformations but unfiltered, and pass that to ``drop_header_lines`` or ``number_lines``.
    """
    return with_sql_columns(lines, serial="monotonically_increasing_id()")


def drop_header_lines(staged_lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of its content."""
    header_ids = summarize(
        staged_lines.filter("block_start = 0"), ["path"], serial="min(serial)"
    )
    return lookup_join(
        staged_lines, materialize(header_ids.select("serial")), ["serial"], "left_anti"
    )


def number_lines(staged_lines: DataFrame, folder: str) -> DataFrame:
    """Add ``file_name`` and ``line_no`` without shuffling a whole file into one partition.

    The file name is its path relative to the source ``folder``. The line number is the line's
    position within its block plus the line count of the file's preceding blocks.
    """
    fs, root = files.resolve_hadoop_path(staged_lines.sparkSession, folder)
    root_pattern = text(
        f"^[^/]*(//[^/]*)?(/[^/]+){{{fs.makeQualified(root).depth()}}}/"
    )
    relative_path = f"regexp_replace(path, {root_pattern}, '')"
    block_keys = ["path", "block_start"]
    blocks = summarize(
        staged_lines, block_keys, first_serial="min(serial)", lines="count(*)"
    )
    preceding_lines = f"sum(lines) {over(['path'], 'block_start')} - lines"

    def extract_partition_value(group: int) -> str:
        pattern = text(r"/file_name=([^/]*)/skipped=(\d+)/[^/]*$")
        return f"nullif(regexp_extract(path, {pattern}, {group}), '')"

    def url_decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    # A restored file name is escaped twice: as a partition directory name and as part of a URI.
    restored_name = f"replace({url_decode(url_decode(extract_partition_value(1)))}, '__HIVE_DEFAULT_PARTITION__', '')"
    block_offsets = blocks.selectExpr(
        *block_keys,
        f"nvl({restored_name}, {url_decode(relative_path)}) AS file_name",
        f"nvl(bigint({extract_partition_value(2)}), 0) AS skipped",
        f"{preceding_lines} + 1 - first_serial AS shift",
    )
    # Each part of a restored file has its own header, which is always numbered as line 1.
    line_no = "int(IF(serial + shift = 1, 1, serial + shift + skipped))"
    joined = lookup_join(staged_lines, materialize(block_offsets), block_keys, "inner")
    return with_sql_columns(joined, line_no=line_no).drop(
        *block_keys, "serial", "shift", "skipped"
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "value AS line_text",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
    )
