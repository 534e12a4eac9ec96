"""Sales CSV ingestion that prevents malformed lines from turning numeric columns into strings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deedlens.concurrency import run_in_parallel, ensure_min_parallelism
from deedlens.functions.sql import with_sql_columns, text
from deedlens.operators import validation
from deedlens.schema import FEATURES, SALE_COLUMNS, SALE_TYPES, to_ddl
from deedlens.scratch import resolve_job_dir, materialize
from deedlens.sources import deliveries, files
from deedlens.sources.csv import read_csv
from deedlens.sources.tables import from_rows, read_table
from deedlens.sources.versioned import VersionedTable

_LINEAGE_TYPES = {"file_name": "string", "line_no": "int"}

# Maps Spark's inferred types to sales schema types. Any other type is treated as string.
_NORMALIZED_TYPES = {
    **{sql_type: sql_type for sql_type in SALE_TYPES.values()},
    "decimal": "double",
}

# The inferred types to cast to each declared type. An empty column is inferred as string.
_NARROWER_TYPES = {
    "date": ("string",),
    "int": ("string",),
    "bigint": ("string", "int"),
    "double": ("string", "int", "bigint"),
}


@dataclass(frozen=True)
class LoadTables:
    """The output tables of a load: typed sales and quarantined raw lines."""

    sales: VersionedTable
    quarantine: VersionedTable

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "LoadTables":
        """Open the ``sales`` and ``quarantine`` tables under ``root``."""
        sales_types = {**_LINEAGE_TYPES, **SALE_TYPES}
        quarantine_types = {**_LINEAGE_TYPES, "line_text": "string"}
        return cls(
            VersionedTable(spark, files.join(root, "sales"), to_ddl(sales_types)),
            VersionedTable(
                spark, files.join(root, "quarantine"), to_ddl(quarantine_types)
            ),
        )


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse lines into typed sale columns, keeping the raw text only if not ``well_formed``."""
    parsed = validation.parse_lines(lines, SALE_TYPES)
    return with_sql_columns(parsed, line_text="IF(well_formed, NULL, line_text)")


def restore_deliveries(lines: DataFrame, output_dir: str) -> None:
    """Restore archived lines to CSV files so a load or report can be rerun on them."""
    deliveries.restore_files(lines, output_dir, header=",".join(SALE_COLUMNS))


def read_sales_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Read a well-formed sales CSV with a header, inferring the schema to allow extra columns.

    Known columns are widened to their declared type, or cast to it if empty, so that small ids and
    missing values don't change which columns count as numeric features. Types are never narrowed:
    a bedroom count of 2.5 stays 2.5.
    """
    inferred = read_csv(spark, uri)
    cast_exprs = {
        name: f"CAST({name} AS {SALE_TYPES[name]})"
        for name, sql_type in inferred.dtypes
        if name in SALE_TYPES and sql_type in _NARROWER_TYPES[SALE_TYPES[name]]
    }
    return with_sql_columns(inferred, **cast_exprs)


def describe_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Return the row count and column types of a CSV with a header, inferring from all rows."""
    df = read_csv(spark, uri)
    row_count = df.count()
    column_metadata = [
        (
            name,
            position,
            _NORMALIZED_TYPES.get(sql_type.partition("(")[0], "string"),
            True,
            row_count,
        )
        for position, (name, sql_type) in enumerate(df.dtypes, start=1)
    ]
    schema = """column_name string, position int, data_type string, nullable boolean,
                row_count bigint"""
    return from_rows(spark, column_metadata, schema)


def load_validated(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load well-formed lines into a typed table and quarantine the rest. Reruns overwrite both."""
    tables = LoadTables.under(spark, resolve_job_dir(spark, work_dir, "csv_load"))
    parsed = materialize(parse_sales(_read_data_lines(spark, data_dir)))
    run_in_parallel(
        spark,
        lambda: tables.sales.replace(parsed.filter("well_formed")),
        lambda: tables.quarantine.replace(parsed.filter("NOT well_formed")),
    )
    return tables.sales.read()


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rejected line with its first validation error, to send to the data provider."""
    rejected = parse_sales(_read_data_lines(spark, data_dir)).filter("NOT well_formed")
    return validation.diagnose_lines(rejected, SALE_TYPES).select(
        "file_name", "line_no", "reason", "field_count", "bad_column", "line_text"
    )


def type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type of each column in each file.

    ``feature_lost`` flags a feature that would be silently dropped from the price ranking.
    """
    lines = with_sql_columns(
        _read_csv_lines(spark, data_dir), line_text="IF(line_no > 1, line_text, NULL)"
    )
    feature_literals = ", ".join(map(text, FEATURES))
    return with_sql_columns(
        validation.infer_line_types(lines, ["file_name"], SALE_COLUMNS),
        feature_lost=f"column_name IN ({feature_literals}) AND inferred_type NOT IN ('int', 'double')",
    )


def _read_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_csv_lines(spark, data_dir).filter("line_no > 1")


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, data_dir, "house_csv_lines").drop("line_id")
    )
