"""Tests for reading, writing, restoring and validating CSV. All malformed input is synthetic."""

import csv
import math
import re
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedlens.operators.validation import diagnose_lines, parse_lines
from deedlens.plans import exports, ingest
from deedlens.schema import SALE_TYPES
from deedlens.scratch import materialize
from deedlens.sources import deliveries
from deedlens.sources.csv import read_csv, write_csv
from deedlens.sources.tables import read_sales, read_table
from tests.compare import assert_rows
from tests.datasets import EDGE_CASE_FIELDS

TYPES = {"id": "bigint", "day": "date", "size": "double", "rooms": "int"}
FIELDS = st.one_of(st.sampled_from(EDGE_CASE_FIELDS), st.text('01.-+e", ', max_size=4))
LINES = st.one_of(
    st.lists(FIELDS, max_size=6),
    st.tuples(*(st.just(valid) | FIELDS for valid in ("1", '"2015-03-04"', "2.5", ""))),
).map(",".join)


def list_part_files(directory):
    return sorted(Path(directory).glob("part-*"))


def materialize_text_lines(spark, directory):
    return materialize(
        deliveries.with_sequence_ids(deliveries.read_text(spark, str(directory)))
    )


def number_stored_lines(lines_df, directory):
    return deliveries.number_lines(lines_df, str(directory)).select(
        "file_name", "line_no", "line_text"
    )


def split(line):
    fields, quote_count = [""], 0
    for character in line:
        quote_count += character == '"'
        if character == "," and quote_count % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    return [f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]


def parse_field(field, sql_type):
    """Parse a field as ``sql_type``, raising ValueError if it is invalid for that type."""
    if not field:
        return None
    if sql_type == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", field, re.ASCII):
        return date.fromisoformat(field)
    has_only_decimal_chars = set(field) <= set("0123456789+-.eE")
    if sql_type == "double" and has_only_decimal_chars and math.isfinite(float(field)):
        return float(field)
    limit = {"int": 2**31, "bigint": 2**63}.get(sql_type)
    if limit and set(field) <= set("0123456789+-") and -limit <= int(field) < limit:
        return int(field)
    raise ValueError(field)


def reference_validate_line(line):
    """Validate a line in pure Python and return (reason, field count, bad column, values)."""
    fields, values = split(line), []
    if not line.strip(" "):
        return "blank", 1, None, None
    if len(fields) != len(TYPES) or not fields[0]:
        return (
            "missing_id" if len(fields) == len(TYPES) else "field_count",
            len(fields),
            None,
            None,
        )
    for field, (column, sql_type) in zip(fields, TYPES.items()):
        try:
            values.append(parse_field(field, sql_type))
        except ValueError:
            return "bad_value", len(fields), column, None
    return None, len(fields), None, values


@given(st.lists(LINES, min_size=150, max_size=300))
def test_line_validation_matches_reference(table, lines):
    df = table("line_text string", [(line,) for line in lines])
    assert_rows(
        diagnose_lines(df, TYPES).select(
            "line_text", "reason", "field_count", "bad_column"
        ),
        [(line, *reference_validate_line(line)[:3]) for line in lines],
    )
    parsed_df = parse_lines(df, TYPES)
    valid_rows = [
        (line, *reference_validate_line(line)[3], True)
        for line in lines
        if reference_validate_line(line)[0] is None
    ]
    assert_rows(parsed_df.filter("well_formed"), valid_rows, tolerance=0)
    assert parsed_df.filter("NOT well_formed").count() == len(lines) - len(valid_rows)


@given(
    st.lists(st.tuples(st.floats(), st.text() | st.text('a ,"\\\n\r\t#')), min_size=100)
)
def test_round_trip_preserves_strings_and_doubles(table, tmp_path, rows):
    written_df = write_csv(
        table("x double, s string", rows), str(tmp_path / "out"), single_file=False
    )
    assert_rows(
        written_df, [(number, text or None) for number, text in rows], tolerance=0
    )


def test_overwrite_leaves_single_file_with_nulls_as_empty_fields(table, tmp_path):
    df = table("a int, x double, s string", [(2, None, None), (1, 1.2e7, "a,b")])
    for _ in range(2):
        write_csv(df, (tmp_path / "out").as_uri(), order_by=["a"])
    (part_file,) = list_part_files(tmp_path / "out")
    assert part_file.read_text() == 'a,x,s\n1,1.2E7,"a,b"\n2,,\n'


def test_directory_with_unrelated_files_is_not_overwritten(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(table("a int", [(1,)]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_restore_is_idempotent_and_preserves_existing_files(spark, table, tmp_path):
    (tmp_path / "new.csv").write_text("header\n")
    archived_rows = [("old.csv", 1, "header"), ("old.csv", 2, "data")]
    for _ in range(2):
        lines_df = table(
            "file_name string, line_no int, line_text string", archived_rows
        )
        ingest.restore_deliveries(lines_df, str(tmp_path))
    result_df = number_stored_lines(materialize_text_lines(spark, tmp_path), tmp_path)
    assert_rows(result_df, [("new.csv", 1, "header"), *archived_rows])


def test_sales_round_trip_with_inferred_schema(spark, awkward_dir, tmp_path):
    sales_df = read_sales(spark, awkward_dir)
    output_dir = str(tmp_path / "sales")
    write_csv(sales_df, output_dir, single_file=False)
    assert read_csv(spark, output_dir).dtypes == sales_df.dtypes
    assert_rows(read_csv(spark, output_dir), sales_df.collect(), tolerance=0)
    columns = enumerate(SALE_TYPES.items(), start=1)
    row_count = sales_df.count()
    expected = [
        (name, position, dtype, True, row_count) for position, (name, dtype) in columns
    ]
    assert_rows(ingest.describe_csv(spark, output_dir), expected)


@pytest.mark.parametrize(
    ("lines", "types"),
    [
        (
            ["1,1,1,2015-01-01,"] * 50 + ["2,2147483648,NaN,7,"],
            ["int", "bigint", "double", "string", "string"],
        ),
        ([], ["string"] * 5),
    ],
)
def test_schema_inference_uses_all_rows(spark, tmp_path, lines, types):
    (tmp_path / "in.csv").write_text("\n".join(["a,b,c,d,e", *lines]) + "\n")
    actual = (
        ingest.describe_csv(spark, str(tmp_path / "in.csv"))
        .orderBy("position")
        .collect()
    )
    assert [(row.data_type, row.row_count) for row in actual] == [
        (t, len(lines)) for t in types
    ]


def test_sorted_export_is_ordered_across_part_files(spark, awkward_dir, tmp_path):
    row_count = exports.export_sorted_sales(spark, awkward_dir, str(tmp_path)).count()
    part_files = list_part_files(tmp_path / "sorted_sales.csv")
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) > 1
    assert [int(row["position"]) for row in rows] == list(range(1, row_count + 1))


@pytest.mark.parametrize(("single_file", "files"), [(True, 1), (False, 3)])
def test_single_file_option_controls_file_count(
    spark, awkward_dir, tmp_path, single_file, files
):
    exports.export_listings(spark, awkward_dir, str(tmp_path), single_file)
    assert len(list_part_files(tmp_path / "listings.csv")) == files


def test_restored_files_match_archived_lines(
    spark, settings, awkward_dir, tmp_path, any_limits
):
    lines_df = read_table(spark, awkward_dir, "house_csv_lines").drop("line_id")
    ingest.restore_deliveries(lines_df, str(tmp_path / "in"))
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    materialized_df = materialize_text_lines(spark, tmp_path / "in")
    restored_rows = number_stored_lines(materialized_df, tmp_path).collect()
    assert set(restored_rows) == set(lines_df.collect())
    assert (
        sum(row.line_no > 1 for row in restored_rows)
        == lines_df.filter("line_no > 1").count()
    )
    data_lines = [(row.line_text,) for row in restored_rows if row.line_no > 1]
    assert_rows(
        deliveries.drop_header_lines(materialized_df).select("line_text"), data_lines
    )


def test_each_line_is_loaded_or_quarantined_once_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        loaded_df = ingest.load_validated(spark, awkward_dir, str(tmp_path))
    quarantined_df = ingest.LoadTables.under(
        spark, f"{tmp_path}/csv_load"
    ).quarantine.read()
    lines_df = (
        read_table(spark, awkward_dir, "house_csv_lines")
        .filter("line_no > 1")
        .drop("line_id")
    )
    assert loaded_df.count() + quarantined_df.count() == lines_df.count()
    assert_rows(
        quarantined_df,
        lines_df.join(loaded_df, ["file_name", "line_no"], "anti").collect(),
    )


def test_same_file_name_in_different_directories_stays_distinct(spark, tmp_path):
    landing_dir = tmp_path / "land ing"
    for name in ("a/sales.csv", "b c/sales.csv", "sales.csv"):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text("header\n")
    result_df = number_stored_lines(
        materialize_text_lines(spark, landing_dir), landing_dir
    ).select("file_name", "line_no")
    assert_rows(result_df, [("a/sales.csv", 1), ("b c/sales.csv", 1), ("sales.csv", 1)])


def test_known_column_types_are_widened_but_never_narrowed(spark, tmp_path):
    lines = ["sale_id,price,bedrooms,sqft_living,grade", "1,900,2.5,1180.9,"]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    sales_df = ingest.read_sales_csv(spark, str(tmp_path / "in.csv"))
    assert [dtype for _, dtype in sales_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "double",
        "int",
    ]
    assert_rows(sales_df, [(1, 900.0, 2.5, 1180.9, None)])
