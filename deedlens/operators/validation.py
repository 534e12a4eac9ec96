"""Strict parsing, validation and type inference for CSV text.

``types`` maps each expected column, in field order, to int, bigint, double or date. The first
column is the identifier and must be non-null. See ``functions.csv_text`` for the accepted formats.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from deedlens.functions import csv_text
from deedlens.functions.sql import array, with_sql_columns, quote, summarize, text
from deedlens.operators.reshape import slot_name


def parse_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse ``line_text`` into typed columns and add a ``well_formed`` flag.

    Spark's CSV parser is too permissive on its own, so a single regex validates the whole line
    first. The parser then converts the fields and detects integer overflow.
    """
    matches_format = csv_text.line_matches_types("line_text", types.values())
    # Read dates as strings: on an invalid date the parser fails instead of marking the line corrupt.
    field_ddl = [
        f"{quote(name)} {'string' if dtype == 'date' else dtype}"
        for name, dtype in types.items()
    ]
    schema = text(", ".join([*field_ddl, "_unread string"]))
    options = "map('columnNameOfCorruptRecord', '_unread')"
    record = f"from_csv(IF({matches_format}, line_text, NULL), {schema}, {options})"

    column_exprs = {name: f"_record.{quote(name)}" for name in types}
    checks = [f"{quote(next(iter(types)))} IS NOT NULL", "_record._unread IS NULL"]
    for name, sql_type in types.items():
        if sql_type == "date":
            checks.append(
                f"({column_exprs[name]} IS NULL OR {quote(name)} IS NOT NULL)"
            )
            column_exprs[name] = f"try_cast({column_exprs[name]} AS DATE)"
        elif sql_type == "double":
            checks.append(f"{csv_text.is_finite(quote(name))} IS NOT FALSE")
    parsed = with_sql_columns(
        _with_non_inlined_column(lines, "_record", record), **column_exprs
    )
    return with_sql_columns(parsed, well_formed=" AND ".join(checks)).drop("_record")


def diagnose_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each line's first validation error (``reason``), ``field_count`` and first ``bad_column``.

    ``reason`` is 'blank', 'field_count', 'missing_id' or 'bad_value', or null for a valid line.
    Every field is validated separately, so run this only on lines rejected by ``parse_lines``.
    """
    fields = f"transform({csv_text.split_fields('line_text')}, raw -> {csv_text.unquote('raw')})"
    type_mismatch_cases = " ".join(
        f"WHEN place IN ({', '.join(map(str, indices))}) THEN NOT {csv_text.is_valid_for_type('field', sql_type)}"
        for sql_type in csv_text.TYPE_PATTERNS
        if (
            indices := [
                i for i, dtype in enumerate(types.values()) if dtype == sql_type
            ]
        )
    )
    invalid_flags = f"transform(_fields, (field, place) -> field IS NOT NULL AND CASE {type_mismatch_cases} END)"
    first_invalid_column = f"get({array(map(text, types))}, int(array_position({invalid_flags}, true)) - 1)"
    has_required_fields = f"size(_fields) = {len(types)} AND _fields[0] IS NOT NULL"
    validated = with_sql_columns(
        _with_non_inlined_column(lines, "_fields", fields),
        field_count="size(_fields)",
        bad_column=f"IF({has_required_fields}, {first_invalid_column}, NULL)",
    )
    reason = f"""CASE WHEN trim(line_text) = '' THEN 'blank'
                      WHEN field_count != {len(types)} THEN 'field_count'
                      WHEN _fields[0] IS NULL THEN 'missing_id'
                      WHEN bad_column IS NOT NULL THEN 'bad_value' END"""
    return with_sql_columns(validated, reason=reason).drop("_fields")


def infer_line_types(
    lines: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``filled_count`` and ``inferred_type`` for each group of lines and ``column_name``.

    Null lines and lines with the wrong field count are treated as empty, so their group is kept.
    """
    split_lines = _with_non_inlined_column(
        lines, "_fields", csv_text.split_fields("line_text")
    )
    empty_fields = f"array_repeat('', {len(columns)})"
    fields = split_lines.selectExpr(
        *map(quote, keys),
        f"posexplode(IF(size(_fields) = {len(columns)}, _fields, {empty_fields})) AS (slot, value)",
    )
    unquoted = with_sql_columns(fields, value=csv_text.unquote("value"))
    type_masks = with_sql_columns(unquoted, bits=csv_text.compatible_type_mask("value"))
    column_stats = summarize(
        type_masks, [*keys, "slot"], filled_count="count(bits)", bits="bit_and(bits)"
    )
    return column_stats.selectExpr(
        *map(quote, keys),
        f"{slot_name(columns)} AS column_name",
        "filled_count",
        f"{csv_text.narrowest_type('bits')} AS inferred_type",
    )


def _with_non_inlined_column(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column via a generator so that downstream filters cannot inline it at each reference."""
    return df.selectExpr("*", f"explode(array({sql})) AS {quote(name)}")
