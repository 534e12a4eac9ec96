"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from deedlens.schema import FEATURES, SALE_COLUMNS, SALE_TYPES

_INDEXED_SALE_TYPES = list(enumerate(SALE_TYPES.items(), start=1))


def _matches_type_sql(field: str, sql_type: str) -> str:
    cast_expr = f"TRY_CAST({field} AS {sql_type})"
    pattern, range_check = {
        "int": ("[+-]?[0-9]+", f"{cast_expr} IS NOT NULL"),
        "bigint": ("[+-]?[0-9]+", f"{cast_expr} IS NOT NULL"),
        "double": (
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
            f"isfinite({cast_expr})",
        ),
        "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", f"year({cast_expr}) > 0"),
    }[sql_type]
    return (
        f"(regexp_full_match({field}, '{pattern}') AND coalesce({range_check}, false))"
    )


_FIRST_INVALID_COLUMN_CASES = " ".join(
    f"WHEN f[{index}] IS NOT NULL AND NOT {_matches_type_sql(f'f[{index}]', sql_type)} THEN '{column}'"
    for index, (column, sql_type) in _INDEXED_SALE_TYPES
)
_TYPED_COLUMNS = ", ".join(
    f'TRY_CAST(f[{index}] AS {sql_type}) AS "{column}"'
    for index, (column, sql_type) in _INDEXED_SALE_TYPES
)

# After splitting on quotes, odd-numbered segments are unquoted. Their commas are field delimiters,
# so replace them with newlines and split on those.
LINE_VALIDATION_CTES = f"""
split AS (
  SELECT *, list_transform(
    string_split(
      array_to_string(
        list_transform(string_split(line_text, '"'),
                       lambda piece, i: if(i % 2 = 1, replace(piece, ',', chr(10)), piece)),
        '"'),
      chr(10)),
    lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\\1', 's'), '')) AS f
  FROM house_csv_lines WHERE line_no > 1),
judged AS (
  SELECT *, CASE WHEN len(f) = 22 AND f[1] IS NOT NULL THEN CASE {_FIRST_INVALID_COLUMN_CASES} END END
           AS bad_column,
         CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
              WHEN len(f) != 22 THEN 'field_count'
              WHEN f[1] IS NULL THEN 'missing_id'
              WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
  FROM split),
loaded AS (SELECT file_name, line_no, {_TYPED_COLUMNS} FROM judged WHERE reason IS NULL)"""

LOAD_VALIDATED = f"WITH {LINE_VALIDATION_CTES} SELECT * FROM loaded"

REJECT_REPORT = f"""
WITH {LINE_VALIDATION_CTES}
SELECT file_name, line_no, reason, len(f)::INT AS field_count, bad_column, line_text
FROM judged WHERE reason IS NOT NULL"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN bool_and({_matches_type_sql('field', sql_type)}) FILTER (field IS NOT NULL) THEN '{sql_type}'"
    for sql_type in ("int", "bigint", "double", "date")
)

TYPE_DRIFT = f"""
WITH {LINE_VALIDATION_CTES},
fields AS (
  SELECT file_name, unnest({list(SALE_COLUMNS)}) AS column_name, unnest(f) AS field
  FROM split WHERE len(f) = 22
  UNION ALL
  SELECT file_name, unnest({list(SALE_COLUMNS)}), NULL
  FROM (SELECT DISTINCT file_name FROM house_csv_lines))
SELECT file_name, column_name, count(field) AS filled_count,
       CASE {_TYPE_INFERENCE_CASES} ELSE 'string' END AS inferred_type,
       column_name IN {FEATURES} AND inferred_type NOT IN ('int', 'double') AS feature_lost
FROM fields GROUP BY file_name, column_name"""
