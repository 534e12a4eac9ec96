"""SQL expressions that split CSV lines and validate their fields more strictly than a cast.

A cast trims whitespace and accepts ``NaN``, ``1d`` or ``2015-1-2``. Here an integer is ASCII
digits with an optional sign, a double is a finite decimal number with an optional exponent, and a
date is a valid calendar date in yyyy-MM-dd format.
"""

from collections.abc import Iterable

from deedlens.functions.sql import text

# Regex for each type, ordered from narrowest to widest.
TYPE_PATTERNS = {
    "int": r"[+-]?+[0-9]++",
    "bigint": r"[+-]?+[0-9]++",
    "double": r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_TYPE_BITS = {sql_type: 1 << index for index, sql_type in enumerate(TYPE_PATTERNS)}

# Matches a comma and the next field. An unclosed quote runs to the end of the line. All quantifiers
# are possessive, so lines of any length are matched in linear time and constant stack space.
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?+)*+)'


def split_fields(line: str) -> str:
    """Split at each comma that follows an even number of double quotes. Quotes are preserved."""
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {line}), {text(_FIELD_PATTERN)}, 1)"
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote(field: str) -> str:
    """Remove one pair of enclosing quotes; an empty field becomes null."""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                    WHEN startswith({field}, '"') AND endswith({field}, '"') AND {field} != '"'
                    THEN substring({field}, 2, length({field}) - 2)
                    ELSE {field} END"""


def matches_type_pattern(field: str, sql_type: str) -> str:
    """Check whether a field matches the type's pattern, without a range check."""
    return f"({field} RLIKE {text('^' + TYPE_PATTERNS[sql_type] + r'\z')})"


def line_matches_types(line: str, sql_types: Iterable[str]) -> str:
    """Check whether a line has one field per type, each empty or matching its type's pattern."""
    field_patterns = [f"(?:{TYPE_PATTERNS[sql_type]})?+" for sql_type in sql_types]
    line_pattern = ",".join(f'(?>"{pattern}"|{pattern})' for pattern in field_patterns)
    return f"({line} RLIKE {text('^' + line_pattern + r'\z')})"


def is_finite(number: str) -> str:
    """Check whether a double is finite; false if it overflowed during parsing."""
    return f"(abs({number}) < CAST('Infinity' AS DOUBLE))"


def is_valid_for_type(field: str, sql_type: str) -> str:
    """Check whether a non-empty field holds a valid value of the type."""
    value = f"try_cast({field} AS {sql_type})"
    in_range = is_finite(value) if sql_type == "double" else f"{value} IS NOT NULL"
    return f"({matches_type_pattern(field, sql_type)} AND {in_range})"


def compatible_type_mask(field: str) -> str:
    """Return a bitmask of a non-empty field's compatible types. Combine masks with ``bit_and``."""
    double_mask = _TYPE_BITS["double"]
    bigint_mask = _TYPE_BITS["bigint"] | double_mask
    int_mask = _TYPE_BITS["int"] | bigint_mask
    bigint_value = f"try_cast({field} AS BIGINT)"
    return f"""CASE
        WHEN {matches_type_pattern(field, "int")} THEN CASE
            WHEN octet_length({field}) < 10 OR {bigint_value} BETWEEN {-(2**31)} AND {2**31 - 1}
                THEN {int_mask}
            WHEN {bigint_value} IS NOT NULL THEN {bigint_mask}
            WHEN {is_finite(f"double({field})")} THEN {double_mask}
            ELSE 0 END
        WHEN {is_valid_for_type(field, "double")} THEN {double_mask}
        WHEN {is_valid_for_type(field, "date")} THEN {_TYPE_BITS["date"]}
        WHEN {field} IS NOT NULL THEN 0 END"""


def narrowest_type(mask: str) -> str:
    """Return the narrowest type name in a ``compatible_type_mask``, falling back to 'string'."""
    cases = " ".join(
        f"WHEN {mask} & {bit} != 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
    return f"CASE {cases} ELSE 'string' END"
