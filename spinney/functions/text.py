"""Split lines into fields and parse fields into typed values.

Spark's casts are lenient: they trim whitespace and accept ``1d`` as a double or ``y`` as a boolean.
Every cast here is guarded by a regex, so a malformed field is never parsed as a valid value.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from spinney.functions.columns import is_finite

# Accepted value formats (ASCII digits only). Possessive quantifiers keep matching linear on long lines.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
PADDED_DECIMAL_PATTERN = rf" *+{DECIMAL_PATTERN} *+"
TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": rf"{DECIMAL_PATTERN}|NaN|[+-]?Infinity",
    "boolean": r"(?i:true|false)",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "string": r"(?s:.+)",
}

# Matches a comma and the CSV field after it. An unterminated quote extends to the end of the line.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_trailing_cr(line: Column) -> Column:
    """Strip the carriage return left by a CRLF line ending, preserving any others."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def parse_finite_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, allowing surrounding spaces; return null if invalid."""
    number = text.try_cast("double")
    return when(is_full_match(text, PADDED_DECIMAL_PATTERN) & is_finite(number), number)


def parse_decimal_array(fields: Column) -> Column:
    """Parse an array of strings as doubles; return null unless all are valid decimal numbers."""
    is_well_formed = is_full_match(
        concat(array_join(fields, ","), lit(",")), f"(?:{PADDED_DECIMAL_PATTERN},)++"
    )
    return when(is_well_formed, fields.try_cast("array<double>"))


def all_numbers_finite(numbers: Column) -> Column:
    """Check that a :func:`parse_decimal_array` result is non-null and has no null or infinite elements."""
    has_infinity = array_contains(numbers, math.inf) | array_contains(
        numbers, -math.inf
    )
    return coalesce(~has_infinity, lit(False))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, without trimming whitespace."""

    def unquote(field: Column) -> Column:
        content = replace(
            regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
        return when(field.startswith('"'), concat(content, suffix)).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_typed_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as one of the types in ``TYPE_PATTERNS``; return null if it is empty or invalid."""
    if data_type not in TYPE_PATTERNS:
        raise ValueError(
            f"cannot parse {data_type}; known types are {', '.join(TYPE_PATTERNS)}"
        )
    is_well_formed = is_full_match(text, TYPE_PATTERNS[data_type])
    if data_type == "int":
        # Fast path: a single character cannot be padded with whitespace, and most export fields are one digit.
        is_well_formed = (octet_length(text) == 1) | is_well_formed
    return when(is_well_formed, text.try_cast(data_type))
