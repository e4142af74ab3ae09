"""Strict parsing of numeric text.

Spark's casts also accept `Infinity`, `1f`, hexadecimal floats and stray control characters.
Loaders must not treat those as measurements, so every field is regex-validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

from lumatile.functions import ColumnLike, column
from lumatile.functions.pixels import finite_or_null

# Patterns for a single field and the padding allowed around it.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INDEX_PATTERN = r"[0-9]{1,18}"
MISSING_VALUE_PATTERN = r"[+-]?(?i:nan|inf)"
PADDING_PATTERN = r"[ \t\r]*+"


def _matches(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z")


def parse_number(field: ColumnLike) -> Column:
    """Parse a finite decimal number as a double; return null for any other text."""
    field = column(field)
    return when(
        _matches(field, NUMBER_PATTERN), finite_or_null(field.try_cast("double"))
    )


def parse_index(field: ColumnLike) -> Column:
    """Parse 1 to 18 digits as a bigint; return null for any other text."""
    field = column(field)
    return when(_matches(field, INDEX_PATTERN), field.try_cast("long"))


def is_missing_value_marker(field: ColumnLike) -> Column:
    """Check whether the field is `nan` or `inf`, which the writer uses to mark a missing value."""
    return _matches(column(field), MISSING_VALUE_PATTERN)


def parse_measurement(field: ColumnLike, default: float | None = None) -> Column:
    """Parse a number, returning null for a missing value marker and `default` if malformed."""
    return coalesce(
        parse_number(field), when(~is_missing_value_marker(field), lit(default))
    )


def split_fields(line: ColumnLike, num_fields: int) -> Column:
    """Split a line on commas. Extra fields are left unsplit to limit the cost of overlong lines."""
    return split(column(line), ",", num_fields + 1)


def parse_number_list(text: ColumnLike) -> Column:
    """Parse whitespace-separated tokens as doubles, with null for each invalid token."""
    return transform(regexp_extract_all(column(text), lit(r"\S+"), 0), parse_number)
