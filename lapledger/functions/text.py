"""Parse numbers and null placeholders from raw strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null marker used in raw exports.
NULL_PLACEHOLDER = "\\N"

_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.0+)? *\z"
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def without_placeholder(text: Column, placeholder: str = NULL_PLACEHOLDER) -> Column:
    """Replace values equal to the placeholder with null. Substring matches are left unchanged."""
    return F.when(text != placeholder, text)


def is_missing(text: Column) -> Column:
    """Return whether a value is null, empty or the null placeholder."""
    return text.isNull() | text.isin("", NULL_PLACEHOLDER)


def is_decimal(text: Column) -> Column:
    """Return whether a string is digits with an optional sign and fraction, ignoring surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def decimal_number(text: Column) -> Column:
    """Parse a plain decimal, or return null. A cast alone would also accept ``NaN``, ``1e3`` or ``2d``."""
    return F.when(is_decimal(text), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse ``3``, `` 3`` or ``3.0`` as a long; return null for fractional, non-numeric or overflowing values.

    Values are never cast to double, so large ids stay exact. Digit-only strings, the common case, skip the regex.
    """
    is_digits_only = (F.btrim(text, F.lit("0123456789")) == "") & (text != "")
    return (
        F.when(is_digits_only, text)
        .when(text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1))
        .try_cast("long")
    )


def split_csv_line(line: Column) -> Column:
    """Split a line on commas outside double quotes, preserving the quotes.

    ``from_csv`` needs a fixed schema and pads or truncates rows to fit, which would hide a wrong field count.
    """
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
