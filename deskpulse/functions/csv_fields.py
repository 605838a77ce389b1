"""Column expressions that split and type one CSV line held in a string column.

Quoting follows the usual rules: a field is either unquoted (no comma and no
double quote) or wrapped in double quotes, with a doubled quote standing for
one quote.  Everything is a built-in regular-expression or cast expression,
so parsing runs inside the JVM, batch-wise, next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats: a field of any length is matched without recursion.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# A whole line that is a comma-separated sequence of well-formed fields.
WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Each field starts at the beginning of the line or right after a comma.
FIELD_PATTERN = rf"(?:^|(?<=,))({_FIELD})"
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
NULL_MARKERS = ("", "NA", "NaN")


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def drop_leading_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^\ufeff", "")


def is_well_formed(line: Column) -> Column:
    return F.regexp_like(line, F.lit(WELL_FORMED_LINE))


def split_fields(line: Column) -> Column:
    """Array of the raw (still quoted) fields of a well-formed line."""
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner quotes; unquoted fields stay as written.

    Only called on fields of a well-formed line, where a field that starts with
    a quote also ends with one.
    """
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def null_if_marker(value: Column) -> Column:
    """Empty text, 'NA' and 'NaN' stand for a missing value."""
    return F.when(value.isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(value)


def parse_date(value: Column) -> Column:
    """yyyy-MM-dd calendar day, else NULL (time of day, other layouts and impossible days fail)."""
    return F.when(F.regexp_like(value, F.lit(ISO_DATE)), F.try_to_date(value, "yyyy-MM-dd"))


def parse_number(value: Column, type_name: str) -> Column:
    """A plain decimal number, else NULL: type suffixes, hexadecimal numbers and infinities fail."""
    return F.when(F.regexp_like(value, F.lit(DECIMAL_NUMBER)), value.try_cast(type_name))
