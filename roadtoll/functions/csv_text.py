"""Strict RFC 4180 validation and parsing of single CSV lines.

Spark's CSV parser silently repairs stray and unclosed quotes, so it cannot report which lines are
malformed. These regexes detect such lines. They use possessive quantifiers, so they run in linear
time and constant stack space on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'


def without_carriage_return(line: Column) -> Column:
    """Strip one trailing carriage return from the line, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_valid_record(line: Column, field_count: int) -> Column:
    """Check whether the line consists of exactly ``field_count`` well-formed fields."""
    return line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line has an unterminated quoted field."""
    return line.rlike(r'^(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z')


def split_record(line: Column) -> Column:
    """Split a well-formed line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    unquoted_fields = F.transform(raw_fields, unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))
