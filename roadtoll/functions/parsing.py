"""Parsers for numbers, dates and times in string columns.

Malformed input returns null and never raises an error. Each format is validated with a regex first,
because Spark's casts also accept values such as ``1d`` or ``2020-01-01 junk``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from roadtoll.functions.numeric import finite

_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_PLAIN_DECIMAL_PATTERN = r"^ *[+-]?[0-9]++(?:\.[0-9]++)? *\z"
_WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]++(?:\.0++)? *\z"
_LONG_PATTERN = r"^ *[+-]?[0-9]{1,18} *\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_TIME_OF_DAY_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_BAND_BOUND_PATTERN = r"^ *[0-9]{1,9} *\z"


def number(text: Column) -> Column:
    """Parse a finite double from any common notation: ``1``, `` 1.0``, ``.5``, ``1e3``."""
    # Fast path: most codes are a single digit, which needs neither the regex nor float parsing.
    is_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    return F.when(is_digit, text.try_cast("int").cast("double")).when(
        text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double"))
    )


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text is digits with an optional sign and fractional part."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN)


def is_long(text: Column) -> Column:
    """Check whether the text is an integer of at most 18 digits, which always fits a ``bigint``."""
    return text.rlike(_LONG_PATTERN)


def plain_decimal(text: Column) -> Column:
    """Parse a finite double from digits with an optional sign and fractional part."""
    return F.when(is_plain_decimal(text), finite(text.try_cast("double")))


def whole_number(text: Column, integer_type: DataType | str) -> Column:
    """Parse an integer, accepting forms like ``1996.0``. Fractions and overflows return null."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(
        text.rlike(_WHOLE_NUMBER_PATTERN), integer_part.try_cast(integer_type)
    )


def iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_first_date(text: Column) -> Column:
    """Parse a date in ``d/M/yyyy`` format, with or without leading zeros."""
    year_first = F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), year_first.try_cast("date"))


def hour_of_day(text: Column) -> Column:
    """Extract the hour (0 to 23) from a valid ``H:mm:ss`` or ``HH:mm:ss`` time."""
    return F.when(
        text.rlike(_TIME_OF_DAY_PATTERN),
        F.substring_index(text, ":", 1).try_cast("int"),
    )


def band_upper_bound(band: Column) -> Column:
    """Parse a band's upper bound: 21 for ``18-21``, 70 for ``70+`` or ``70``, 0 if it has none."""
    range_end = F.substring_index(F.substring_index(band, "-", 2), "-", -1)
    bound = F.when(band.contains("-"), range_end).otherwise(F.replace(band, F.lit("+")))
    return F.when(bound.rlike(_BAND_BOUND_PATTERN), bound.try_cast("int")).otherwise(0)
