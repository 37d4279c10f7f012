"""Strict parsing of raw fields. Malformed values become null instead of raising an error."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.clock import from_epoch_second

_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_non_empty(text: Column) -> Column:
    """Return whether a string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def _byte_at(text: Column, position: int) -> Column:
    return F.substring(text.cast("binary"), position, 1)


def _ends_with_digit(text: Column) -> Column:
    return _byte_at(text, -1).between(b"0", b"9")


def parse_utc(text: Column) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``, returning null if it is invalid.

    The cast validates the digits and the date, but also accepts unpadded fields, a ``T`` separator,
    fractional seconds and time zones. Checking the length, three separators and both ends of the string
    rules those out at a fraction of the cost of a regular expression.
    """
    matches_format = (
        (F.octet_length(text) == 19)
        & text.between("0001", "9999-13")
        & _ends_with_digit(text)
    )
    for position, separator in ((5, b"-"), (11, b" "), (17, b":")):
        matches_format &= _byte_at(text, position) == separator
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def parse_utc_with_pattern(text: Column, pattern: str) -> Column:
    """Parse a string with any Spark datetime pattern into a UTC timestamp with second precision.

    If the pattern has no time zone or offset, the input is assumed to be in UTC.
    """
    unquoted_pattern = re.sub(r"'[^']*'", "", pattern)
    if not re.search("[VzOXxZ]", unquoted_pattern):
        text = F.concat(text, F.lit(" Z"))
        pattern = f"{pattern} X"
    return from_epoch_second(F.unix_seconds(F.try_to_timestamp(text, F.lit(pattern))))


def stamp_with_offset(text: Column, offset: str) -> Column:
    """Rewrite ``2016-01-01 08:00:00`` as ``2016-01-01T08:00:00-0500``, without checks or arithmetic."""
    return F.concat(F.replace(text, F.lit(" "), F.lit("T")), F.lit(offset))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, and normalize negative zero to zero."""
    return F.when(F.abs(value) < math.inf, value + 0.0)


def parse_decimal(text: Column) -> Column:
    """Parse a number in ASCII digits, with optional sign, decimal point, exponent and surrounding spaces.

    A plain cast also accepts ``NaN``, ``12f``, hexadecimal and control characters. None of those both
    starts with 1-9 and ends with a digit, as nearly all values do, so most rows skip the regular expression.
    Values that overflow a double become infinite.
    """
    is_plain_number = (text >= "1") & (text < ":") & _ends_with_digit(text)
    return F.when(
        is_plain_number | text.rlike(_DECIMAL_PATTERN), text.try_cast("double")
    )


def parse_finite_decimal(text: Column) -> Column:
    """Parse a number with :func:`parse_decimal`, returning null if it is not finite."""
    return finite_or_null(parse_decimal(text))


def float_to_string(value: Column) -> Column:
    """Format a 32-bit float as its shortest round-trip string: ``280.1``, where widening would give 280.100006.

    Before Java 19 the JVM prints extra digits for some very large and very small floats. Those are formatted
    with six significant digits (enough to represent any shorter form exactly), then up to nine (always enough).
    """
    *candidates, fallback = (
        F.format_string(f"%.{digits - 1}e", value) for digits in (6, 7, 8, 9)
    )
    shortest = F.coalesce(
        *[F.when(text.cast("float") == value, text) for text in candidates], fallback
    )
    return F.when(F.abs(value).between(1e-3, 1e7), value.cast("string")).when(
        value.isNotNull(), shortest
    )
