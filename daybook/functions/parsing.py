"""Strict parsing of dates, timestamps and numbers from trimmed strings.

Spark's casts are too lenient, accepting ``2024`` or ``2024-01-05 junk`` as a date, so each cast
is guarded by a regex. Results are independent of the session time zone and ANSI mode.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when
from pyspark.sql.types import DecimalType

Parser = Callable[[Column], Column]

# Supported ISO 8601 formats. The cast validates that the day exists in the given month.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
TIMEZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"

# Supported numeric formats.
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
EXPONENT_PATTERN = r"[eE][+-]?\d++"


def parse_plain_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if invalid."""
    return when(_matches_pattern(text, DATE_PATTERN), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse the date part, ignoring any time and UTC offset. Return null if invalid."""
    is_valid_format = _matches_pattern(
        text, f"{DATE_PATTERN}(?:{TIME_PATTERN}{TIMEZONE_PATTERN}?)?"
    )
    return when(is_valid_format, text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, defaulting the zone to UTC and the time to midnight; null if invalid."""
    text_with_zone = (
        when(
            _matches_pattern(text, DATE_PATTERN + TIME_PATTERN + TIMEZONE_PATTERN), text
        )
        .when(
            _matches_pattern(text, DATE_PATTERN + TIME_PATTERN), concat(text, lit("Z"))
        )
        .when(_matches_pattern(text, DATE_PATTERN), concat(text, lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def parse_number(text: Column, precision: int = 18, scale: int = 6) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    decimal_type = DecimalType(precision, scale)
    # Even try_cast hangs or throws on extreme exponents such as 1e-999999999, so values in
    # scientific notation are range-checked as doubles first.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 10.0 ** -(scale + 1), "0").when(
        magnitude < 10.0**precision, text
    )
    valid_text = when(_matches_pattern(text, DECIMAL_PATTERN), text).when(
        _matches_pattern(text, DECIMAL_PATTERN + EXPONENT_PATTERN), bounded_text
    )
    return valid_text.try_cast(decimal_type)


def parse_or_fail(text: Column, parser: Parser, label: str) -> Column:
    """Apply ``parser``, raising an error that names ``label`` on invalid non-null input."""
    message = concat(lit(f"Cannot cast {label}: '"), text, lit("'"))
    return coalesce(parser(text), when(text.isNotNull(), raise_error(message)))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
