"""Strict conversions from strings.

Spark's casts are lenient: they accept `2025-1` as a date and `1.5f` as a number. These functions
validate the format first and return null for unparseable input instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import is_finite

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE_NAME = r"Z|[A-Z]{3,5}|[A-Za-z]+/[A-Za-z_/-]+"
_ZONE_OFFSET = r"[+-]\d\d?(?::?\d\d){0,2}"
_ZONE = rf" ?(?=\S)(?:{_ZONE_NAME})?(?:{_ZONE_OFFSET})?(?:\[[^\]]+\])?"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(_matches(text, pattern), text)


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return _null_unless_matches(text, _INTEGER).try_cast("int")


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = text.try_cast("double")
    return F.when(_matches(text, _DECIMAL) & is_finite(number), number)


def to_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return _null_unless_matches(text, _DATE).try_cast("date")


def to_time_of_day(text: Column) -> Column:
    """Validate an HH:mm:ss time. It stays a string, as Spark's file formats have no time type."""
    return _null_unless_matches(text, _TIME)


def to_timestamp(text: Column) -> Column:
    """Parse a timestamp in yyyy-MM-dd HH:mm:ss format."""
    return _null_unless_matches(text, f"{_DATE} {_TIME}").try_cast("timestamp_ntz")


def to_wall_clock(text: Column) -> Column:
    """Parse an ISO timestamp as the source's local time, ignoring any time zone suffix."""
    pattern = rf"\A({_DATE}[T ]{_TIME}(?:\.\d+)?)(?:{_ZONE})?\z"
    return F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def combine_date_and_time(date: Column, time: Column) -> Column:
    """Build a timestamp from a date and an HH:mm:ss string; null if either is null or invalid."""
    hours, minutes, seconds = (
        F.substring(time, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    since_midnight = F.make_dt_interval(hours=hours, mins=minutes, secs=seconds)
    return F.when(_matches(time, _TIME), date.cast("timestamp_ntz") + since_midnight)
