"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bronze rows loaded in the same tumbling window, aligned to even minutes, are merged as one batch.
BATCH_SECONDS = 120

# Manually merged rows are treated as older than every scheduled batch.
MANUAL_BATCH = 0

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_ntz_lit(timestamp: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal; `lit` would interpret a datetime in the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def period_number(timestamp: Column, seconds: int) -> Column:
    """Return the midnight-aligned tumbling window index. `seconds` must evenly divide a day."""
    elapsed = (timestamp - F.expr(_ORIGIN)).cast("bigint")
    return F.floor(elapsed / seconds)


def period_start(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp of a window indexed by `period_number`."""
    return F.expr(_ORIGIN) + F.expr(f"INTERVAL '{seconds}' SECOND") * period_index


def batch_number(load_time_col: str) -> Column:
    """Return the scheduled merge batch number for a load time."""
    return period_number(F.col(load_time_col), BATCH_SECONDS)


def batch_start(batch_col: str) -> Column:
    return period_start(F.col(batch_col), BATCH_SECONDS)


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def month_of(date_col: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two timestamps as a decimal."""
    return (end - start).cast("decimal(18,6)")
