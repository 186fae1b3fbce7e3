"""Inspect the Bronze rows that a Silver merge has not consumed yet.

A merge's offset is committed with its Silver rows. An extract from another system has no offset,
so it can be given a load-time cutoff, which applies until the first merge runs in this warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import day_of, timestamp_ntz_lit
from tillhouse.schemas import Feed
from tillhouse.silver.changes import as_inserts
from tillhouse.streaming.following import get_unconsumed_rows
from tillhouse.streaming.runner import has_streamed
from tillhouse.warehouse import Warehouse

_CUTOFF_KEY = "consumed_before"


def get_lookback_cutoff(
    feed: Feed, bronze: DataFrame, lookback_days: int
) -> datetime | None:
    """Return the start of the day `lookback_days` before the latest load date."""
    cutoff_date = F.date_sub(F.max(day_of(feed.load_time)), lookback_days)
    return bronze.agg(cutoff_date.cast("timestamp_ntz")).first()[0]


def initialize_backlog_cutoff(
    warehouse: Warehouse, feed: Feed, lookback_days: int
) -> None:
    """Mark all but the last `lookback_days` as consumed, unless an offset or cutoff exists."""
    silver = warehouse.silver(feed).snapshot()
    if not has_streamed(silver) and _CUTOFF_KEY not in silver.marks:
        if cutoff := get_lookback_cutoff(
            feed, warehouse.bronze(feed.name).read(), lookback_days
        ):
            silver.commit(marks={_CUTOFF_KEY: cutoff.isoformat()})


def get_pending_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the unconsumed Bronze rows with change columns, without advancing the offset."""
    silver = warehouse.silver(feed).snapshot()
    pending_rows = get_unconsumed_rows(warehouse.bronze(feed.name), silver.table)
    if not has_streamed(silver) and _CUTOFF_KEY in silver.marks:
        cutoff = timestamp_ntz_lit(datetime.fromisoformat(silver.marks[_CUTOFF_KEY]))
        pending_rows = pending_rows.filter(F.col(feed.load_time) >= cutoff)
    return as_inserts(pending_rows)
