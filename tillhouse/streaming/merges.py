"""Streams that merge new Bronze rows into Silver and refresh the downstream marts.

They use no watermark and keep no state outside their tables, so late rows are never dropped.
"""

import threading
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.marts.mart import Mart
from tillhouse.schemas import Feed
from tillhouse.silver.merges import merge_backlog, merge_scheduled, refill
from tillhouse.sources.table import Snapshot
from tillhouse.sources.versions import CommitProperties
from tillhouse.streaming.following import start_bronze_consumer
from tillhouse.streaming.runner import (
    EVERY_TWO_MINUTES,
    IN_ONE_BATCH,
    ONCE,
    Schedule,
    await_all,
    start_all,
)
from tillhouse.warehouse import Warehouse


def start_merges(
    warehouse: Warehouse,
    feeds: Iterable[Feed],
    schedule: Schedule = EVERY_TWO_MINUTES,
    marts: Sequence[Mart] = (),
) -> list[StreamingQuery]:
    """Start one merge stream per feed. Each refreshes `marts` after every micro-batch."""
    refresh_lock = threading.Lock()

    def refresh_marts() -> None:
        with refresh_lock:
            for mart in marts:
                mart.refresh(warehouse)

    return start_all(
        _start_merge(warehouse, feed, merge_scheduled, schedule, refresh_marts)
        for feed in feeds
    )


def run_merges(
    warehouse: Warehouse, feeds: Iterable[Feed], marts: Sequence[Mart] = ()
) -> None:
    """Merge all unconsumed Bronze rows as the scheduled merge would have, then return."""
    await_all(start_merges(warehouse, feeds, ONCE, marts))
    # A mart can be stale even if no feed had new rows.
    for mart in marts:
        mart.refresh(warehouse)


def catch_up(warehouse: Warehouse, feed: Feed) -> None:
    """Merge the entire backlog of a suspended merge in a single batch.

    This shares the scheduled merge's checkpoint, so the backlog is not reprocessed when it resumes.
    """
    await_all([_start_merge(warehouse, feed, merge_backlog, IN_ONE_BATCH)])


def rebuild_silver(warehouse: Warehouse, feed: Feed) -> None:
    """Truncate a suspended feed's Silver table and reload it from all of Bronze in a single batch.

    No key matches an empty table, so redeliveries are inserted too. Readers see the old rows until
    the new ones are committed. The feed's load must not run concurrently.
    """
    bronze = warehouse.bronze(feed.name)
    silver = warehouse.silver(feed)

    def rebuild(
        snapshot: Snapshot,
        _feed: Feed,
        _backlog: DataFrame,
        properties: CommitProperties,
    ) -> None:
        refill(snapshot, feed, bronze.read(), properties)
        rebuilt.set()

    # Any backlog must be marked as consumed, or the scheduled merge would process it again.
    rebuilt = threading.Event()
    await_all([_start_merge(warehouse, feed, rebuild, IN_ONE_BATCH)])
    if not rebuilt.is_set():
        refill(silver.snapshot(), feed, bronze.read())


def _start_merge(
    warehouse: Warehouse,
    feed: Feed,
    merge: Callable[[Snapshot, Feed, DataFrame, CommitProperties], None],
    schedule: Schedule,
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    def merge_batch(
        snapshot: Snapshot, batch_df: DataFrame, properties: CommitProperties
    ) -> None:
        merge(snapshot, feed, batch_df, properties)

    bronze = warehouse.bronze(feed.name)
    silver = warehouse.silver(feed)
    return start_bronze_consumer(bronze, silver, merge_batch, schedule, after_batch)
