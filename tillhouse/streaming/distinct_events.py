"""Streaming deduplication of sensor events, regardless of how late a duplicate arrives.

`dropDuplicates` would either need a watermark, and so miss late duplicates, or keep every ID in the
state store indefinitely. The target table serves as the state instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.keyed_writes import Upsert
from tillhouse.runtime import cached
from tillhouse.schemas import IOT
from tillhouse.silver.events import combine_deliveries, deduplicate_events
from tillhouse.sources.table import Snapshot
from tillhouse.sources.versions import CommitProperties
from tillhouse.streaming.following import start_bronze_consumer
from tillhouse.streaming.runner import ONCE, Schedule
from tillhouse.warehouse import Warehouse

_UPSERT = Upsert(
    IOT.key, IOT.load_time, settle=combine_deliveries, condense=combine_deliveries
)


def start_distinct_events(
    warehouse: Warehouse, schedule: Schedule = ONCE
) -> StreamingQuery:
    """Keep each event's first delivery, its number of `copies`, and whether they differ."""

    def upsert_batch(
        snapshot: Snapshot, events: DataFrame, properties: CommitProperties
    ) -> None:
        with cached(deduplicate_events(events)) as deduplicated:
            _UPSERT.apply(snapshot, deduplicated, properties)

    return start_bronze_consumer(
        warehouse.bronze(IOT.name), warehouse.distinct_events(), upsert_batch, schedule
    )
