"""The latest known store, firmware and battery level of every sensor device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.logic import all_not_null
from tillhouse.schemas import IOT
from tillhouse.silver.readings import device_metadata, with_parsed_payload
from tillhouse.sources.table import Snapshot, Table
from tillhouse.sources.versions import CommitProperties
from tillhouse.streaming.following import start_bronze_consumer
from tillhouse.streaming.runner import ONCE, Schedule
from tillhouse.warehouse import Warehouse

_STATE_SCHEMA = (
    "device_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, store_id string, "
    "firmware string, battery_pct int, loaded_at timestamp_ntz, raw_payload string"
)

# The latest event is the maximum by these columns, so a late-arriving older event never
# overwrites newer state.
_EVENT_ORDER_COLUMNS = ("last_seen", "loaded_at", "raw_payload", "store_id")


def device_state_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "device_state", StructType.fromDDL(_STATE_SCHEMA))


def get_device_state(warehouse: Warehouse) -> DataFrame:
    """Return one row per device with its first and last event times and latest reported state."""
    return device_state_table(warehouse).read().drop("loaded_at", "raw_payload")


def start_device_state(
    warehouse: Warehouse, schedule: Schedule = ONCE
) -> StreamingQuery:
    """Start the device state stream. Only the latest event per device is stored and parsed."""

    def update_state(
        snapshot: Snapshot, events: DataFrame, properties: CommitProperties
    ) -> None:
        valid_events = events.filter(
            all_not_null("device_id", "events_ts")
        ).withColumns(dict.fromkeys(["first_seen", "last_seen"], F.col("events_ts")))
        latest_event = F.max(F.struct(*_EVENT_ORDER_COLUMNS)).alias("latest")
        devices = (
            snapshot.read()
            .unionByName(valid_events, allowMissingColumns=True)
            .groupBy("device_id")
            .agg(F.min("first_seen").alias("first_seen"), latest_event)
            .select("device_id", "first_seen", "latest.*")
        )
        snapshot.replace(
            with_parsed_payload(devices).withColumns(device_metadata()), properties
        )

    return start_bronze_consumer(
        warehouse.bronze(IOT.name),
        device_state_table(warehouse),
        update_state,
        schedule,
    )
