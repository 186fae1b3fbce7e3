"""Silver readings: one row per reading, taken from the first delivery of each sensor event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.documents import parse_document
from tillhouse.functions.numbers import round_to_integer
from tillhouse.functions.parsing import to_number
from tillhouse.operators.batches import (
    get_batch_ranges,
    filter_redelivered_keys,
    drop_later_batches,
)
from tillhouse.operators.joins import join_per_key
from tillhouse.operators.merge import Delete, Update, apply_matched, find_unmatched
from tillhouse.runtime import repartition_to_cores
from tillhouse.silver.changes import is_new_image, is_plain_delete, is_plain_insert

# The payload fields that Silver uses. Numbers may arrive as strings, so all are read as strings.
_PAYLOAD_DDL = """
    metadata: struct<firmware: string, battery_pct: string, store_floor: string>,
    readings: array<struct<sensor: string, value: string, unit: string>>
"""


def with_parsed_payload(events: DataFrame) -> DataFrame:
    """Add the parsed payload as `document`, or null if it is not a valid JSON object."""
    document = parse_document(F.col("raw_payload"), _PAYLOAD_DDL)
    # The explode stops Spark from inlining the expression and re-parsing in each downstream filter.
    return events.withColumn("document", F.explode_outer(F.array(document)))


def device_metadata() -> dict[str, Column]:
    """Return column expressions that extract the device metadata from `document`."""
    metadata = F.col("document.metadata")
    return {
        "firmware": metadata["firmware"],
        "battery_pct": round_to_integer(to_number(metadata["battery_pct"])),
        "store_floor_sensor": round_to_integer(to_number(metadata["store_floor"])),
    }


def flatten_events(events: DataFrame) -> DataFrame:
    """Explode each event into one row per reading, indexed by `reading_no`.

    Events without readings produce no rows, so they do not block a later delivery with readings.
    """
    return (
        with_parsed_payload(events)
        .withColumns(device_metadata())
        .select("*", F.posexplode("document.readings").alias("reading_no", "reading"))
        .withColumns(
            {
                "sensor": F.col("reading.sensor"),
                "sensor_value": to_number(F.col("reading.value")),
                "sensor_unit": F.col("reading.unit"),
            }
        )
        .drop("raw_payload", "document", "reading")
    )


def first_readings(events: DataFrame) -> DataFrame:
    """Return each event's readings from the lowest `batch_no` that has any.

    Readings of events with a null id are all kept. Redelivered ids are detected without reading
    payloads, and only their payloads are parsed a second time.
    """
    key = "event_id"
    redelivered = join_per_key(
        events,
        filter_redelivered_keys(get_batch_ranges(events, key)),
        [key],
        "left_semi",
    )
    batch_ranges = get_batch_ranges(flatten_events(redelivered), key)
    return drop_later_batches(
        flatten_events(repartition_to_cores(events)), batch_ranges, key
    )


def apply_reading_changes(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply flattened CDC rows: delete or insert whole events, and update by event and sensor."""
    latest_by = ["change_id", "reading_no"]
    delete_clauses = [Delete(when=is_plain_delete())]
    update_clauses = [Update(readings.columns, when=is_new_image())]
    remaining = apply_matched(
        readings, changes, ["event_id"], delete_clauses, latest_by
    )
    updated = apply_matched(
        remaining, changes, ["event_id", "sensor"], update_clauses, latest_by
    )
    inserts = find_unmatched(changes.filter(is_plain_insert()), readings, ["event_id"])
    return updated.unionByName(inserts.select(readings.columns))
