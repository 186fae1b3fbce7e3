"""Sensor event deduplication: keep the first delivery, count copies and flag payload conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sort key for choosing the first delivery. Columns after `loaded_at` are only tie-breakers.
_DELIVERY_ORDER = (
    "loaded_at",
    "source_file",
    "raw_payload",
    "event_type",
    "store_id",
    "store_name",
    "events_ts",
    "device_id",
)


def deduplicate_events(bronze: DataFrame) -> DataFrame:
    """Drop events with a null id and mark each remaining row as one copy, ready to be combined."""
    return bronze.filter(F.isnotnull("event_id")).withColumns(
        {
            "copies": F.lit(1),
            "conflicting": F.lit(False),
            "first_loaded": F.col("loaded_at"),
        }
    )


def combine_deliveries(events: DataFrame) -> DataFrame:
    """Aggregate to one row per event. Each input row may already represent several copies."""
    digest = F.unhex(F.sha2("raw_payload", 256))
    return (
        events.withColumn("digest", digest)
        .groupBy("event_id")
        .agg(
            F.min(F.struct(*_DELIVERY_ORDER)).alias("first"),
            F.sum("copies").alias("copies"),
            (F.bool_or("conflicting") | (F.min("digest") != F.max("digest"))).alias(
                "conflicting"
            ),
            F.min("first_loaded").alias("first_loaded"),
        )
        .select("event_id", "first.*", "copies", "conflicting", "first_loaded")
        .select(events.columns)
    )
