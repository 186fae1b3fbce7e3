"""24-hour sliding window statistics per store and sensor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.periods import period_number, period_start
from tillhouse.marts.mart import Mart
from tillhouse.schemas import IOT

SLIDE_SECONDS = 6 * 3600
SLIDES_PER_WINDOW = 4


def sensor_windows(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, min and max over 24-hour windows that slide every six hours.

    Readings are pre-aggregated into six-hour buckets, so only the partial aggregates are exploded
    into their four overlapping windows.
    """
    slide = period_number(F.col("events_ts"), SLIDE_SECONDS).alias("slide")
    window_start_slides = F.sequence(
        F.col("slide") - (SLIDES_PER_WINDOW - 1), F.col("slide")
    )
    return _combine_partial_aggregates(
        readings.filter(all_not_null("events_ts", "sensor", "sensor_value"))
        .groupBy(slide, "store_id", "sensor")
        .agg(
            F.count("*").alias("readings"),
            F.avg("sensor_value").alias("avg_value"),
            F.min("sensor_value").alias("min_value"),
            F.max("sensor_value").alias("max_value"),
        )
        .withColumn("first_slide", F.explode(window_start_slides))
        .withColumn("window_start", period_start(F.col("first_slide"), SLIDE_SECONDS))
    )


def _combine_partial_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "store_id", "sensor").agg(
        F.sum("readings").alias("readings"),
        (F.sum(F.col("avg_value") * F.col("readings")) / F.sum("readings")).alias(
            "avg_value"
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


SENSOR_WINDOWS = Mart(
    "sensor_windows",
    (IOT,),
    sensor_windows,
    dated_by="window_start",
    reach_days=1,
    combine=_combine_partial_aggregates,
)
