"""Sensor device health reports. None requires a device's full history in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.periods import seconds_between
from tillhouse.operators.clipping import sigma_clip
from tillhouse.operators.joins import join_per_key
from tillhouse.operators.sequences import Sequences

_DEVICE_TIMELINES = Sequences(["device_id"], ["events_ts"])


def device_outages(events: DataFrame, gap_multiplier: int = 3) -> DataFrame:
    """Find gaps in a device's Bronze events that exceed `gap_multiplier` times its median gap."""
    event_times = events.select("device_id", "events_ts").filter(
        all_not_null("device_id", "events_ts")
    )
    gap_end = F.col("events_ts")
    gaps = (
        _DEVICE_TIMELINES.with_previous(
            _DEVICE_TIMELINES.slice(event_times.distinct()), "silent_from", gap_end
        )
        .filter(all_not_null("silent_from"))
        .withColumn(
            "micros",
            (seconds_between(F.col("silent_from"), gap_end) * 10**6).cast("bigint"),
        )
    )
    # The exact median stores a count per distinct gap length. A device's gaps sum to its time span,
    # so the aggregation state is bounded by that span rather than by the number of events.
    median_gaps = gaps.groupBy("device_id").agg(
        F.median("micros").alias("usual_micros")
    )
    is_outage = F.col("micros") > gap_multiplier * F.col("usual_micros")
    return join_per_key(gaps, median_gaps, ["device_id"], "inner", is_outage).select(
        "device_id",
        "silent_from",
        gap_end.alias("silent_until"),
        (F.col("micros") / 10**6).alias("gap_seconds"),
        (F.col("usual_micros") / 10**6).alias("usual_seconds"),
    )


def temperature_excursions(
    readings: DataFrame, limit_celsius: float = 8.0
) -> DataFrame:
    """Find runs of consecutive temperature observations above `limit_celsius` per device."""
    is_valid = (F.col("sensor") == "temp_c") & all_not_null(
        "device_id", "events_ts", "sensor_value"
    )
    observations = (
        readings.filter(is_valid)
        .groupBy("device_id", "events_ts")
        .agg(F.max("sensor_value").alias("celsius"))
    )
    # Gaps and islands: an excursion and its recovery share the same count of prior in-range rows.
    is_above_limit = F.col("celsius") > limit_celsius
    in_range_flag = (~is_above_limit).cast("int")
    running_counts = _DEVICE_TIMELINES.with_running_totals(
        _DEVICE_TIMELINES.slice(observations), cold_so_far=in_range_flag
    )
    return (
        running_counts.groupBy(
            "device_id", (F.col("cold_so_far") - in_range_flag).alias("cold_before")
        )
        .agg(
            F.min("events_ts").alias("started_at"),
            F.max(F.when(is_above_limit, F.col("events_ts"))).alias("last_warm_at"),
            F.max(F.when(~is_above_limit, F.col("events_ts"))).alias("recovered_at"),
            F.count_if(is_above_limit).alias("observations"),
            F.max("celsius").alias("peak_temp"),
        )
        .filter(F.col("observations") > 0)
        .drop("cold_before")
    )


def clipped_baselines(readings: DataFrame) -> DataFrame:
    """Compute the baseline mean and range per device and sensor after sigma-clipping outliers."""
    valid_readings = readings.filter(
        all_not_null("device_id", "sensor", "sensor_value")
    )
    clipped = sigma_clip(valid_readings, ["device_id", "sensor"], "sensor_value")
    return clipped.withColumnRenamed("mean", "baseline_mean")
