"""Forecast each sensor device's remaining battery life so batteries can be replaced in time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.periods import day_of

# A rise above this many percentage points between reporting days indicates a battery replacement.
REPLACEMENT_RISE_THRESHOLD = 10

# Fitted drain rates below this, in percentage points per day, are treated as no drain.
_MIN_DRAIN_RATE = 1e-6


def forecast_battery_life(readings: DataFrame) -> DataFrame:
    """Return the start date, latest level and remaining days of each device's current battery.

    The drain rate comes from a linear regression on the daily minimum levels. `days_left` is
    measured from `last_report` and is null if the level is not decreasing.
    """
    level, day = F.col("level"), F.col("day")
    device_window = Window.partitionBy("device_id")
    is_replacement = (
        level
        > F.lag(level).over(device_window.orderBy(day)) + REPLACEMENT_RISE_THRESHOLD
    )
    drain_rate = F.col("drain_per_day")
    return (
        readings.filter(
            all_not_null("device_id", "events_ts")
            & F.col("battery_pct").between(0, 100)
        )
        .groupBy("device_id", day_of("events_ts").alias("day"))
        .agg(F.min("battery_pct").alias("level"))
        .withColumn("replaced_on", F.when(is_replacement, day))
        .withColumn("replaced_on", F.max("replaced_on").over(device_window))
        .filter(F.isnull("replaced_on") | (day >= F.col("replaced_on")))
        .groupBy("device_id")
        .agg(
            F.min(day).alias("in_use_since"),
            F.max(day).alias("last_report"),
            F.max_by(level, day).alias("battery_pct"),
            F.regr_slope(-level, F.unix_date(day)).alias("drain_per_day"),
        )
        .withColumn(
            "days_left",
            F.when(drain_rate > _MIN_DRAIN_RATE, F.col("battery_pct") / drain_rate),
        )
    )
