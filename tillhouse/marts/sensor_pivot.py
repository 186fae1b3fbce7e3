"""The sensor mart: daily averages per store, with the main sensors pivoted into columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.periods import day_of
from tillhouse.marts.mart import Mart


def value_for_sensor(sensor: str) -> Column:
    """Return `sensor_value` where the sensor name matches exactly, otherwise null."""
    return F.when(F.col("sensor") == sensor, F.col("sensor_value"))


def sensor_pivot(readings: DataFrame) -> DataFrame:
    """Return sensor averages for each day and store with readings; sensors without values are null.

    Conditional averages need only one aggregation, whereas `pivot` would need two.
    """
    means = (
        F.avg(value_for_sensor(sensor)).alias(name)
        for sensor, name in schemas.SENSOR_COLUMNS.items()
    )
    event_date = day_of("events_ts").alias("event_date")
    return readings.groupBy(event_date, "store_id", "store_name").agg(*means)


SENSOR_PIVOT = Mart(
    "sensor_pivot",
    (schemas.IOT,),
    sensor_pivot,
    schemas.GOLD_SENSOR_PIVOT,
    dated_by="event_date",
    grouped_by=("store_id",),
    report_order=("event_date", "store_id", "store_name"),
)
