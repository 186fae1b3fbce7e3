"""Store conversion rates, computed from footfall sensor readings and POS sales."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import null_to_zero, safe_divide
from tillhouse.functions.periods import day_of
from tillhouse.marts.mart import Mart
from tillhouse.schemas import IOT, POS


def footfall_conversion(readings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute transactions and revenue per visitor for each store and day with footfall data."""
    footfall_readings = readings.filter(
        (F.col("sensor") == "footfall") & all_not_null("sensor_value")
    )
    daily_footfall = _group_by_store_day(footfall_readings, "events_ts").agg(
        F.sum("sensor_value").alias("footfall")
    )
    daily_sales = _group_by_store_day(sales, "transaction_date").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("total_amount").alias("revenue"),
    )
    visitors = F.when(F.col("footfall") > 0, F.col("footfall"))
    return (
        daily_footfall.join(daily_sales, ["store_id", "report_date"], "left")
        .withColumns({name: null_to_zero(name) for name in ("transactions", "revenue")})
        .withColumn("conversion", safe_divide("transactions", visitors))
        .withColumn("revenue_per_visitor", safe_divide("revenue", visitors))
    )


def _group_by_store_day(df: DataFrame, date_column: str) -> GroupedData:
    return df.filter(all_not_null("store_id", date_column)).groupBy(
        F.upper("store_id").alias("store_id"), day_of(date_column).alias("report_date")
    )


FOOTFALL_CONVERSION = Mart(
    "footfall_conversion",
    (IOT, POS),
    footfall_conversion,
    dated_by="report_date",
    grouped_by=("upper(store_id)",),
)
