"""Streaming jobs that incrementally update a stored table as Bronze rows arrive.

Each processes all available data and returns the table. To run continuously, start the same streams
from `tillhouse.streaming` on a schedule.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.current_margin import CURRENT_MARGIN
from tillhouse.marts.daily_sales import DAILY_SALES
from tillhouse.marts.footfall_conversion import FOOTFALL_CONVERSION
from tillhouse.marts.mart import Mart
from tillhouse.marts.open_orders import OPEN_ORDERS
from tillhouse.marts.sensor_windows import SENSOR_WINDOWS
from tillhouse.plans.inputs import resolve_warehouse
from tillhouse.schemas import IOT, POS
from tillhouse.streaming.device_state import get_device_state, start_device_state
from tillhouse.streaming.frequent_products import (
    get_frequent_products,
    start_product_counters,
)
from tillhouse.streaming.merges import run_merges
from tillhouse.streaming.runner import await_all


def stream_daily_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the daily sales mart, applying late-arriving sales to their sale date with no cutoff."""
    return _refresh_live_mart(spark, data_dir, warehouse_dir, DAILY_SALES).drop(
        "date_update"
    )


def stream_gross_margin(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the margin per store and category, recomputing costs as orders change."""
    return _refresh_live_mart(spark, data_dir, warehouse_dir, CURRENT_MARGIN)


def stream_sensor_windows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the 24-hour sliding window statistics per store and sensor."""
    return _refresh_live_mart(spark, data_dir, warehouse_dir, SENSOR_WINDOWS)


def stream_footfall_conversion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update transactions and revenue per visitor, by store and day."""
    return _refresh_live_mart(spark, data_dir, warehouse_dir, FOOTFALL_CONVERSION)


def stream_open_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the backlog of undelivered orders, by warehouse and supplier."""
    return _refresh_live_mart(spark, data_dir, warehouse_dir, OPEN_ORDERS)


def stream_device_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track each device's latest store, firmware and battery level."""
    warehouse = resolve_warehouse(spark, data_dir, warehouse_dir, IOT)
    await_all([start_device_state(warehouse)])
    return get_device_state(warehouse)


def approx_frequent_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Keep a fixed number of product counters current, and return the most often sold products."""
    warehouse = resolve_warehouse(spark, data_dir, warehouse_dir, POS)
    await_all([start_product_counters(warehouse)])
    return get_frequent_products(warehouse)


def _refresh_live_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, mart: Mart
) -> DataFrame:
    warehouse = resolve_warehouse(spark, data_dir, warehouse_dir, *mart.feeds)
    run_merges(warehouse, mart.feeds, [mart])
    return mart.read(warehouse)
