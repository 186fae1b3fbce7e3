"""Jobs that build and publish the Gold tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.customer_sketches import (
    CUSTOMER_SKETCHES,
    estimate_unique_customers,
)
from tillhouse.marts.daily_sales import DAILY_SALES, daily_sales
from tillhouse.marts.dimensions import (
    DEVICE_DIMENSION,
    PRODUCT_DIMENSION,
    STORE_DIMENSION,
)
from tillhouse.marts.export import export_in_report_order
from tillhouse.marts.gross_margin import GROSS_MARGIN, gross_margin_at_listed_cost
from tillhouse.marts.mart import Mart
from tillhouse.marts.sensor_pivot import SENSOR_PIVOT
from tillhouse.plans.inputs import silver, resolve_warehouse
from tillhouse.runtime import scratch_path
from tillhouse.schemas import ERP, POS
from tillhouse.silver.merges import merge_changes
from tillhouse.sources.extracts import read_changes
from tillhouse.streaming.merges import run_merges


def daily_sales_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily sales mart, by date, store and category."""
    return _rebuild_mart(spark, data_dir, warehouse_dir, DAILY_SALES).drop(
        "date_update"
    )


def gross_margin_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the gross margin mart, by store and category."""
    return _rebuild_mart(spark, data_dir, warehouse_dir, GROSS_MARGIN)


def sensor_daily_pivot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the sensor mart of daily averages per store."""
    return _rebuild_mart(spark, data_dir, warehouse_dir, SENSOR_PIVOT)


def store_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the store dimension: names and locations, with their effective dates."""
    return _rebuild_mart(spark, data_dir, warehouse_dir, STORE_DIMENSION)


def product_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension: names, categories and prices, with their effective dates."""
    return _rebuild_mart(spark, data_dir, warehouse_dir, PRODUCT_DIMENSION)


def device_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the device dimension: locations and firmware versions, with their effective dates."""
    return _rebuild_mart(spark, data_dir, warehouse_dir, DEVICE_DIMENSION)


def gross_margin_listed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin at listed unit costs, ignoring padding in store ids and categories."""
    return gross_margin_at_listed_cost(
        silver(spark, data_dir, POS), silver(spark, data_dir, ERP)
    )


def daily_sales_ordered_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the daily sales in report order to `export_dir`, which must not exist yet."""
    mart_df = daily_sales(silver(spark, data_dir, POS)).drop("date_update")
    export_dir = export_dir or f"{scratch_path(spark)}/daily_sales"
    return export_in_report_order(mart_df, DAILY_SALES.report_order, export_dir)


def daily_sales_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Apply the sales change feed, then rewrite only the affected dates in the mart."""
    warehouse = resolve_warehouse(spark, data_dir, warehouse_dir, POS)
    run_merges(warehouse, [POS], [DAILY_SALES])
    merge_changes(
        warehouse.silver(POS), POS, read_changes(spark, changes_dir or data_dir, POS)
    )
    DAILY_SALES.refresh(warehouse)
    return DAILY_SALES.read(warehouse).drop("date_update")


def approx_unique_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Persist customer sketches per store and day, and roll them up to estimate distinct counts."""
    return estimate_unique_customers(
        _rebuild_mart(spark, data_dir, warehouse_dir, CUSTOMER_SKETCHES)
    )


def _rebuild_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, mart: Mart
) -> DataFrame:
    input_dfs = [silver(spark, data_dir, feed) for feed in mart.inputs]
    return mart.rebuild_from(
        resolve_warehouse(spark, data_dir, warehouse_dir), *input_dfs
    )
