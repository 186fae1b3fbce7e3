"""Slowly changing (Type 2) dimensions. No feed provides master data for stores, products or devices,
so their attributes are derived from the sales and readings that reference them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.mart import Mart
from tillhouse.operators.history import build_attribute_history
from tillhouse.schemas import IOT, POS


def conformed_store_id() -> Column:
    """Trim and uppercase `store_id` so that it is consistent across all three feeds."""
    return F.upper(F.trim("store_id")).alias("store_id")


def store_dimension(sales: DataFrame) -> DataFrame:
    """Build the validity periods of each store's name, city and region."""
    conformed = sales.withColumn("store_id", conformed_store_id())
    attributes = ["store_name", "store_city", "store_region"]
    return build_attribute_history(
        conformed, "store_id", "transaction_date", attributes
    )


def product_dimension(sales: DataFrame) -> DataFrame:
    """Build the validity periods of each product's name, category, subcategory and unit price."""
    # Treat 0 as null because upstream cleaning replaces missing and negative prices with 0.
    cleaned_sales = sales.withColumn("unit_price", F.nullif("unit_price", F.lit(0)))
    attributes = ["product_name", "category", "subcategory", "unit_price"]
    return build_attribute_history(
        cleaned_sales, "product_sku", "transaction_date", attributes
    )


def device_dimension(readings: DataFrame) -> DataFrame:
    """Build the validity periods of each device's event type, location and firmware."""
    conformed = readings.withColumn("store_id", conformed_store_id())
    attributes = ["event_type", "store_id", "store_floor_sensor", "firmware"]
    return build_attribute_history(conformed, "device_id", "events_ts", attributes)


STORE_DIMENSION = Mart("store_dimension", (POS,), store_dimension)
PRODUCT_DIMENSION = Mart("product_dimension", (POS,), product_dimension)
DEVICE_DIMENSION = Mart("device_dimension", (IOT,), device_dimension)
