"""The backlog of undelivered purchase orders per warehouse and supplier.

Orders are pre-aggregated by order date, so closing an order only requires recomputing that date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.functions.periods import day_of
from tillhouse.marts.mart import Mart
from tillhouse.schemas import ERP
from tillhouse.silver.orders import is_open, normalised_status

_GROUP_KEYS = ("warehouse_id", "supplier_id")
_SUM_COLUMNS = ("open_orders", "delayed_orders", "open_units", "open_cost")


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(is_open())
        .groupBy(day_of("order_date").alias("day"), *_GROUP_KEYS)
        .agg(
            F.count("*").alias("open_orders"),
            F.count_if(normalised_status() == "delayed").alias("delayed_orders"),
            total("quantity_ordered").alias("open_units"),
            total("total_cost").alias("open_cost"),
            F.min("order_date").alias("oldest_order"),
        )
    )


def open_orders(by_day: DataFrame) -> DataFrame:
    return by_day.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.min("oldest_order").alias("oldest_order")
    )


OPEN_ORDERS_BY_DAY = Mart(
    "open_orders_by_day", (ERP,), open_orders_by_day, dated_by="day"
)
OPEN_ORDERS = Mart("open_orders", (OPEN_ORDERS_BY_DAY,), open_orders)
