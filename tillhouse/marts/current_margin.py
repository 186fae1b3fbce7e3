"""Margin per store and category, cheap enough to refresh after every feed load.

Sales and costs are pre-aggregated by day, so new rows and updated orders only recompute the affected
days. The margin is rolled up from the daily aggregates without rescanning Silver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.periods import day_of
from tillhouse.marts.gross_margin import (
    COST_JOIN_KEYS,
    paid_unit_cost,
    with_cost_join_keys,
)
from tillhouse.marts.mart import Mart
from tillhouse.schemas import ERP, POS


def sales_by_day(sales: DataFrame) -> DataFrame:
    column_mapping = {
        "transaction_date": "day",
        "line_total": "revenue",
        "quantity": "units",
    }
    keyed_sales = with_cost_join_keys(
        sales.filter(all_not_null("store_id", "category"))
    )
    return _sum_by_day(keyed_sales.withColumnsRenamed(column_mapping))


def _sum_by_day(sales: DataFrame) -> DataFrame:
    return sales.groupBy("day", *COST_JOIN_KEYS).agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units")
    )


def costs_by_day(orders: DataFrame) -> DataFrame:
    unit_cost = paid_unit_cost()
    return (
        with_cost_join_keys(orders.filter(all_not_null("store_id", "category")))
        .groupBy(day_of("order_date").alias("day"), *COST_JOIN_KEYS)
        .agg(
            F.sum(unit_cost).alias("summed_costs"),
            F.count(unit_cost).alias("costed_orders"),
        )
    )


def current_margin(daily_sales: DataFrame, daily_costs: DataFrame) -> DataFrame:
    """Compute the margin for each lowercased store and category that has both sales and orders."""
    sales_totals = daily_sales.groupBy(*COST_JOIN_KEYS).agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units")
    )
    avg_costs = daily_costs.groupBy(*COST_JOIN_KEYS).agg(
        safe_divide(F.sum("summed_costs"), F.sum("costed_orders")).alias(
            "per_item_cost"
        )
    )
    return (
        sales_totals.join(avg_costs, COST_JOIN_KEYS)
        .withColumn(
            "margin", F.col("revenue") - F.col("units") * F.col("per_item_cost")
        )
        .withColumn("margin_pct", safe_divide("margin", "revenue") * 100)
    )


SALES_BY_DAY = Mart(
    "margin_sales_by_day", (POS,), sales_by_day, dated_by="day", combine=_sum_by_day
)
COSTS_BY_DAY = Mart("margin_costs_by_day", (ERP,), costs_by_day, dated_by="day")
CURRENT_MARGIN = Mart("current_margin", (SALES_BY_DAY, COSTS_BY_DAY), current_margin)
