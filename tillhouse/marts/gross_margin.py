"""The gross margin mart: sales revenue less purchase costs, per store and category."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import safe_divide
from tillhouse.marts.mart import Mart

COST_JOIN_KEYS = ["store_key", "category_key"]


def with_cost_join_keys(
    df: DataFrame, normalise: Callable[[Column], Column] = F.lower
) -> DataFrame:
    """Add normalised keys for joining sales to orders, as the source systems use different casing."""
    return df.withColumns(
        {
            "store_key": normalise(F.col("store_id")),
            "category_key": normalise(F.col("category")),
        }
    )


def paid_unit_cost(strict: bool = False) -> Column:
    """Return an order's cost per unit received.

    The result is null if no units have been received. With `strict`, an order that has a cost but
    no received units raises an error instead.
    """
    unit_cost = safe_divide("total_cost", "quantity_received")
    if not strict:
        return unit_cost
    is_undefined = F.isnotnull("total_cost") & unit_cost.isNull()
    return F.when(
        is_undefined, F.raise_error("an order has a cost but no units")
    ).otherwise(unit_cost)


def gross_margin(
    sales: DataFrame, orders: DataFrame, strict: bool = False
) -> DataFrame:
    """Compute margin from the orders' average paid unit cost, joining on lowercased keys."""
    return _compute_margin(sales, orders, paid_unit_cost(strict), F.lower)


def gross_margin_at_listed_cost(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute margin from the average listed unit cost, joining on trimmed, lowercased keys."""
    return _compute_margin(
        sales, orders, F.col("unit_cost"), lambda key: F.lower(F.trim(key))
    )


GROSS_MARGIN = Mart(
    "gross_margin",
    (schemas.POS, schemas.ERP),
    gross_margin,
    schemas.GOLD_GROSS_MARGIN,
    report_order=("store_id", "category", "store_name"),
)


def _compute_margin(
    sales: DataFrame,
    orders: DataFrame,
    unit_cost: Column,
    normalise: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate both sides on raw keys and join on normalised keys, so each variant has its own row."""
    has_join_keys = all_not_null("store_id", "category")
    sales_totals = (
        sales.filter(has_join_keys)
        .groupBy("store_id", "store_name", "category")
        .agg(
            F.sum("line_total").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    avg_costs = (
        orders.filter(has_join_keys)
        .groupBy("store_id", "category")
        .agg(F.avg(unit_cost).alias("cost"))
    )
    joined_df = (
        with_cost_join_keys(sales_totals, normalise)
        .drop("store_id", "category")
        .join(with_cost_join_keys(avg_costs, normalise), COST_JOIN_KEYS)
    )
    cost_of_sales = F.col("units") * F.col("cost")
    margin = F.col("revenue") - cost_of_sales
    return joined_df.select(
        "store_id",
        "store_name",
        "category",
        F.col("revenue").alias("total_revenue_generated"),
        cost_of_sales.alias("total_cost_generated"),
        margin.alias("gross_profit_margin"),
        (safe_divide(margin, "revenue") * 100).alias("gross_margin_percentage"),
        F.col("units").alias("number_of_units_sold"),
        F.col("customers").alias("unique_customer_id"),
    )
