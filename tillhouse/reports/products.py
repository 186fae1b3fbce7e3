"""Product-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import sum_money, safe_divide, total
from tillhouse.functions.periods import day_of
from tillhouse.operators.joins import join_per_key
from tillhouse.operators.sequences import compute_rank_counts
from tillhouse.runtime import materialize


def product_performance(sales: DataFrame) -> DataFrame:
    """Rank all products by revenue and compute their cumulative revenue share."""
    products = materialize(
        sales.filter(all_not_null("product_sku"))
        .groupBy("product_sku")
        .agg(
            F.min("product_name").alias("product_name"),
            sum_money("total_amount").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    total_revenue = products.agg(F.sum("revenue")).scalar()
    return join_per_key(
        products, compute_rank_counts(products, "revenue"), ["revenue"]
    ).select(
        "product_sku",
        "product_name",
        F.col("revenue").cast("double"),
        "units",
        "customers",
        (F.col("above") + 1).alias("revenue_rank"),
        safe_divide("cumulative", total_revenue).alias("cumulative_share"),
    )


def product_margin_as_of(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute daily margin per product, using the mean unit cost of its latest order day to date.

    Daily sales and costs are unioned and the cost is forward-filled per product. This avoids a
    range join, and aggregating by day first keeps best sellers from skewing the window.
    """
    daily_sales = (
        sales.filter(all_not_null("product_sku", "transaction_date"))
        .groupBy("product_sku", F.col("transaction_date").alias("day"))
        .agg(F.sum("quantity").alias("units"), total("line_total").alias("revenue"))
    )
    daily_costs = (
        orders.filter(
            all_not_null("product_sku", "order_date") & (F.col("unit_cost") > 0)
        )
        .groupBy("product_sku", day_of("order_date").alias("day"))
        .agg(F.avg("unit_cost").alias("unit_cost"))
        .withColumn("cost_date", F.col("day"))
    )
    as_of_window = Window.partitionBy("product_sku").orderBy("day")
    filled = {
        name: F.last(name, True).over(as_of_window)
        for name in ("cost_date", "unit_cost")
    }
    return (
        daily_sales.unionByName(daily_costs, allowMissingColumns=True)
        .withColumns(filled)
        .filter(all_not_null("units"))
        .select(
            "product_sku",
            F.col("day").alias("transaction_date"),
            "units",
            "revenue",
            "cost_date",
            "unit_cost",
            (F.col("revenue") - F.col("units") * F.col("unit_cost")).alias("margin"),
        )
    )
