"""Reconciliation and coverage checks for the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import total
from tillhouse.marts.gross_margin import COST_JOIN_KEYS, with_cost_join_keys

# POS terminals round to cents, so differences up to this value are not mismatches.
TOLERANCE = 0.01


def reconcile_revenue(sales: DataFrame) -> DataFrame:
    """Reconcile charged revenue (daily sales mart) with computed revenue (margin mart) per store
    and day, counting the incomplete and mismatched rows that explain the difference."""
    difference = F.abs(F.col("total_amount") - F.col("line_total"))
    # The second condition implies the first, which short-circuits costly rounding for most rows.
    mismatch = F.when(
        (difference > TOLERANCE) & (F.round(difference, 4) > TOLERANCE), difference
    )
    return sales.groupBy("store_id", "transaction_date").agg(
        F.count("*").alias("sale_rows"),
        total("total_amount").alias("charged_revenue"),
        total("line_total").alias("computed_revenue"),
        F.count_if(difference.isNull()).alias("incomplete_rows"),
        F.count(mismatch).alias("mismatched_rows"),
        total(mismatch).alias("mismatched_amount"),
    )


def check_margin_coverage(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Report the margin mart join status of each store and category found in sales or orders."""
    sale_rows = sales.select(
        "store_id", "category", "line_total", F.lit(True).alias("is_sale")
    )
    order_rows = orders.select("store_id", "category", F.lit(False).alias("is_sale"))
    raw_key_totals = (
        sale_rows.unionByName(order_rows, allowMissingColumns=True)
        .groupBy("store_id", "category")
        .agg(
            F.count_if("is_sale").alias("sale_rows"),
            F.count_if(~F.col("is_sale")).alias("order_rows"),
            F.sum("line_total").alias("revenue"),
        )
    )
    status = (
        F.when(~all_not_null(*COST_JOIN_KEYS), "null_key")
        .when(F.col("order_rows") == 0, "no_cost")
        .when(F.col("sale_rows") == 0, "no_sales")
        .when(F.col("cost_spellings") > 1, "repeated")
        .otherwise("matched")
    )
    return (
        with_cost_join_keys(raw_key_totals)
        .groupBy(*COST_JOIN_KEYS)
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("order_rows").alias("order_rows"),
            total("revenue").alias("revenue"),
            F.count_if(F.col("order_rows") > 0).alias("cost_spellings"),
        )
        .withColumn("status", status)
    )
