"""Approximate distinct customer counts over any date range and set of stores.

Daily distinct counts are not additive, so the mart keeps one small, mergeable HyperLogLog sketch per
store and day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.periods import month_of
from tillhouse.marts.mart import Mart
from tillhouse.schemas import POS

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_LG_K = 14

# Indexed by the `grouping_id` of the cube over store and month.
_GRAINS = ["store_month", "store", "month", "chain"]


def customer_sketches(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(all_not_null("customer_id", "store_id", "transaction_date"))
        .groupBy("store_id", "transaction_date")
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg("customer_id", SKETCH_LG_K).alias("customers"),
        )
    )


def estimate_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, per store, per month and chain-wide."""
    return (
        sketches.withColumn("month_start", month_of("transaction_date"))
        .cube("store_id", "month_start")
        .agg(
            F.lit(_GRAINS)[F.grouping_id()].alias("grain"),
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        )
        .select("grain", "store_id", "month_start", "sale_rows", "customers")
    )


CUSTOMER_SKETCHES = Mart(
    "customer_sketches",
    (POS,),
    customer_sketches,
    dated_by="transaction_date",
    grouped_by=("store_id",),
)
