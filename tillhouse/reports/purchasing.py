"""Reports on purchase orders and suppliers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.functions.periods import (
    batch_number,
    batch_start,
    day_of,
    timestamp_ntz_lit,
)
from tillhouse.marts.gross_margin import paid_unit_cost
from tillhouse.operators.sequences import Sequences
from tillhouse.schemas import ERP, ORDER_VERSION
from tillhouse.silver.merges import build_silver_view
from tillhouse.silver.orders import normalised_status


def unit_cost_comparison(orders: DataFrame) -> DataFrame:
    """Compare the mean paid, volume-weighted and listed unit costs per store and category."""
    paid_cost = paid_unit_cost()
    costed_total = F.sum(F.when(paid_cost.isNotNull(), F.col("total_cost")))
    costed_units = F.sum(F.when(paid_cost.isNotNull(), F.col("quantity_received")))
    return orders.groupBy("store_id", "category").agg(
        F.count("*").alias("order_rows"),
        F.count(paid_cost).alias("costed_rows"),
        F.avg(paid_cost).alias("per_item_cost"),
        safe_divide(costed_total, costed_units).alias("weighted_cost"),
        F.avg("unit_cost").alias("listed_cost"),
    )


def supplier_scorecard(orders: DataFrame) -> DataFrame:
    """Compute spend per supplier, plus late rate, fill rate and lead time of delivered orders."""
    is_delivered = all_not_null("actual_delivery")
    has_fill_rate_inputs = is_delivered & all_not_null(
        "quantity_received", "quantity_ordered"
    )
    units_received = F.sum(F.when(has_fill_rate_inputs, F.col("quantity_received")))
    units_ordered = F.sum(F.when(has_fill_rate_inputs, F.col("quantity_ordered")))
    # An exact median keeps a count per distinct value, which is cheap for low-cardinality days.
    median_delivery_days = F.median(F.datediff("actual_delivery", day_of("order_date")))
    return orders.groupBy("supplier_id").agg(
        F.count("*").alias("order_rows"),
        total("total_cost").alias("spend"),
        F.count_if(is_delivered).alias("delivered_rows"),
        F.avg(F.when(is_delivered, F.col("is_late").cast("int"))).alias("late_rate"),
        safe_divide(units_received, units_ordered).alias("fill_rate"),
        median_delivery_days.alias("median_delivery_days"),
    )


def orders_as_of(
    bronze: DataFrame, lookback: timedelta = timedelta(days=10)
) -> DataFrame:
    """Rebuild Silver orders from the batches completed at least `lookback` before the latest load.

    Bronze keeps every version, so any earlier state can be rebuilt without storing Silver history.
    """
    batch_cutoff = (
        bronze.agg((F.max("load_time") - F.lit(lookback)).alias("cutoff"))
        .select(batch_number("cutoff").alias("batch_no"))
        .select(batch_start("batch_no"))
        .first()[0]
    )
    return build_silver_view(
        ERP, bronze.filter(F.col("load_time") < timestamp_ntz_lit(batch_cutoff))
    )


def order_status_history(bronze: DataFrame) -> DataFrame:
    """Build SCD Type 2 order status history from Bronze, as Silver keeps only the latest status."""
    versions = Sequences(["order_id"], ORDER_VERSION.names)
    df = versions.slice(
        bronze.filter(all_not_null("order_id")).select(
            "order_id", *ORDER_VERSION.names, normalised_status().alias("order_status")
        )
    )
    # Wrap the status in a struct so that null is treated as a regular value.
    status = F.struct("order_status")
    df = versions.with_previous(df, "before", status)
    df = df.withColumn("begins", ~status.eqNullSafe(F.col("before")))
    df = versions.with_running_totals(df, own_period=F.col("begins").cast("int"))

    # A row that opens a period also closes the previous one, so explode it into both.
    own_period = F.col("own_period").cast("int")
    is_own_period = F.col("period_no") == own_period
    valid_to = F.max(F.when(~is_own_period, F.col("load_time")))
    period_status = F.when(is_own_period, F.col("order_status")).otherwise(
        F.col("before.order_status")
    )
    return (
        df.withColumn(
            "period_no",
            F.explode(F.array(own_period, F.when(F.col("begins"), own_period - 1))),
        )
        .filter(F.col("period_no") > 0)
        .groupBy("order_id", "period_no", period_status.alias("order_status"))
        .agg(
            F.min("load_time").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            F.count_if(is_own_period).alias("source_rows"),
        )
    )
