"""Store-level reports. Window functions run over pre-aggregated totals, never individual sales."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import sum_money, safe_divide, total
from tillhouse.functions.periods import day_of, month_of
from tillhouse.marts.dimensions import conformed_store_id
from tillhouse.marts.sensor_pivot import value_for_sensor
from tillhouse.operators.joins import join_per_key
from tillhouse.operators.sequences import compute_rank_counts
from tillhouse.runtime import materialize


def store_performance(sales: DataFrame) -> DataFrame:
    """Rank stores by revenue, grouping by upper-cased id and reporting the latest store name."""
    sales = sales.filter(all_not_null("store_id")).withColumn(
        "store_id", F.upper("store_id")
    )
    dated_name = F.when(
        all_not_null("store_name"), F.struct("transaction_date", "store_name")
    )
    store_totals = (
        sales.groupBy("store_id", "transaction_date", "store_name")
        .agg(
            sum_money("total_amount").alias("revenue"), F.sum("quantity").alias("units")
        )
        .groupBy("store_id")
        .agg(
            F.max(dated_name)["store_name"].alias("store_name"),
            F.sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.count_distinct("transaction_date").alias("trading_days"),
        )
    )
    distinct_counts = sales.groupBy("store_id").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )
    stores = materialize(store_totals.join(distinct_counts, "store_id"))
    return join_per_key(
        stores, compute_rank_counts(stores, "revenue"), ["revenue"]
    ).select(
        "store_id",
        "store_name",
        F.col("revenue").cast("double"),
        "units",
        "transactions",
        "customers",
        "trading_days",
        safe_divide("revenue", "trading_days").alias("revenue_per_day"),
        (F.col("above") + 1).alias("revenue_rank"),
    )


def store_sales_trend(sales: DataFrame) -> DataFrame:
    """Compute daily store revenue with its rolling 7-day sum, month-to-date sum and 7-day lag."""
    daily_sales = (
        sales.filter(all_not_null("store_id", "transaction_date"))
        .groupBy("store_id", F.col("transaction_date").alias("report_date"))
        .agg(total("total_amount").alias("revenue"))
    )
    revenue = F.sum("revenue")
    date_window = Window.partitionBy("store_id").orderBy(F.unix_date("report_date"))
    month_window = Window.partitionBy("store_id", month_of("report_date")).orderBy(
        "report_date"
    )
    return daily_sales.withColumns(
        {
            "revenue_7d": revenue.over(date_window.rangeBetween(-6, 0)),
            "month_to_date": revenue.over(month_window),
            "revenue_week_before": revenue.over(date_window.rangeBetween(-7, -7)),
        }
    )


def store_hourly_profile(sales: DataFrame) -> DataFrame:
    """Average sales by weekday (Monday = 1) and hour over each store's trading days."""
    hourly_sales = (
        sales.filter(all_not_null("store_id", "transactions_ts"))
        .groupBy(
            conformed_store_id(),
            "transaction_date",
            F.hour("transactions_ts").alias("hour"),
        )
        .agg(F.count("*").alias("sale_rows"), F.sum("total_amount").alias("revenue"))
        .withColumn("weekday", F.weekday("transaction_date") + 1)
    )
    window = Window.partitionBy("store_id", "weekday")
    days = F.col("trading_days")
    return (
        hourly_sales.withColumn(
            "day_no", F.dense_rank().over(window.orderBy("transaction_date"))
        )
        .withColumn("trading_days", F.max("day_no").over(window).cast("bigint"))
        .groupBy("store_id", "weekday", "hour", days)
        .agg(
            *(
                (total(name) / days).alias(f"{name}_per_day")
                for name in ("sale_rows", "revenue")
            )
        )
    )


def top_products_per_store(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by units sold for each store and month."""
    window = Window.partitionBy("store_id", "month_start").orderBy(
        F.desc("units"), "product_sku"
    )
    return (
        sales.filter(all_not_null("store_id", "product_sku", "transaction_date"))
        .groupBy(
            "store_id", month_of("transaction_date").alias("month_start"), "product_sku"
        )
        .agg(F.sum("quantity").alias("units"), total("total_amount").alias("revenue"))
        .withColumn("position", F.row_number().over(window))
        .filter(F.col("position") <= top_n)
        .select(
            "store_id", "month_start", "position", "product_sku", "units", "revenue"
        )
    )


def payment_mix(sales: DataFrame) -> DataFrame:
    """Aggregate sales by store and payment method, with each method's share of the store's rows."""
    store_row_count = F.sum("sale_rows").over(Window.partitionBy("store_id"))
    return (
        sales.groupBy("store_id", "payment_method")
        .agg(
            F.count("*").alias("sale_rows"),
            total("total_amount").alias("revenue"),
            F.avg("total_amount").alias("average_amount"),
        )
        .withColumn("row_share", F.col("sale_rows") / store_row_count)
    )


def store_day_overview(
    sales: DataFrame, readings: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate sales, deliveries, footfall and power for each store and day found in any feed."""
    combined = _union_feeds(
        _normalise_store_day(sales, "transaction_date", "total_amount", "quantity"),
        _normalise_store_day(
            orders, "actual_delivery", "actual_delivery", "quantity_received"
        ),
        _normalise_store_day(readings, "events_ts", "sensor", "sensor_value"),
    )
    return combined.groupBy("store_id", F.col("day").alias("report_date")).agg(
        total("total_amount").alias("revenue"),
        total("quantity").alias("units_sold"),
        F.count("actual_delivery").alias("deliveries"),
        total("quantity_received").alias("units_received"),
        F.sum(value_for_sensor("footfall")).alias("footfall"),
        F.avg(value_for_sensor("power_kw")).alias("avg_power"),
    )


def stock_movement(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute units received and sold per store, product and day, with a running balance from 0."""
    movements = _union_feeds(
        _normalise_store_day(sales, "transaction_date", "product_sku", "quantity"),
        _normalise_store_day(
            orders, "actual_delivery", "product_sku", "quantity_received"
        ),
    )
    window = Window.partitionBy("store_id", "product_sku").orderBy("movement_date")
    return (
        movements.filter(all_not_null("product_sku"))
        .groupBy("store_id", "product_sku", F.col("day").alias("movement_date"))
        .agg(
            total("quantity_received").alias("units_received"),
            total("quantity").alias("units_sold"),
        )
        .withColumn(
            "balance", F.sum(F.col("units_received") - F.col("units_sold")).over(window)
        )
    )


def _normalise_store_day(
    df: DataFrame, date_column: str, *columns: Column | str
) -> DataFrame:
    """Select a conformed `store_id`, `day` and `columns`, dropping rows missing a store or date."""
    valid_df = df.filter(all_not_null("store_id", date_column))
    return valid_df.select(
        conformed_store_id(), day_of(date_column).alias("day"), *columns
    )


def _union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name for a single aggregation, avoiding outer joins and fan-out."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds)
