"""Sales metrics at chain, region and category level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import is_finite, sum_money, safe_divide, total
from tillhouse.functions.periods import batch_number, month_of
from tillhouse.marts.dimensions import conformed_store_id
from tillhouse.silver.sales import drop_redelivered_sales

_LOCATION_COLUMNS = ["store_region", "store_city", "store_id"]
_CART_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def kpi_totals(sales: DataFrame) -> DataFrame:
    """Return the overall KPIs in one row. Each sale with no transaction id counts as one order."""
    order_count = F.count_distinct("transaction_id") + F.count_if(
        F.isnull("transaction_id")
    )
    return sales.agg(
        total("total_amount").alias("total_revenue"),
        total("quantity").alias("total_units"),
        F.count("*").alias("sale_rows"),
        order_count.alias("total_orders"),
        safe_divide(total("total_amount"), order_count).alias("average_order_value"),
        F.count_distinct("customer_id").alias("customers"),
    )


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Roll up totals and exact distinct customer counts by store, city, region and chain.

    `grain` distinguishes subtotal rows from rows whose location is null in the source data.
    """
    # Pre-aggregate by store and customer so the rollup does not expand every sale once per grain.
    customer_totals = sales.groupBy(*_LOCATION_COLUMNS, "customer_id").agg(
        F.sum("total_amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count("*").alias("sale_rows"),
    )
    metrics = [
        *(total(name).alias(name) for name in ("revenue", "units", "sale_rows")),
        F.count_distinct("customer_id").alias("customers"),
    ]
    grain = (
        F.when(F.grouping("store_region") == 1, "chain")
        .when(F.grouping("store_city") == 1, "region")
        .when(F.grouping("store_id") == 1, "city")
        .otherwise("store")
    )
    # A placeholder row guarantees a chain-level total even when the input is empty.
    placeholder = sales.sparkSession.range(0, 1, 1, 1).toDF("sale_rows")
    return (
        customer_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*_LOCATION_COLUMNS)
        .agg(grain.alias("grain"), *metrics)
        .select(
            "grain", *_LOCATION_COLUMNS, "revenue", "units", "sale_rows", "customers"
        )
        .filter("sale_rows > 0 OR grain = 'chain'")
    )


def category_analysis(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue, revenue share, average discount and growth per category."""
    monthly_sales = (
        sales.filter(all_not_null("transaction_date"))
        .groupBy(month_of("transaction_date").alias("month_start"), "category")
        .agg(
            sum_money("total_amount").alias("exact_revenue"),
            F.sum("quantity").alias("units"),
            F.avg("discount_pct").alias("average_discount"),
        )
    )
    revenue = F.col("exact_revenue")
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-1, -1)
    )
    month_window = Window.partitionBy("month_start")
    return monthly_sales.select(
        "month_start",
        "category",
        revenue.cast("double").alias("revenue"),
        "units",
        "average_discount",
        safe_divide(revenue, F.sum(revenue).over(month_window)).alias("revenue_share"),
        safe_divide(revenue, F.sum(revenue).over(prev_month_window)).alias(
            "growth_ratio"
        ),
    )


def returns_by_category(bronze: DataFrame) -> DataFrame:
    """Compute units sold, units returned and the amount refunded per store and category.

    Requires Bronze data, because cleaning clamps the negative quantity of a return to 0.
    """
    quantity = F.col("quantity").cast("bigint")
    is_return = quantity < 0
    return (
        drop_redelivered_sales(bronze.withColumn("batch_no", batch_number("load_ts")))
        .groupBy(conformed_store_id(), F.upper("category").alias("category"))
        .agg(
            total(F.when(~is_return, quantity)).alias("units_sold"),
            total(F.when(is_return, -quantity)).alias("units_returned"),
            F.count_if(is_return).alias("return_rows"),
            total(F.when(is_return, -F.col("total_amount"))).alias("refunded"),
        )
        .withColumn("return_rate", safe_divide("units_returned", "units_sold"))
    )


def cart_quantiles(sales: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate the median and upper percentiles of sale amounts per region and category.

    Each result is an observed amount whose rank is off by at most `relative_error` times the
    group size. Mergeable quantile sketches avoid a full sort.
    """
    amount = F.col("total_amount")
    quantiles = F.percentile_approx(
        amount, list(_CART_QUANTILES.values()), round(1 / relative_error)
    )
    return (
        sales.filter(is_finite(amount))
        .groupBy("store_region", "category")
        .agg(
            F.count("*").alias("amounts"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_CART_QUANTILES)
            ),
        )
    )
