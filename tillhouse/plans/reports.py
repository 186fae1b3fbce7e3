"""Jobs that compute the business reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import bronze, silver
from tillhouse.reports import (
    baskets,
    customers,
    devices,
    products,
    purchasing,
    sales,
    stores,
)
from tillhouse.schemas import ERP, IOT, POS


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue, units, orders and customers, and the average order value."""
    return sales.kpi_totals(silver(spark, data_dir, POS))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and exact customer counts by store, city, region and chain."""
    return sales.sales_rollup(silver(spark, data_dir, POS))


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, share, discount level and growth per category."""
    return sales.category_analysis(silver(spark, data_dir, POS))


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returned units, refunds and the return rate per store and category."""
    return sales.returns_by_category(bronze(spark, data_dir, POS))


def approx_cart_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per region and category."""
    return sales.cart_quantiles(silver(spark, data_dir, POS))


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by revenue, with customer counts and revenue per trading day."""
    return stores.store_performance(silver(spark, data_dir, POS))


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily revenue with its weekly, monthly and prior-week figures."""
    return stores.store_sales_trend(silver(spark, data_dir, POS))


def store_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile typical store activity by hour of the week, for checkout planning."""
    return stores.store_hourly_profile(silver(spark, data_dir, POS))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per store and month."""
    return stores.top_products_per_store(silver(spark, data_dir, POS))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's sales by payment method."""
    return stores.payment_mix(silver(spark, data_dir, POS))


def store_day_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine sales, delivery, footfall and power metrics per store and day."""
    return stores.store_day_overview(
        *(silver(spark, data_dir, feed) for feed in (POS, IOT, ERP))
    )


def stock_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative stock change per store and product from deliveries and sales."""
    return stores.stock_movement(
        silver(spark, data_dir, POS), silver(spark, data_dir, ERP)
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's spend, activity, loyalty points and favourite category."""
    return customers.customer_summary(silver(spark, data_dir, POS))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(silver(spark, data_dir, POS))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return customers.cohort_retention(silver(spark, data_dir, POS))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with their reach and cumulative share."""
    return products.product_performance(silver(spark, data_dir, POS))


def product_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily margin per product, using the purchase cost as of the sale date."""
    return products.product_margin_as_of(
        silver(spark, data_dir, POS), silver(spark, data_dir, ERP)
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return baskets.product_pairs(silver(spark, data_dir, POS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets in customer baskets."""
    return baskets.frequent_product_sets(silver(spark, data_dir, POS))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families by connected component of the co-purchase graph."""
    return baskets.product_families(silver(spark, data_dir, POS))


def unit_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three unit costing methods per store and category."""
    return purchasing.unit_cost_comparison(silver(spark, data_dir, ERP))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, lateness, fill rate and delivery time per supplier."""
    return purchasing.supplier_scorecard(silver(spark, data_dir, ERP))


def erp_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the Silver orders as of ten days before the latest load."""
    return purchasing.orders_as_of(bronze(spark, data_dir, ERP))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods that each purchase order spent in each status."""
    return purchasing.order_status_history(bronze(spark, data_dir, ERP))


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unusually long gaps between a device's events."""
    return devices.device_outages(bronze(spark, data_dir, IOT))


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a refrigerated case exceeded the temperature limit."""
    return devices.temperature_excursions(silver(spark, data_dir, IOT))


def sensor_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline per device and sensor, excluding outliers."""
    return devices.clipped_baselines(silver(spark, data_dir, IOT))
