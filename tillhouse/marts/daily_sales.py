"""The daily sales mart: sales metrics per day, store and category."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.marts.mart import Mart

_STORE = ("store_region", "store_city", "store_name", "store_id")
_REPORT_ORDER = (
    "report_date",
    "store_id",
    "category",
    "store_name",
    "store_city",
    "store_region",
)


def daily_sales(sales: DataFrame, run_date: date | None = None) -> DataFrame:
    """Aggregate revenue, units, sale rows and distinct customers by day, store and category.

    Revenue is the amount charged at the POS. `date_update` is the processing date: `run_date` if
    given, otherwise the current date.
    """
    return (
        sales.groupBy(
            F.col("transaction_date").alias("report_date"), *_STORE, "category"
        )
        .agg(
            F.sum("total_amount").alias("total_revenue_generated"),
            F.sum("quantity").alias("total_units_sold"),
            F.count("transaction_id").alias("total_transaction_done"),
            F.avg("total_amount").alias("average_cart_size"),
            F.count_distinct("customer_id").alias("total_unique_customer"),
        )
        .withColumn("date_update", F.lit(run_date) if run_date else F.current_date())
    )


DAILY_SALES = Mart(
    "daily_sales",
    (schemas.POS,),
    daily_sales,
    schemas.GOLD_DAILY_SALES,
    dated_by="report_date",
    period_days=1,
    grouped_by=("store_id", "category"),
    report_order=_REPORT_ORDER,
)
