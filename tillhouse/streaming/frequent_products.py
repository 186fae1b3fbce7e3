"""The most frequently sold products, tracked on the sales stream in bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.operators.frequent_items import update_counters
from tillhouse.schemas import POS
from tillhouse.sources.table import Snapshot, Table
from tillhouse.sources.versions import CommitProperties
from tillhouse.streaming.following import start_bronze_consumer
from tillhouse.streaming.runner import ONCE, Schedule
from tillhouse.warehouse import Warehouse

# With this many counters, a count is underestimated by at most 0.05% of the total row count.
MAX_COUNTERS = 2000

_ROWS_SEEN_KEY = "rows_seen"


def counters_table(warehouse: Warehouse) -> Table:
    schema = StructType().add("product_sku", "string").add("counted", "long")
    return warehouse.table("gold", "product_counters", schema)


def start_product_counters(
    warehouse: Warehouse, schedule: Schedule = ONCE
) -> StreamingQuery:
    """Count every Bronze sale with a non-null product SKU, including redeliveries."""

    def count_products(
        snapshot: Snapshot, sales: DataFrame, properties: CommitProperties
    ) -> None:
        products = sales.select("product_sku").dropna()
        rows_seen = snapshot.marks.get(_ROWS_SEEN_KEY, 0) + products.count()
        counters = update_counters(
            snapshot.read(), products, "product_sku", MAX_COUNTERS
        )
        snapshot.replace(counters, {**properties, _ROWS_SEEN_KEY: rows_seen})

    return start_bronze_consumer(
        warehouse.bronze(POS.name), counters_table(warehouse), count_products, schedule
    )


def get_frequent_products(
    warehouse: Warehouse, min_support: float = 0.005
) -> DataFrame:
    """Return all products in at least `min_support` of rows so far, and maybe some just below."""
    snapshot = counters_table(warehouse).snapshot()
    rows_seen = snapshot.marks.get(_ROWS_SEEN_KEY, 0)
    return (
        snapshot.read()
        .filter(F.col("counted") >= (min_support - 1 / MAX_COUNTERS) * rows_seen)
        .select(
            "product_sku",
            F.col("counted").alias("estimated_rows"),
            F.lit(rows_seen).cast("bigint").alias("total_rows"),
        )
    )
