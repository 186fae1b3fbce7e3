"""Input resolution for jobs. A `data_dir` is a warehouse or a directory of Bronze extracts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import scratch_path
from tillhouse.schemas import Feed
from tillhouse.silver.merges import select_business_columns, build_silver_view
from tillhouse.sources.extracts import read_bronze
from tillhouse.warehouse import Warehouse


def bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return warehouse.bronze(feed.name).read()
    return read_bronze(spark, data_dir, feed)


def silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read Silver rows from a warehouse, or derive them by merging a Bronze extract."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return read_stored_silver(warehouse, feed)
    return build_silver_view(feed, read_bronze(spark, data_dir, feed))


def read_stored_silver(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return select_business_columns(feed, warehouse.silver(feed).read())


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_dir or scratch_path(spark))


def resolve_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *feeds: Feed
) -> Warehouse:
    """Return the warehouse at `data_dir` if there is one. Otherwise, open the one at
    `warehouse_dir` and use the feeds' extracts as its Bronze tables."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists():
        warehouse = open_warehouse(spark, warehouse_dir)
        warehouse.adopt(data_dir, *feeds)
    return warehouse


def union_feed_results(results: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the per-feed results, adding a leading `feed` column to identify the source."""
    labelled_dfs = (
        df.select(F.lit(feed.name).alias("feed"), "*") for feed, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
