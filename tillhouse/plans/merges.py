"""Jobs that merge Bronze rows and change feeds into Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.inputs import (
    bronze,
    union_feed_results,
    read_stored_silver,
    resolve_warehouse,
)
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import ERP, FEEDS, IOT, POS, Feed
from tillhouse.silver.merges import merge_changes
from tillhouse.silver.sales import get_latest_deliveries
from tillhouse.sources.extracts import read_changes
from tillhouse.streaming import positions
from tillhouse.streaming.distinct_events import start_distinct_events
from tillhouse.streaming.merges import rebuild_silver, run_merges
from tillhouse.streaming.runner import await_all
from tillhouse.warehouse import Warehouse


def pos_silver_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the new Bronze sales, merge them into Silver, and return all Silver sales."""
    return read_stored_silver(_run_merge(spark, data_dir, warehouse_dir, POS), POS)


def sensor_silver_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten the new Bronze events, merge them into Silver, and return all Silver readings."""
    return read_stored_silver(_run_merge(spark, data_dir, warehouse_dir, IOT), IOT)


def erp_silver_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the new Bronze order versions into Silver, and return all Silver orders."""
    return read_stored_silver(_run_merge(spark, data_dir, warehouse_dir, ERP), ERP)


def pos_change_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Merge pending Bronze rows, then apply the sales change feed and return the Silver table."""
    return _apply_change_feed(
        _run_merge(spark, data_dir, warehouse_dir, POS), POS, changes_dir or data_dir
    )


def sensor_change_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Merge pending Bronze rows, then apply the sensor change feed and return the Silver table."""
    return _apply_change_feed(
        _run_merge(spark, data_dir, warehouse_dir, IOT), IOT, changes_dir or data_dir
    )


def erp_change_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    changes_dir: str | None = None,
) -> DataFrame:
    """Merge pending Bronze rows, then apply the order change feed and return the Silver table."""
    return _apply_change_feed(
        _run_merge(spark, data_dir, warehouse_dir, ERP), ERP, changes_dir or data_dir
    )


def pos_silver_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Truncate the merged Silver sales table and reload it with all cleaned Bronze rows."""
    warehouse = _run_merge(spark, data_dir, warehouse_dir, POS)
    rebuild_silver(warehouse, POS)
    return read_stored_silver(warehouse, POS)


def pending_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    backlog_days: int = 7,
) -> DataFrame:
    """List the Bronze rows that the merges have not consumed yet, without consuming them.

    Extracts have no stream offset, so their last `backlog_days` days are treated as pending.
    """
    is_extract = not Warehouse(spark, data_dir).exists()
    warehouse = resolve_warehouse(spark, data_dir, warehouse_dir, *FEEDS)

    def get_pending(feed: Feed) -> DataFrame:
        if is_extract:
            positions.initialize_backlog_cutoff(warehouse, feed, backlog_days)
        return positions.get_pending_rows(warehouse, feed).select(
            F.col(feed.key).alias("record_id"),
            "source_file",
            F.col(feed.load_time).alias("loaded_at"),
            "change_action",
            "is_update",
        )

    return union_feed_results(
        dict(zip(FEEDS, run_concurrently(spark, get_pending, FEEDS), strict=True))
    )


def pos_dedup_latest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate Bronze sales, keeping the latest delivery of each transaction.

    Sales with a null id are written to the quarantine table `pos_without_id`.
    """
    sales_df = bronze(spark, data_dir, POS)
    quarantine = resolve_warehouse(spark, data_dir, warehouse_dir).table(
        "quarantine", "pos_without_id"
    )
    quarantine.replace(sales_df.filter(F.isnull(POS.key)))
    return get_latest_deliveries(sales_df)


def sensor_event_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the table of deduplicated sensor events."""
    warehouse = resolve_warehouse(spark, data_dir, warehouse_dir, IOT)
    await_all([start_distinct_events(warehouse)])
    return warehouse.distinct_events().read().drop("first_loaded")


def _run_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, feed: Feed
) -> Warehouse:
    warehouse = resolve_warehouse(spark, data_dir, warehouse_dir, feed)
    run_merges(warehouse, [feed])
    return warehouse


def _apply_change_feed(warehouse: Warehouse, feed: Feed, changes_dir: str) -> DataFrame:
    merge_changes(
        warehouse.silver(feed), feed, read_changes(warehouse.spark, changes_dir, feed)
    )
    return read_stored_silver(warehouse, feed)
