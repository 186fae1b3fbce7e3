"""Jobs that ingest landing files into Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.documents import get_variant_string
from tillhouse.plans.inputs import open_warehouse, union_feed_results, resolve_warehouse
from tillhouse.quality.loads import build_backfill_report, build_till_load_report
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import ERP, FEEDS, IOT, POS
from tillhouse.sources.extracts import read_repairs
from tillhouse.sources.landing import open_landing
from tillhouse.streaming.loads import (
    DOCUMENTS_LOAD,
    ERP_LOAD,
    FEED_LOADS,
    IOT_LOAD,
    POS_LOAD,
    LoadSpec,
    Loader,
)
from tillhouse.streaming.repairs import replay_repairs
from tillhouse.warehouse import DOCUMENTS_TABLE, Warehouse


def pos_bronze_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the POS landing files in one run and return the Bronze sales."""
    warehouse = _run_loads(spark, landing_dir, warehouse_dir, POS_LOAD)
    return warehouse.bronze(POS.name).read().drop(POS.load_time)


def pos_bronze_stream(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all pending POS files and report the load results per file."""
    warehouse = _run_loads(spark, landing_dir, warehouse_dir, POS_LOAD)
    files_df = open_landing(spark, landing_dir).file_names(POS)
    return build_till_load_report(
        files_df.union(
            warehouse.load_history(POS.name).read().select("source_file")
        ).distinct(),
        warehouse.bronze(POS.name).read(),
        warehouse.quarantine(POS.name).read(),
    )


def iot_documents_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the raw sensor documents without a schema and return them as JSON strings."""
    warehouse = _run_loads(spark, landing_dir, warehouse_dir, DOCUMENTS_LOAD)
    documents_df = warehouse.bronze(DOCUMENTS_TABLE).read()
    readings = F.try_variant_get("raw_col", "$.readings", "array<variant>")
    return documents_df.select(
        F.to_json("raw_col").alias("raw_col"),
        get_variant_string("raw_col", "$.event_id").alias("event_id"),
        F.array_size(readings).alias("reading_count"),
    )


def iot_bronze_stream(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all pending sensor files and return the Bronze events."""
    warehouse = _run_loads(spark, landing_dir, warehouse_dir, IOT_LOAD)
    return warehouse.bronze(IOT.name).read().drop(IOT.load_time)


def erp_bronze_stream(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all pending order files and return the Bronze order versions."""
    warehouse = _run_loads(spark, landing_dir, warehouse_dir, ERP_LOAD)
    return warehouse.bronze(ERP.name).read().drop(ERP.load_time, "row_no")


def load_rejects(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all three feeds and list each quarantined record's file, position and reject reason."""
    warehouse = _run_loads(spark, landing_dir, warehouse_dir, *FEED_LOADS.values())
    rejects_df = union_feed_results(
        {feed: warehouse.quarantine(feed.name).read() for feed in FEEDS}
    )
    return rejects_df.select(
        "feed", "source_file", F.col("record_no").cast("int"), "reason"
    )


def quarantine_replay(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    repairs_dir: str | None = None,
) -> DataFrame:
    """Load each repaired quarantine record exactly once and report what remains unresolved."""
    warehouse = _run_loads(spark, landing_dir, warehouse_dir, *FEED_LOADS.values())
    repairs_df = read_repairs(spark, repairs_dir or landing_dir)
    reports = run_concurrently(
        spark, lambda feed: replay_repairs(warehouse, feed, repairs_df), FEEDS
    )
    return union_feed_results(dict(zip(FEEDS, reports, strict=True)))


def landing_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Backfill existing Bronze tables with missing files, matched by name, and report per file."""
    warehouse = resolve_warehouse(spark, data_dir, warehouse_dir, *FEEDS)
    loader = Loader(
        open_landing(spark, landing_dir or data_dir), warehouse, whole_files=True
    )

    def backfill(load: LoadSpec) -> DataFrame:
        bronze_table = warehouse.bronze(load.table)
        known_files_df = loader.known_files(load)
        snapshot = bronze_table.snapshot()
        loader.run([load])
        added_df = bronze_table.read_writes(
            snapshot.version, bronze_table.latest_version()
        )
        landing_files_df = loader.landing.file_names(load.feed)
        return build_backfill_report(
            landing_files_df, known_files_df, snapshot.read(), added_df
        )

    reports = run_concurrently(spark, backfill, FEED_LOADS.values())
    return union_feed_results(dict(zip(FEED_LOADS, reports, strict=True)))


def _run_loads(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None, *loads: LoadSpec
) -> Warehouse:
    warehouse = open_warehouse(spark, warehouse_dir)
    Loader(open_landing(spark, landing_dir), warehouse).run(loads)
    return warehouse
