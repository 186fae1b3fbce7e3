"""Jobs that process landing files through Bronze and Silver into the marts.

They replay the landing area, using each file's landing time as its load time. The result matches
that of loads and merges running with no lag, regardless of when or how often the job is run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.daily_sales import DAILY_SALES
from tillhouse.marts.export import publish_report
from tillhouse.marts.gross_margin import GROSS_MARGIN
from tillhouse.marts.mart import Mart
from tillhouse.marts.sensor_pivot import SENSOR_PIVOT
from tillhouse.pipeline import MAIN_MARTS, Pipeline
from tillhouse.plans.inputs import open_warehouse, resolve_warehouse
from tillhouse.quality.layers import reconcile_control_totals, compute_table_growth
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import FEEDS
from tillhouse.sources.landing import open_landing
from tillhouse.streaming.loads import FEED_LOADS, Loader
from tillhouse.streaming.merges import run_merges


def pos_files_to_daily_sales(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the daily sales mart from the POS landing files."""
    return _run_files_to_mart(spark, landing_dir, warehouse_dir, DAILY_SALES).drop(
        "date_update"
    )


def iot_files_to_sensor_pivot(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the sensor mart from the sensor landing files."""
    return _run_files_to_mart(spark, landing_dir, warehouse_dir, SENSOR_PIVOT)


def files_to_gross_margin(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the gross margin mart from the POS and order landing files."""
    return _run_files_to_mart(spark, landing_dir, warehouse_dir, GROSS_MARGIN)


def warehouse_full_run(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create missing tables, run every load, merge and main mart, and count each table's rows."""
    pipeline = Pipeline(_create_replay_loader(spark, landing_dir, warehouse_dir))
    pipeline.run()
    return pipeline.row_counts()


def warehouse_next_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load new files into a populated warehouse, publish sorted marts, and report table growth."""
    warehouse = resolve_warehouse(spark, data_dir, warehouse_dir, *FEEDS)
    run_merges(warehouse, FEEDS)
    run_concurrently(spark, lambda mart: mart.refresh(warehouse), MAIN_MARTS)

    loader = Loader(
        open_landing(spark, landing_dir or data_dir), warehouse, replay=True
    )
    pipeline = Pipeline(loader, MAIN_MARTS, list(FEED_LOADS.values()))
    before_dfs = {key: table.read() for key, table in pipeline.tables().items()}
    pipeline.run(in_full=False)
    run_concurrently(spark, lambda mart: publish_report(warehouse, mart), MAIN_MARTS)
    return compute_table_growth(
        before_dfs, {key: table.read() for key, table in pipeline.tables().items()}
    )


def layer_control_totals(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, then reconcile row counts and amounts across layers."""
    pipeline = Pipeline(_create_replay_loader(spark, landing_dir, warehouse_dir))
    pipeline.run()
    return reconcile_control_totals(pipeline.warehouse)


def _run_files_to_mart(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None, mart: Mart
) -> DataFrame:
    loader = _create_replay_loader(spark, landing_dir, warehouse_dir)
    Pipeline(loader, [mart], [FEED_LOADS[feed] for feed in mart.feeds]).run()
    return mart.read(loader.warehouse)


def _create_replay_loader(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None
) -> Loader:
    warehouse = open_warehouse(spark, warehouse_dir)
    return Loader(open_landing(spark, landing_dir), warehouse, replay=True)
