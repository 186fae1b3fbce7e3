"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.batches import filter_first_batch
from tillhouse.operators.merge import Update, merge
from tillhouse.plans.catalogue import JOBS
from tillhouse.schemas import ERP, IOT
from tillhouse.silver.merges import build_silver_view
from tillhouse.silver.orders import settle_orders
from tillhouse.silver.readings import flatten_events
from tillhouse.sources.extracts import read_bronze
from tillhouse.sources.landing import open_landing
from tillhouse.streaming.loads import ALL_LOADS

# Jobs that materialize no intermediate results, so the final plan covers the whole job.
SINGLE_PLAN_JOBS = [
    "kpi_totals",
    "sales_rollup",
    "category_analysis",
    "customer_summary",
    "gross_margin_listed_cost",
    "product_margin_as_of",
    "stock_movement",
    "store_day_overview",
    "store_feed_gaps",
    "sensor_quality_report",
    "merge_batch_log",
]

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000

NUM_ROWS = 300_000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark, configure):
    """Return skewed data (1/3 hot key, 1/3 null key) and configure Spark to treat it as large."""
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(row_id % 3 == 1, row_id.cast("string"))
    columns = {
        "key": key,
        "batch_no": (row_id % 1000 == 0).cast("long"),
        "noise": F.xxhash64("id"),
    }
    return spark.range(NUM_ROWS, numPartitions=16).withColumns(columns)


def max_rows_per_task(df) -> int:
    counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count(F.try_mod("noise", F.lit(7)))
    )
    return max(count for _, count in counts_df.collect())


@pytest.mark.parametrize("job", SINGLE_PLAN_JOBS)
def test_plan_has_no_cross_joins_or_python_udfs(spark, data_sets, explain, job):
    plan = explain(JOBS[job](spark, str(data_sets["sample"])))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_sets, explain):
    plan = explain(JOBS["store_sales_trend"](spark, str(data_sets["sample"])))
    read_cols = set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert read_cols == {
        "transaction_id",
        "load_ts",
        "store_id",
        "transaction_date",
        "total_amount",
    }
    assert re.search(r"PushedFilters: .*IsNotNull\(store_id\)", plan)


def test_filters_on_readings_do_not_reparse_payload(spark, data_sets, explain):
    readings_df = flatten_events(read_bronze(spark, str(data_sets["sample"]), IOT))
    filtered_df = readings_df.where(
        "battery_pct < 10 AND firmware IS NOT NULL AND sensor_value > 8"
    )
    assert explain(filtered_df).count("from_json(StructField(pair") == 1


def test_duplicate_event_detection_does_not_read_payloads(spark, data_sets, explain):
    plan = explain(
        build_silver_view(IOT, read_bronze(spark, str(data_sets["sample"]), IOT))
    )
    assert "ReadSchema: struct<event_id:string,loaded_at:timestamp_ntz>" in plan


def test_sales_rollup_computes_silver_once(spark, data_sets, explain):
    assert (
        explain(JOBS["sales_rollup"](spark, str(data_sets["sample"]))).count(
            "ReadSchema"
        )
        == 2
    )


@pytest.mark.parametrize("load", ALL_LOADS, ids=lambda load: load.table)
def test_parser_codegen_stays_below_jit_method_size_limit(
    spark, data_sets, configure, explain, load
):
    configure({"spark.sql.adaptive.enabled": False})
    landing = open_landing(spark, str(data_sets["sample"]))
    raw_df = landing.unpack(load.feed, landing.table(load.feed))
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(load.parse(raw_df), "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_deduplication_splits_skewed_keys(skewed):
    assert max_rows_per_task(filter_first_batch(skewed, "key")) < NUM_ROWS / 10


def test_merge_splits_skewed_keys(skewed):
    source_df = skewed.where("batch_no = 1")
    merged_df = merge(
        skewed, source_df, ["key"], [Update(["batch_no"])], latest_by=["id"]
    )
    assert max_rows_per_task(merged_df) < NUM_ROWS / 10


def test_settle_orders_splits_skewed_keys(skewed):
    load_time = F.expr("timestamp_ntz '2025-03-03 00:00:00'").alias("load_time")
    orders_df = skewed.withColumns(
        {"order_id": F.col("key"), "version": F.struct(load_time)}
    )
    schema = StructType([*ERP.silver, skewed.schema["noise"]])
    assert max_rows_per_task(settle_orders(orders_df.to(schema))) < NUM_ROWS / 10
