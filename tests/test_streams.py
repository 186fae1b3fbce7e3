"""Test that streaming results are independent of batching, input order, restarts and replays."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    build_csv_text,
    csv_line,
    event,
    create_df,
    sale,
    write_parquet,
    write_text,
)
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.odd_tables import SCHEMAS, EdgeCaseRowGenerator
from tillhouse.marts.daily_sales import DAILY_SALES
from tillhouse.pipeline import Pipeline
from tillhouse.plans.catalogue import JOBS
from tillhouse.schemas import IOT, POS
from tillhouse.sources.landing import FolderLanding
from tillhouse.streaming.device_state import device_state_table, start_device_state
from tillhouse.streaming.distinct_events import start_distinct_events
from tillhouse.streaming.frequent_products import counters_table, start_product_counters
from tillhouse.streaming.loads import POS_LOAD, Loader
from tillhouse.streaming.merges import run_merges, start_merges
from tillhouse.streaming.runner import (
    EVERY_TWO_MINUTES,
    ONCE,
    Schedule,
    await_all,
    start_all,
)
from tillhouse.warehouse import Warehouse

STREAMING_JOBS = [
    "pos_silver_merge",
    "sensor_silver_merge",
    "erp_silver_merge",
    "sensor_event_dedup",
    "stream_daily_sales",
    "stream_gross_margin",
    "stream_sensor_windows",
    "stream_footfall_conversion",
    "stream_open_orders",
    "stream_device_state",
    "iot_files_to_sensor_pivot",
    "files_to_gross_margin",
]
NUM_CHUNKS = 3

# Maps each stream name to its start function and target table getter.
STREAMS = {
    "merge": (
        lambda warehouse: start_merges(warehouse, [POS], ONCE)[0],
        lambda warehouse: warehouse.silver(POS),
    ),
    "distinct events": (start_distinct_events, Warehouse.distinct_events),
    "product counters": (start_product_counters, counters_table),
    "device state": (start_device_state, device_state_table),
}


@pytest.fixture(scope="module")
def piecewise(spark, tmp_path_factory, ahead):
    """Provide each job's rows and input directory after restarting it for each unordered chunk."""
    tables = EdgeCaseRowGenerator(seed=4).tables()
    root = tmp_path_factory.mktemp("piecewise")

    def run_in_chunks(job: str) -> tuple[list[dict], Path]:
        data_dir = root / job / "data"
        for chunk_index in range(NUM_CHUNKS):
            for name, schema in SCHEMAS.items():
                path = data_dir / f"{name}.parquet/{chunk_index}.parquet"
                write_parquet(path, schema, tables[name][chunk_index::NUM_CHUNKS])
            result_df = JOBS[job](spark, str(data_dir), str(root / job / "warehouse"))
        return collect_dicts(result_df), data_dir

    return ahead("piecewise", run_in_chunks)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_results_are_independent_of_batching_order_and_restarts(piecewise, job):
    rows, data_dir = piecewise(job=job)
    assert_same_rows(rows, run_sql_definition(job, data_dir))


@pytest.mark.parametrize("stream", STREAMS)
def test_micro_batch_replay_is_idempotent(spark, warehouse, stream):
    start_stream, get_table = STREAMS[stream]
    warehouse.bronze(POS.name).append(create_df(spark, POS.bronze, [sale(None)]))
    warehouse.bronze(IOT.name).append(create_df(spark, IOT.bronze, [event()]))
    await_all([start_stream(warehouse)])
    table = get_table(warehouse)
    rows_before_replay = collect_dicts(table.read())

    # Simulate a crash after the table write but before Spark commits the batch to its checkpoint.
    for commit_file in Path(
        table.path.removeprefix("file:"), "_checkpoint/commits"
    ).iterdir():
        commit_file.unlink()
    replay_query = start_stream(warehouse)
    await_all([replay_query])
    assert replay_query.lastProgress.batchId == 0
    assert collect_dicts(table.read()) == rows_before_replay != []


def test_mart_recovers_from_failure_between_merge_and_refresh(
    spark, warehouse, stop_before_write
):
    warehouse.bronze(POS.name).append(create_df(spark, POS.bronze, [sale(None)]))
    with stop_before_write("gold/daily_sales"):
        run_merges(warehouse, [POS], [DAILY_SALES])
    run_merges(warehouse, [POS], [DAILY_SALES])
    assert collect_sorted_tuples(DAILY_SALES.read(warehouse), "total_units_sold") == [
        (2,)
    ]


def test_missing_checkpoint_fails_without_duplicating_rows(spark, warehouse, tmp_path):
    warehouse.bronze(POS.name).append(create_df(spark, POS.bronze, [sale(None)]))
    run_merges(warehouse, [POS])
    (tmp_path / "warehouse/silver/pos/_checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="checkpoint that is gone"):
        run_merges(warehouse, [POS])
    assert warehouse.silver(POS).read().count() == 1


def test_start_all_stops_running_queries_on_startup_failure(warehouse):
    started_queries = []

    def start_then_fail():
        started_queries.extend(start_merges(warehouse, [POS]))
        yield from started_queries
        raise OSError("the next source is unreachable")

    with pytest.raises(OSError, match="unreachable"):
        start_all(start_then_fail())
    assert [query.isActive for query in started_queries] == [False]


def test_scheduled_pipeline_ingests_new_files_across_restart(
    spark, warehouse, tmp_path
):
    assert EVERY_TWO_MINUTES.trigger == {"processingTime": "120 seconds"}
    (tmp_path / "landing").mkdir()
    loader = Loader(FolderLanding(spark, str(tmp_path / "landing")), warehouse)
    pipeline = Pipeline(loader, [DAILY_SALES], [POS_LOAD])

    def upload_and_wait(file_number: int) -> None:
        upload_path = tmp_path / f"landing/pos/{file_number}.upload"
        write_text(upload_path, build_csv_text(csv_line(f"T{file_number}")))
        upload_path.rename(upload_path.with_suffix(".csv"))
        deadline = time.monotonic() + 180
        while collect_sorted_tuples(
            DAILY_SALES.read(warehouse), "total_transaction_done"
        ) != [(file_number,)]:
            assert time.monotonic() < deadline
            time.sleep(0.5)

    for file_numbers in ([1, 2], [3]):
        queries = pipeline.start(Schedule(every_seconds=0.5))
        try:
            for file_number in file_numbers:
                upload_and_wait(file_number)
        finally:
            for query in queries:
                query.stop()
