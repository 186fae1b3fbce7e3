"""Test the shuffle volume of sales jobs when there are too many join keys to broadcast."""

import random
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.builders import (
    change_record,
    change_schema,
    day,
    event,
    create_df,
    order,
    sale,
    write_parquet,
)
from tests.comparing import collect_sorted_tuples
from tillhouse.plans.catalogue import JOBS
from tillhouse.schemas import ERP, IOT, POS
from tillhouse.silver.merges import merge_changes, merge_scheduled
from tillhouse.sources.extracts import read_bronze, read_changes

NUM_SALES = 4000
NUM_REDELIVERED = 40
NAME_BYTES = 1000


@pytest.fixture(scope="module")
def extracts(tmp_path_factory) -> str:
    """Write extracts with two days of sales, some redeliveries and one change record per day."""
    # Use random product names so that shuffle compression cannot shrink them.
    rng = random.Random(1)
    product_names = (rng.randbytes(NAME_BYTES // 2).hex() for _ in range(NUM_SALES))
    sales = [
        sale(f"T{i}", transaction_date=day(i % 2), product_name=name)
        for i, name in enumerate(product_names)
    ]
    redelivered_sales = [sale(f"T{i}", 10, quantity=9) for i in range(NUM_REDELIVERED)]
    updated_sale = sale("T1", transaction_date=day(2))
    changes = [
        change_record(1, "delete", sale("T0")),
        change_record(2, "new", updated_sale),
    ]
    data_dir = tmp_path_factory.mktemp("extracts")
    write_parquet(data_dir / "pos_raw.parquet", POS.bronze, sales + redelivered_sales)
    write_parquet(data_dir / "pos_changes.parquet", change_schema(POS), changes)
    write_parquet(data_dir / "erp_raw.parquet", ERP.bronze, [order()])
    write_parquet(
        data_dir / "iot_raw.parquet",
        IOT.bronze,
        [event(readings={"footfall": NUM_SALES})],
    )
    return str(data_dir)


@pytest.fixture
def shuffling_sales(spark, configure):
    """Return a context manager asserting shuffle bytes stay below (`times` + 0.5) * sales size."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    @contextmanager
    def assert_shuffle_limit(times: int):
        existing_files = list_shuffle_files()
        yield
        assert (
            sum(map(get_file_size, list_shuffle_files() - existing_files))
            / (NUM_SALES * NAME_BYTES)
            < times + 0.5
        )

    return assert_shuffle_limit


def test_incremental_refresh_shuffles_sales_once(spark, extracts, shuffling_sales):
    with shuffling_sales(times=1):
        mart_df = JOBS["daily_sales_incremental_refresh"](spark, extracts)
    expected = [(day(0), NUM_SALES // 2 - 1), (day(1), NUM_SALES // 2 - 1), (day(2), 1)]
    assert (
        collect_sorted_tuples(mart_df, "report_date", "total_transaction_done")
        == expected
    )


def test_merge_changes_avoids_full_shuffle_and_small_file_buildup(
    spark, warehouse, extracts, shuffling_sales, stop_before_write
):
    silver = warehouse.silver(POS)
    changes_df = read_changes(spark, extracts, POS)
    merge_scheduled(silver.snapshot(), POS, read_bronze(spark, extracts, POS))
    before_df = silver.read()
    with stop_before_write("silver/pos"):
        merge_changes(silver, POS, changes_df)
    assert silver.read().count() == NUM_SALES
    with shuffling_sales(times=0):
        merge_changes(silver, POS, changes_df)
    for i in (4, 6):
        update = change_record(i, "new", sale(f"T{i}", quantity=7))
        merge_changes(silver, POS, create_df(spark, change_schema(POS), [update]))

    after_df = silver.read()
    assert collect_sorted_tuples(before_df.exceptAll(after_df), POS.key) == [
        ("T0",),
        ("T1",),
        ("T4",),
        ("T6",),
    ]
    updated_rows = collect_sorted_tuples(
        after_df.exceptAll(before_df), POS.key, "transaction_date", "quantity"
    )
    assert updated_rows == [("T1", day(2), 2), ("T4", day(0), 7), ("T6", day(0), 7)]
    assert sum(f"period={day(0)}" in file for file in after_df.inputFiles()) == 2


def test_merge_into_populated_table_shuffles_batch_once(
    spark, warehouse, extracts, shuffling_sales
):
    silver = warehouse.silver(POS)
    earlier_and_later_sales = [
        sale("T100", -10, quantity=5),
        sale("T101", 20, quantity=6),
    ]
    merge_scheduled(
        silver.snapshot(), POS, create_df(spark, POS.bronze, earlier_and_later_sales)
    )
    with shuffling_sales(times=1):
        merge_scheduled(silver.snapshot(), POS, read_bronze(spark, extracts, POS))
    counts_df = silver.read().groupBy("quantity").count()
    assert collect_sorted_tuples(counts_df, "quantity", "count") == [
        (2, NUM_SALES - 1),
        (5, 1),
    ]


def test_stream_gross_margin_shuffles_sales_once(spark, extracts, shuffling_sales):
    with shuffling_sales(times=1):
        margin_df = JOBS["stream_gross_margin"](spark, extracts)
    assert collect_sorted_tuples(margin_df, "units", "margin") == [
        (2 * NUM_SALES, 5.0 * NUM_SALES)
    ]


def test_ignored_redeliveries_report_avoids_full_shuffle(
    spark, extracts, shuffling_sales
):
    with shuffling_sales(times=0):
        ignored_rows = collect_sorted_tuples(
            JOBS["pos_ignored_redeliveries"](spark, extracts), "loss_kind"
        )
    assert ignored_rows == [("correction",)] * NUM_REDELIVERED


def test_initial_load_and_rebuild_each_shuffle_sales_once(
    spark, extracts, shuffling_sales
):
    with shuffling_sales(times=2):
        rebuilt_df = JOBS["pos_silver_rebuild"](spark, extracts)
    assert rebuilt_df.count() == NUM_SALES + NUM_REDELIVERED


def test_initial_load_shuffles_sales_once(spark, extracts, shuffling_sales):
    with shuffling_sales(times=1):
        silver_df = JOBS["pos_silver_merge"](spark, extracts)
    assert collect_sorted_tuples(silver_df, "quantity") == [(2,)] * NUM_SALES


def test_stream_daily_sales_shuffles_sales_once(spark, extracts, shuffling_sales):
    with shuffling_sales(times=1):
        mart_df = JOBS["stream_daily_sales"](spark, extracts)
    assert collect_sorted_tuples(mart_df, "report_date", "total_units_sold") == [
        (day(0), NUM_SALES),
        (day(1), NUM_SALES),
    ]


def test_footfall_conversion_shuffles_sales_once(spark, extracts, shuffling_sales):
    with shuffling_sales(times=1):
        mart_df = JOBS["stream_footfall_conversion"](spark, extracts)
    assert collect_sorted_tuples(mart_df, "report_date", "conversion") == [
        (day(0), 0.5)
    ]
