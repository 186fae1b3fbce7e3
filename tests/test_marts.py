"""Tests for mart contents and incremental refresh."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import (
    DAY,
    change_record,
    change_schema,
    day,
    event,
    create_df,
    order,
    sale,
)
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.odd_tables import EdgeCaseRowGenerator
from tillhouse.marts.daily_sales import DAILY_SALES, daily_sales
from tillhouse.marts.gross_margin import gross_margin, gross_margin_at_listed_cost
from tillhouse.marts.sensor_pivot import SENSOR_PIVOT, sensor_pivot
from tillhouse.marts.sensor_windows import SENSOR_WINDOWS
from tillhouse.pipeline import LIVE_MARTS, MAIN_MARTS
from tillhouse.plans.end_to_end import warehouse_next_run
from tillhouse.plans.marts import daily_sales_ordered_export
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import ERP, FEEDS, IOT, POS
from tillhouse.silver.merges import merge_changes, merge_scheduled, build_silver_view


@pytest.fixture
def silver(spark):
    return lambda feed, *rows: build_silver_view(
        feed, create_df(spark, feed.bronze, rows)
    )


def test_daily_sales_counts_exclude_null_transaction_and_customer_ids(silver):
    sales_df = silver(
        POS,
        sale("T1", total_amount=10.0),
        sale("T1", total_amount=20.0, category="food"),
        sale(None, total_amount=None, customer_id=None, quantity=-5),
    )
    group_key = (DAY, "North", "Port", "Harbour", "S1", "FOOD")
    assert collect_sorted_tuples(daily_sales(sales_df, run_date=day(1))) == [
        (*group_key, 30.0, 4, 2, 15.0, 1, day(1))
    ]


def test_gross_margin_uses_mean_of_ratios_per_category_spelling(silver):
    sales_df = silver(
        POS, sale(unit_price=10.0, discount_pct=0), sale("T2", category="Unbought")
    )
    orders_df = silver(
        ERP,
        order("O1", total_cost=10.0, quantity_received=10),
        order("O2", total_cost=3.0, quantity_received=1),
        order("O3", quantity_received=0),
        order("O4", category="FOOD", total_cost=50.0),
        order("O5", category=" food", unit_cost=4.0),
    )
    columns = (
        "category",
        "total_cost_generated",
        "gross_profit_margin",
        "gross_margin_percentage",
    )
    paid_cost_df = gross_margin(sales_df, orders_df)
    listed_cost_df = gross_margin_at_listed_cost(sales_df, orders_df)
    assert collect_sorted_tuples(paid_cost_df, *columns) == [
        ("FOOD", 10.0, 10.0, 50.0),
        ("Food", 4.0, 16.0, 80.0),
    ]
    assert (" food", 8.0, 12.0, 60.0) in collect_sorted_tuples(listed_cost_df, *columns)
    with pytest.raises(SparkRuntimeException, match="no units"):
        gross_margin(sales_df, orders_df, strict=True).collect()


def test_sensor_pivot_keeps_store_with_no_pivoted_sensors(silver):
    readings_df = silver(
        IOT,
        event("E1", readings={"temp_c": 4, "footfall": "bad"}),
        event("E2", readings={"temp_c": 6, "TEMP_C": 99}),
        event("E3", readings={"co2_ppm": 400}, store_id="S2"),
    )
    means = collect_sorted_tuples(
        sensor_pivot(readings_df), "store_id", "avg_footfall", "avg_temp"
    )
    assert means == [("S1", None, 5.0), ("S2", None, None)]


def test_refresh_rewrites_only_changed_date_partitions(spark, warehouse):
    dates = {
        "same": day(0),
        "moved": day(1),
        "deleted": day(2),
        "undated": None,
        "far": day(50),
    }
    sales = [sale(key, transaction_date=date) for key, date in dates.items()]
    sales.append(sale("neighbour", transaction_date=day(2), store_id="S2"))
    merge_scheduled(
        warehouse.silver(POS).snapshot(), POS, create_df(spark, POS.bronze, sales)
    )
    DAILY_SALES.refresh(warehouse)
    before = DAILY_SALES.table(warehouse).snapshot()

    changes = [
        change_record(1, "new", sale("moved", transaction_date=day(20))),
        change_record(2, "delete", sale("deleted")),
        change_record(3, "new", sale("undated", transaction_date=None, quantity=7)),
    ]
    merge_changes(
        warehouse.silver(POS), POS, create_df(spark, change_schema(POS), changes)
    )
    for _ in range(2):
        DAILY_SALES.refresh(warehouse)
    after = DAILY_SALES.table(warehouse).snapshot()

    assert after.version == before.version + 1
    unchanged_dates = {
        folder[-10:] for folder in set(before.folders) & set(after.folders)
    }
    assert unchanged_dates == {str(day(0)), str(day(50))}
    units = collect_sorted_tuples(after.read(), "report_date", "total_units_sold")
    assert units == [(None, 7), (day(0), 2), (day(2), 2), (day(20), 2), (day(50), 2)]


def test_incremental_refresh_after_changes_matches_full_refresh(spark, warehouse):
    def populate_silver(feed):
        bronze_df = create_df(
            spark, feed.bronze, EdgeCaseRowGenerator(seed=2).bronze(feed, 200)
        )
        merge_scheduled(warehouse.silver(feed).snapshot(), feed, bronze_df)

    def apply_changes(feed):
        changes_df = create_df(
            spark, change_schema(feed), EdgeCaseRowGenerator(seed=3).changes(feed, 40)
        )
        merge_changes(warehouse.silver(feed), feed, changes_df)

    def assert_matches_full_refresh(mart):
        mart.refresh(warehouse)
        incremental_df = mart.read(warehouse)
        mart.refresh(warehouse, in_full=True)
        # Skip binary columns: equivalent sketches can serialize to different bytes.
        columns = [
            name for name, data_type in incremental_df.dtypes if data_type != "binary"
        ]
        assert_same_rows(
            incremental_df.select(columns), mart.read(warehouse).select(columns)
        )

    run_concurrently(spark, populate_silver, FEEDS)
    run_concurrently(spark, lambda mart: mart.refresh(warehouse), LIVE_MARTS)
    run_concurrently(spark, apply_changes, FEEDS)
    run_concurrently(spark, assert_matches_full_refresh, LIVE_MARTS)


def test_refresh_handles_min_and_max_timestamps(spark, warehouse):
    silver_table = warehouse.silver(IOT)

    def refresh_and_count_rows() -> list[int]:
        for mart in (SENSOR_PIVOT, SENSOR_WINDOWS):
            mart.refresh(warehouse)
        return [mart.read(warehouse).count() for mart in (SENSOR_PIVOT, SENSOR_WINDOWS)]

    events = [
        event("first", events_ts=datetime.min),
        event("last", events_ts=datetime.max),
    ]
    assert refresh_and_count_rows() == [0, 0]
    merge_scheduled(silver_table.snapshot(), IOT, create_df(spark, IOT.bronze, events))
    assert refresh_and_count_rows() == [2, 8]
    deletes = [change_record(i, "delete", row) for i, row in enumerate(events)]
    merge_changes(silver_table, IOT, create_df(spark, change_schema(IOT), deletes))
    assert refresh_and_count_rows() == [0, 0]


def test_export_files_sorted_by_name_preserve_report_order(
    spark, data_sets, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    export_df = daily_sales_ordered_export(
        spark, str(data_sets["odd"]), str(tmp_path / "export")
    )
    files = sorted(Path(tmp_path, "export").glob("*.parquet"))
    positions = [
        pos for file in files for pos in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, export_df.count() + 1))


def test_main_marts_are_published_sorted_and_rerun_adds_no_rows(
    spark, data_sets, warehouse
):
    for _ in range(2):
        row_counts_df = warehouse_next_run(spark, str(data_sets["odd"]), warehouse.path)
    assert row_counts_df.filter("rows_before <> rows_after").isEmpty()
    reports_dir = Path(warehouse.path.removeprefix("file:"), "reports")
    for mart in MAIN_MARTS:
        files = sorted((reports_dir / mart.name).rglob("part-*"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        sort_keys = [
            [(row[name] is None, row[name]) for name in mart.report_order]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert [row["position"] for row in rows] == [
            *range(1, mart.read(warehouse).count() + 1)
        ]
