"""Test the Silver cleaning and merge rules for the POS, IoT and ERP feeds."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    change_record,
    change_schema,
    day,
    event,
    create_df,
    timestamp_at_minute,
    order,
    sale,
    write_parquet,
)
from tests.comparing import collect_dicts, collect_sorted_tuples
from tillhouse.marts.open_orders import OPEN_ORDERS
from tillhouse.schemas import ERP, IOT, POS
from tillhouse.silver.merges import (
    LateChangeError,
    merge_changes,
    merge_scheduled,
    build_silver_view,
)
from tillhouse.sources import table
from tillhouse.streaming.distinct_events import start_distinct_events
from tillhouse.streaming.merges import (
    catch_up,
    rebuild_silver,
    run_merges,
    start_merges,
)
from tillhouse.streaming.positions import get_pending_rows
from tillhouse.streaming.runner import Schedule, await_all

# Each case pairs a sale's Bronze input fields with the expected values after cleaning.
CLEANING_CASES = [
    ({"quantity": -1, "unit_price": 10.0}, {"quantity": 0, "line_total": -9.0}),
    ({"quantity": None}, {"quantity": 0, "line_total": None}),
    ({"unit_price": -2.0}, {"unit_price": 0.0, "line_total": -3.6}),
    ({"discount_pct": -50}, {"discount_pct": 0, "line_total": 15.0}),
    ({"discount_pct": 150}, {"discount_pct": 150, "line_total": -5.0}),
    ({"category": "Café"}, {"category": "CAFÉ"}),
    ({"payment_method": "credit CARD"}, {"payment_method": "CC"}),
    ({"payment_method": "Debit Card"}, {"payment_method": "DC"}),
    ({"payment_method": " Debit Card"}, {"payment_method": " Debit Card"}),
    ({"payment_method": None}, {"payment_method": None}),
    ({"transaction_time": "10:20:30"}, {"transactions_ts": timestamp_at_minute(620.5)}),
    ({"transaction_time": "25:00:00"}, {"transactions_ts": None}),
    ({"transaction_date": None}, {"transactions_ts": None}),
]


@pytest.fixture
def view(spark):
    return lambda feed, rows: build_silver_view(
        feed, create_df(spark, feed.bronze, rows)
    )


@pytest.fixture
def deliver(spark, warehouse):
    return lambda feed, *rows: warehouse.bronze(feed.name).append(
        create_df(spark, feed.bronze, rows)
    )


def test_sales_are_cleaned(view):
    bronze_rows = [
        sale(str(i), **fields) for i, (fields, _) in enumerate(CLEANING_CASES)
    ]
    cleaned_by_id = {
        row["transaction_id"]: row for row in collect_dicts(view(POS, bronze_rows))
    }
    for i, (fields, expected) in enumerate(CLEANING_CASES):
        assert {
            column: cleaned_by_id[str(i)][column] for column in expected
        } == expected, fields


def test_transaction_deduplication_keeps_all_rows_from_first_batch(view):
    bronze_rows = [
        sale(key, load_minute) for key in ("T1", None) for load_minute in (0, 1.9, 2)
    ]
    retained_rows = [(None, 0), (None, 1.9), (None, 2), ("T1", 0), ("T1", 1.9)]
    expected = [
        (key, timestamp_at_minute(load_minute)) for key, load_minute in retained_rows
    ]
    assert (
        collect_sorted_tuples(view(POS, bronze_rows), "transaction_id", "load_ts")
        == expected
    )


def test_readings_are_exploded_from_first_nonempty_delivery(view):
    minimal_payload = json.dumps({"readings": [{"sensor": "x"}, 5]})
    bronze_rows = [
        event("E1", 0, {}),
        event("E1", 2, {"a": 4.5, "b": "12", "c": "bad"}),
        event("E1", 4, {"d": 1}),
        event("E2", raw_payload=minimal_payload),
        event("E3", raw_payload=minimal_payload[:-1]),
    ]
    assert collect_sorted_tuples(
        view(IOT, bronze_rows), "event_id", "battery_pct", "sensor", "sensor_value"
    ) == [
        ("E1", 80, "a", 4.5),
        ("E1", 80, "b", 12.0),
        ("E1", 80, "c", None),
        ("E2", None, None, None),
        ("E2", None, "x", None),
    ]


def test_later_order_version_updates_only_delivery_fields(view):
    bronze_rows = [
        order(loaded=0),
        order(loaded=2, order_status="delivered", row_no=1),
        order(
            loaded=2,
            order_status="shipped",
            row_no=2,
            quantity_received=None,
            total_cost=99.0,
        ),
    ]
    columns = ("order_status", "quantity_received", "total_cost", "load_time")
    assert collect_sorted_tuples(view(ERP, bronze_rows), *columns) == [
        ("shipped", None, 20.0, timestamp_at_minute(0))
    ]


def test_sales_merge_is_append_only(warehouse, deliver):
    deliver(POS, sale("T1"))
    run_merges(warehouse, [POS])
    before = warehouse.silver(POS).snapshot()
    deliver(POS, sale("T1", 2, quantity=9), sale("T2", 2))
    run_merges(warehouse, [POS])
    after = warehouse.silver(POS).snapshot()
    assert not before.folders_not_in(after)
    assert collect_sorted_tuples(after.read(), "transaction_id", "quantity") == [
        ("T1", 2),
        ("T2", 2),
    ]


def test_upsert_writes_and_timestamps_only_changed_order(spark, warehouse, deliver):
    orders_df = create_df(spark, ERP.bronze, [order()]).join(spark.range(100_000))
    warehouse.bronze(ERP.name).append(
        orders_df.withColumn("order_id", F.format_string("O%d", "id"))
    )
    run_merges(warehouse, [ERP])
    silver = warehouse.silver(ERP)
    before = silver.snapshot()
    deliver(
        ERP,
        order(
            "O1", 2, order_status="shipped", order_date=timestamp_at_minute(60 * 1440)
        ),
    )
    run_merges(warehouse, [ERP])
    after = silver.snapshot()

    assert not before.folders_not_in(after)
    assert after.stored_rows(after.folders_not_in(before)).count() == 1
    silver.compact()
    assert len(silver.snapshot().folders) == 1 and not silver.snapshot().revised
    for df in (after.read(), silver.read()):
        changed_rows = collect_sorted_tuples(
            df.exceptAll(before.read()), "order_id", "order_status", "order_date"
        )
        assert changed_rows == [("O1", "shipped", timestamp_at_minute(0))]
        assert df.count() == 100_000


def test_duplicate_event_writes_one_row(warehouse, deliver):
    snapshots = []
    for events in ([event(f"E{i}") for i in range(500)], [event("E1", 90 * 1440, {})]):
        deliver(IOT, *events)
        await_all([start_distinct_events(warehouse)])
        snapshots.append(warehouse.distinct_events().snapshot())
    before, after = snapshots
    assert not before.folders_not_in(after)
    assert after.stored_rows(after.folders_not_in(before)).count() == 1
    duplicate_df = after.read().filter("event_id = 'E1'")
    assert collect_sorted_tuples(
        duplicate_df, "loaded_at", "copies", "conflicting"
    ) == [(timestamp_at_minute(0), 2, True)]


def test_order_updates_apply_across_partitions_and_are_compacted(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(table, "COMPACT_AFTER", 4)
    later_order = order(order_date=timestamp_at_minute(60 * 1440), row_no=2)
    deliver(ERP, order(), later_order, order("O2", order_date=None))
    open_orders = []
    for i, status in enumerate(["shipped", "delivered", "delayed"], start=1):
        run_merges(warehouse, [ERP], [OPEN_ORDERS])
        deliver(ERP, *(order(key, 2 * i, order_status=status) for key in ("O1", "O2")))
        run_merges(warehouse, [ERP], [OPEN_ORDERS])
        open_orders.append(
            collect_sorted_tuples(
                OPEN_ORDERS.read(warehouse), "open_orders", "delayed_orders"
            )
        )
    assert open_orders == [[(3, 0)], [], [(3, 3)]]
    assert len(warehouse.silver(ERP).snapshot().folders) == 3 * 2


def test_merge_changes_rewrites_only_affected_partition(spark, warehouse):
    silver = warehouse.silver(POS)
    sales = [sale(f"T{i}", transaction_date=day(i // 2)) for i in range(28)]
    merge_scheduled(silver.snapshot(), POS, create_df(spark, POS.bronze, sales))
    before = silver.snapshot()
    merge_changes(
        silver,
        POS,
        create_df(spark, change_schema(POS), [change_record(1, "delete", sale("T14"))]),
    )
    after = silver.snapshot()
    written_df = after.stored_rows(after.folders_not_in(before))
    assert collect_sorted_tuples(written_df, "transaction_id") == [("T15",)]
    assert after.read().count() == 27


@pytest.mark.parametrize(
    ("feed", "row"),
    [(POS, sale), (IOT, event), (ERP, order)],
    ids=["pos", "iot", "erp"],
)
def test_merge_into_populated_table_reads_batch_once(spark, warehouse, feed, row):
    silver = warehouse.silver(feed)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    merge_scheduled(
        silver.snapshot(), feed, create_df(spark, feed.bronze, [row("known")])
    )
    bronze_df = create_df(
        spark, feed.bronze, [row("known", 10), row("new", 10), row(None, 10)]
    )
    merge_scheduled(
        silver.snapshot(), feed, bronze_df.mapInArrow(count_rows, bronze_df.schema)
    )
    assert rows_read.value == 3
    assert collect_sorted_tuples(silver.read(), feed.key) == [
        (None,),
        ("known",),
        ("new",),
    ]


def test_late_change_is_applied_unless_superseded(spark, warehouse):
    silver = warehouse.silver(POS)

    def apply_changes(*changes: dict) -> None:
        merge_changes(silver, POS, create_df(spark, change_schema(POS), changes))

    apply_changes(change_record(5, "insert", sale("T1")))
    late_changes = change_record(3, "insert", sale("T2")), change_record(
        4, "delete", sale("T1")
    )
    with pytest.raises(LateChangeError, match="1 overtaken"):
        apply_changes(*late_changes)
    apply_changes(*late_changes)
    assert collect_sorted_tuples(silver.read(), "transaction_id") == [("T1",), ("T2",)]


def test_merge_changes_is_atomic_and_idempotent(spark, warehouse, stop_before_write):
    silver = warehouse.silver(POS)
    merge_scheduled(
        silver.snapshot(), POS, create_df(spark, POS.bronze, [sale("T1"), sale("T2")])
    )
    changes = [
        change_record(1, "old", sale("T1")),
        change_record(2, "new", sale("T1", transaction_date=day(40))),
        change_record(3, "delete", sale("T2")),
        change_record(4, "insert", sale("T2")),
        change_record(5, "insert", sale(None)),
        change_record(6, "new", sale("unknown")),
    ]
    changes_df = create_df(spark, change_schema(POS), changes)

    with stop_before_write("silver/pos"):
        merge_changes(silver, POS, changes_df)
    assert collect_sorted_tuples(silver.read(), "transaction_id") == [("T1",), ("T2",)]
    for _ in range(2):
        merge_changes(silver, POS, changes_df)
        actual = collect_sorted_tuples(
            silver.read(), "transaction_id", "transaction_date"
        )
        assert actual == [(None, day(0)), ("T1", day(40))]


def test_catch_up_consumes_backlog_as_single_batch(warehouse, deliver):
    deliver(IOT, event("known"))
    run_merges(warehouse, [IOT])
    deliver(IOT, event("known", 10), event("new", 10), event(None, 10))
    deliver(IOT, event("new", 500))
    catch_up(warehouse, IOT)
    run_merges(warehouse, [IOT])
    actual = collect_sorted_tuples(warehouse.silver(IOT).read(), "event_id")
    assert actual == [(None,), ("known",), ("new",), ("new",)]


def test_catch_up_keeps_latest_order_version(warehouse, deliver):
    deliver(ERP, order())
    run_merges(warehouse, [ERP])
    deliver(
        ERP,
        order("O1", 9, order_status="delivered"),
        order("O1", 4, order_status="shipped"),
    )
    catch_up(warehouse, ERP)
    assert collect_sorted_tuples(warehouse.silver(ERP).read(), "order_status") == [
        ("delivered",)
    ]


def test_rebuild_loads_all_bronze_rows_and_scheduled_merges_resume(warehouse, deliver):
    deliver(POS, sale("T1"), sale("T1", 10), sale(None))
    rebuild_silver(warehouse, POS)
    deliver(POS, sale("T1", 20), sale("T2", 20))
    run_merges(warehouse, [POS])
    actual = collect_sorted_tuples(warehouse.silver(POS).read(), "transaction_id")
    assert actual == [(None,), ("T1",), ("T1",), ("T2",)]
    assert warehouse.bronze(POS.name).read().count() == 5


def test_offset_advances_only_on_merge(warehouse, deliver):
    def collect_pending() -> list[tuple]:
        return collect_sorted_tuples(
            get_pending_rows(warehouse, POS), POS.key, "change_action", "is_update"
        )

    deliver(POS, sale("T1"))
    run_merges(warehouse, [POS])
    deliver(POS, sale("T2", 10))
    assert collect_pending() == collect_pending() == [("T2", "INSERT", False)]
    run_merges(warehouse, [POS])
    assert collect_pending() == []
    deliver(POS, sale("replayed out of order", -500))
    assert collect_pending() == [("replayed out of order", "INSERT", False)]


def test_offset_tracks_each_micro_batch_of_backlog(warehouse, deliver, tmp_path):
    for key in ("T1", "T2", "T3", "T4"):
        write_parquet(
            tmp_path / f"pos_raw.parquet/{key} ü.parquet", POS.bronze, [sale(key)]
        )
    warehouse.adopt(str(tmp_path), POS)
    deliver(POS, sale("T5", 10))
    deliver(POS, sale("T6", 10), sale("T7", 10))
    merged_and_pending_counts = []

    def record_counts(_warehouse) -> None:
        dfs = (warehouse.silver(POS).read(), get_pending_rows(warehouse, POS))
        merged_and_pending_counts.append(tuple(df.count() for df in dfs))

    small_batch_schedule = Schedule(bytes_per_core=1, max_writes=1)
    await_all(
        start_merges(
            warehouse,
            [POS],
            small_batch_schedule,
            [SimpleNamespace(refresh=record_counts)],
        )
    )
    assert merged_and_pending_counts == [(1, 6), (3, 4), (6, 1), (7, 0)]
