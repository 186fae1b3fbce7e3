"""Tests for loading landing files into Bronze. Malformed records and corrupt files are synthetic."""

import dataclasses
import gzip
import json
import os
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.builders import (
    HEADER,
    build_csv_text,
    csv_line,
    sensor_event,
    exported_order,
    timestamp_at_minute,
    order,
    write_parquet,
    write_text,
)
from tests.comparing import assert_same_rows, run_sql_definition, collect_sorted_tuples
from tillhouse.functions.documents import MAX_DEPTH, ALLOW_DUPLICATE_KEYS_CONF
from tillhouse.plans import loads, merges, quality
from tillhouse.schemas import ORDER_EXPORT, ORDER_FIELDS, PACKED_ORDER, REPAIRS
from tillhouse.sources.landing import FolderLanding, open_landing
from tillhouse.streaming.loads import ERP_LOAD, IOT_LOAD, POS_LOAD, Loader
from tillhouse.streaming.runner import Schedule, await_all


@pytest.fixture
def landing(tmp_path) -> Path:
    path = tmp_path / "landing area"
    path.mkdir()
    return path


@pytest.fixture
def loader(spark, landing, warehouse) -> Loader:
    return Loader(FolderLanding(spark, str(landing)), warehouse)


def loaded_ids(warehouse) -> list[str]:
    return [
        txn_id
        for (txn_id,) in collect_sorted_tuples(
            warehouse.bronze("pos").read(), "transaction_id"
        )
    ]


def read_quarantined_rows(warehouse, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(
        warehouse.quarantine(table).read(), "record_no", "reason", *columns
    )


def test_pos_lines_are_parsed_or_quarantined(landing, loader, warehouse):
    bad_date_line = csv_line("T4", transaction_date="2025-02-30")
    lines = [
        csv_line("T1", product_name='"Tea, ""green"""', quantity=" 7 "),
        "  ",
        csv_line("T2", product_name="N/A", quantity="NULL"),
        csv_line("T3", product_name="n/a", quantity=""),
        bad_date_line,
        "T5,S1",
        HEADER,
    ]
    write_text(
        landing / "pos/may 1+2/ü%20.csv",
        "\ufeff" + build_csv_text(*lines, newline="\r\n"),
    )
    write_text(landing / "pos/upload.csv.tmp", build_csv_text(csv_line("T9")))
    loader.run([POS_LOAD])

    bronze_df = warehouse.bronze("pos").read()
    assert collect_sorted_tuples(
        bronze_df, "transaction_id", "product_name", "quantity"
    ) == [
        ("T1", 'Tea, "green"', 7),
        ("T2", None, None),
        ("T3", "n/a", None),
    ]
    assert set(collect_sorted_tuples(bronze_df, "source_file")) == {
        ("pos/may 1+2/ü%20.csv",)
    }
    assert read_quarantined_rows(warehouse, "pos", "raw_record") == [
        (6, "bad_value", bad_date_line),
        (7, "field_count", "T5,S1"),
        (8, "bad_value", HEADER),
    ]


def test_line_numbers_are_preserved_when_file_is_split_across_tasks(
    landing, loader, warehouse, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    lines = [
        "short" if line_no % 97 == 0 else csv_line(f"T{line_no}")
        for line_no in range(2, 500)
    ]
    write_text(landing / "pos/large.csv", build_csv_text(*lines))
    (landing / "pos/small.csv.gz").write_bytes(
        gzip.compress(build_csv_text(csv_line("Z")).encode())
    )
    loader.run([POS_LOAD])
    assert read_quarantined_rows(warehouse, "pos") == [
        (line_no, "field_count") for line_no in range(97, 500, 97)
    ]
    assert len(loaded_ids(warehouse)) == len(lines) - 5 + 1


def test_feed_with_no_files_loads_no_rows(spark, landing):
    assert loads.pos_bronze_stream(spark, str(landing)).isEmpty()
    assert loads.load_rejects(spark, str(landing)).isEmpty()


def test_each_file_name_is_loaded_once(landing, loader, warehouse):
    write_text(landing / "pos/a.csv", build_csv_text(csv_line("T1")))
    loader.run([POS_LOAD])
    write_text(landing / "pos/a.csv", build_csv_text(csv_line("overwritten")))
    write_text(landing / "pos/copy.csv", build_csv_text(csv_line("T1")))
    # A new file must be loaded even if its modification time is old, as with restored files.
    os.utime(landing / "pos/copy.csv", (1e9, 1e9))
    for _ in range(2):
        loader.run([POS_LOAD])
    assert loaded_ids(warehouse) == ["T1", "T1"]


@pytest.mark.parametrize("stopped_at", ["bronze", "quarantine", "load_history"])
def test_load_recovers_from_failure_at_any_write(
    landing, loader, warehouse, stop_before_write, stopped_at
):
    write_text(landing / "pos/a.csv", build_csv_text(csv_line("T1"), "short"))
    with stop_before_write(f"{stopped_at}/pos"):
        loader.run([POS_LOAD])
    write_text(landing / "pos/b.csv", build_csv_text(csv_line("T2")))
    loader.run([POS_LOAD])

    assert loaded_ids(warehouse) == ["T1", "T2"]
    assert read_quarantined_rows(warehouse, "pos") == [(3, "field_count")]
    history_df = warehouse.load_history("pos").read()
    assert collect_sorted_tuples(history_df, "rows_loaded", "rows_quarantined") == [
        (1, 0),
        (1, 1),
    ]


def test_strict_load_fails_before_writing(landing, loader, warehouse):
    write_text(landing / "pos/a.csv", build_csv_text(csv_line("T1"), "short"))
    with pytest.raises(
        StreamingQueryException, match="pos/a.csv, record 3: field_count"
    ):
        dataclasses.replace(loader, strict=True).run([POS_LOAD])
    assert loaded_ids(warehouse) == []


def test_load_ts_is_current_time_or_file_mtime_on_replay(
    spark, landing, loader, warehouse
):
    session_tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    started_at = datetime.now(session_tz).replace(tzinfo=None)
    for name, replay in (("live", False), ("replayed", True)):
        write_text(landing / f"pos/{name}.csv", build_csv_text(csv_line(name)))
        os.utime(landing / f"pos/{name}.csv", (1e9, 1e9))
        dataclasses.replace(loader, replay=replay).run([POS_LOAD])
    load_ts_by_id = dict(
        collect_sorted_tuples(
            warehouse.bronze("pos").read(), "transaction_id", "load_ts"
        )
    )
    assert load_ts_by_id["live"] >= started_at
    assert load_ts_by_id["replayed"] == datetime.fromtimestamp(1e9, session_tz).replace(
        tzinfo=None
    )


def test_sensor_file_loads_atomically(landing, loader, warehouse):
    documents = [
        sensor_event("E1", extra={"kept": [1]}),
        sensor_event("E2", timestamp="soon"),
    ]
    truncated_json = json.dumps([sensor_event("E8"), sensor_event("E9")])[:-20]
    write_text(landing / "iot/array.json", json.dumps(documents, indent=2))
    write_text(landing / "iot/bare.json", json.dumps(sensor_event("E3")))
    write_text(landing / "iot/none.json", "[]")
    write_text(landing / "iot/cut.json", truncated_json)
    loader.run([IOT_LOAD])

    events = collect_sorted_tuples(
        warehouse.bronze("iot").read(), "event_id", "events_ts", "raw_payload"
    )
    sent_at = datetime(2025, 3, 3, 10)
    assert [event[:2] for event in events] == [
        ("E1", sent_at),
        ("E2", None),
        ("E3", sent_at),
    ]
    assert json.loads(events[0][2]) == documents[0]
    assert read_quarantined_rows(warehouse, "iot", "raw_record") == [
        (0, "bad_json", truncated_json)
    ]
    assert warehouse.load_history("iot").read().count() == 4


def test_order_fields_resolve_by_name_and_are_never_truncated(
    landing, loader, warehouse
):
    orders = [
        exported_order("O1", quantity_received=2.5, buyer_note="dropped"),
        exported_order("O" * 21),
        exported_order("O3", quantity_ordered=2**31),
        exported_order("O4", actual_delivery="soon"),
    ]
    reordered_schema = StructType(ORDER_EXPORT.fields[::-1]).add("buyer_note", "string")
    write_parquet(landing / "parquet/a.parquet", reordered_schema, orders)
    loader.run([ERP_LOAD])

    bronze_df = warehouse.bronze("erp").read()
    assert collect_sorted_tuples(
        bronze_df, "order_id", "quantity_received", "row_no"
    ) == [("O1", 3, 1)]
    rejected = read_quarantined_rows(warehouse, "erp", "raw_record")
    assert [row[:2] for row in rejected] == [
        (2, "too_long"),
        (3, "bad_value"),
        (4, "bad_value"),
    ]
    assert json.loads(rejected[2][2])["actual_delivery"] == "soon"


def test_packed_order_file_can_span_micro_batches(spark, landing, warehouse):
    for row_no in (1, 2):
        row = exported_order(
            source_file="a", landed_at=datetime(2025, 5, row_no), row_no=row_no
        )
        write_parquet(
            landing / f"erp_exports.parquet/{row_no}.parquet", PACKED_ORDER, [row]
        )
    loader = Loader(open_landing(spark, str(landing)), warehouse)
    await_all([loader.start(ERP_LOAD, Schedule(max_files=1))])
    assert collect_sorted_tuples(warehouse.bronze("erp").read(), "row_no") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("job", [loads.pos_bronze_stream, loads.iot_documents_load])
def test_raw_and_packed_files_load_same_rows(spark, data_sets, landing, tmp_path, job):
    packed_dir = tmp_path / "packed"
    packed_dir.mkdir()
    for name, extension in (("pos_files", ".csv"), ("iot_files", ".json")):
        files_pdf = pq.read_table(data_sets["odd"] / f"{name}.parquet").to_pandas()
        files_pdf["source_file"] += extension
        files_pdf.to_parquet(packed_dir / f"{name}.parquet")
        for file in files_pdf.itertuples():
            write_text(landing / file.source_file, file.file_text)
    assert_same_rows(
        job(spark, str(landing)), run_sql_definition(job.__name__, packed_dir)
    )


def test_backfill_is_idempotent(spark, data_sets, warehouse):
    first_df, second_df = (
        loads.landing_backfill(spark, str(data_sets["odd"]), warehouse.path)
        for _ in range(2)
    )
    assert set(collect_sorted_tuples(first_df, "outcome")) == {
        ("loaded",),
        ("skipped",),
    }
    assert set(collect_sorted_tuples(second_df, "outcome", "rows_added")) == {
        ("skipped", 0)
    }
    assert_same_rows(
        *(df.select("source_file", "bronze_rows") for df in (first_df, second_df))
    )


def test_audit_reconciles_landing_folder_with_bronze(spark, landing, loader, warehouse):
    for name in ("loaded", "gone", "overwritten"):
        write_text(landing / f"pos/{name}.csv", build_csv_text(csv_line()))
    loader.run([POS_LOAD])
    write_text(landing / "pos/overwritten.csv", build_csv_text())
    (landing / "pos/gone.csv").rename(landing / "pos/not_loaded.csv")
    audit_df = quality.landing_load_audit(spark, warehouse.path, str(landing))
    statuses = ["gone", "loaded", "not_loaded", "overwritten"]
    assert collect_sorted_tuples(audit_df, "source_file", "status") == [
        (f"pos/{s}.csv", s) for s in statuses
    ]


def test_loads_all_files_except_in_progress_uploads(spark, landing, warehouse):
    file_names = [
        "B.CSV",
        "[1]{a,b}*.csv",
        "a.csv",
        "c.txt",
        "d",
        "day=1/e.csv",
        "f.tmp",
    ]
    for name in [*file_names, "g.BUSY"]:
        write_text(landing / "pos" / name, build_csv_text(csv_line(name[0])))
    landing_area = FolderLanding(spark, str(landing), upload_suffixes=[".busy"])
    Loader(landing_area, warehouse).run([POS_LOAD])
    expected = [(f"pos/{name}",) for name in file_names]
    assert (
        collect_sorted_tuples(warehouse.bronze("pos").read(), "source_file") == expected
    )
    assert collect_sorted_tuples(landing_area.file_names(POS_LOAD.feed)) == expected


def test_empty_and_corrupt_files_are_quarantined_without_blocking_load(
    spark, landing, warehouse
):
    write_parquet(landing / "parquet/good", ORDER_EXPORT, [exported_order()])
    valid_files = {
        "pos/good.gz": gzip.compress(
            build_csv_text(*map(csv_line, map(str, range(999)))).encode()
        ),
        "iot/good.gz": gzip.compress(json.dumps(sensor_event()).encode()),
        "parquet/good": (landing / "parquet/good").read_bytes(),
    }
    for name, content in valid_files.items():
        write_text(landing / name.replace("good", "empty"), "")
    initial_rejects = collect_sorted_tuples(
        loads.load_rejects(spark, str(landing), warehouse.path)
    )
    for name, content in valid_files.items():
        (landing / name).write_bytes(content)
        (landing / name.replace("good", "cut")).write_bytes(content[:-30])

    empty_rejects = [
        ("erp", "parquet/empty", 0, "bad_file"),
        ("iot", "iot/empty.gz", 0, "bad_json"),
    ]
    truncated_files = [
        ("erp", "parquet/cut"),
        ("iot", "iot/cut.gz"),
        ("pos", "pos/cut.gz"),
    ]
    assert initial_rejects == empty_rejects
    for _ in range(2):
        rejects = collect_sorted_tuples(
            loads.load_rejects(spark, str(landing), warehouse.path)
        )
        assert rejects == sorted(
            empty_rejects + [(*file, 0, "bad_file") for file in truncated_files]
        )
    assert [
        warehouse.bronze(feed).read().count() for feed in ("pos", "iot", "erp")
    ] == [999, 1, 1]


def test_order_columns_are_cast_from_varying_source_types(landing, loader, warehouse):
    native_row = {name: order()[name] for name in ORDER_FIELDS.names}
    string_schema = StructType.fromDDL(
        ", ".join(f"{name} string" for name in native_row)
    )
    string_row = {
        name: None if value is None else str(value)
        for name, value in native_row.items()
    }
    precise_row = native_row | {
        "order_date": timestamp_at_minute(0.00001),
        "total_cost": 0.1 + 0.2,
    }
    write_parquet(
        landing / "parquet/exported.parquet", ORDER_EXPORT, [exported_order()]
    )
    write_parquet(
        landing / "parquet/native.parquet", ORDER_FIELDS, [native_row, precise_row]
    )
    write_parquet(
        landing / "parquet/text.parquet",
        string_schema,
        [string_row, string_row | {"unit_cost": "dear"}],
    )
    loader.run([ERP_LOAD])
    assert_same_rows(
        warehouse.bronze("erp").read().select(*native_row),
        [precise_row, *[native_row] * 3],
    )
    assert read_quarantined_rows(warehouse, "erp") == [(2, "bad_value")]


def test_repacked_order_files_do_not_create_duplicates(
    spark, landing, warehouse, stop_before_write
):
    def write_packed_part(part_name: str, *row_numbers: int) -> None:
        file_metadata = {"source_file": "a", "landed_at": timestamp_at_minute(0)}
        rows = [
            exported_order("O" * 15 * (n % 2 + 1), row_no=n, **file_metadata)
            for n in row_numbers
        ]
        write_parquet(
            landing / f"erp_exports.parquet/{part_name}.parquet", PACKED_ORDER, rows
        )

    write_packed_part("first", 1, 2)
    loader = Loader(open_landing(spark, str(landing)), warehouse)
    loader.run([ERP_LOAD])
    write_packed_part("second", 1, 2, 3, 4)
    with stop_before_write("load_history/erp"):
        loader.run([ERP_LOAD])
    loader.run([ERP_LOAD])
    write_packed_part("third", 2, 6)
    report_df = loads.landing_backfill(spark, warehouse.path, landing_dir=str(landing))

    assert collect_sorted_tuples(report_df) == [("erp", "a", "skipped", 0, 2)]
    assert read_quarantined_rows(warehouse, "erp") == [(1, "too_long"), (3, "too_long")]
    history_df = warehouse.load_history("erp").read()
    assert collect_sorted_tuples(history_df, "rows_loaded", "rows_quarantined") == [
        (1, 1),
        (1, 1),
    ]


def test_valid_edge_case_json_loads_and_merges(
    spark, landing, loader, warehouse, configure
):
    configure({ALLOW_DUPLICATE_KEYS_CONF: "false"})
    fragments = {
        "deep": "[" * (MAX_DEPTH - 1) + "]" * (MAX_DEPTH - 1),
        "huge": '[1e999,"1e999",-2.5E-400]',
        "long": json.dumps("x" * 21_000_000),
        "too deep": "[" * 50_000 + "]" * 50_000,
        "twice": '1,"z":2',
    }
    for name, fragment in fragments.items():
        write_text(
            landing / f"iot/{name}.json",
            f'{json.dumps(sensor_event(name))[:-1]},"z":{fragment}}}',
        )
    loader.run([IOT_LOAD])

    payloads = dict(
        collect_sorted_tuples(warehouse.bronze("iot").read(), "event_id", "raw_payload")
    )
    assert all(
        payloads[name].endswith(f"{fragments[name]}}}")
        for name in ("deep", "huge", "long")
    )
    assert json.loads(payloads["twice"])["z"] == 2
    assert read_quarantined_rows(warehouse, "iot") == [(0, "beyond_limits")]
    assert merges.sensor_silver_merge(spark, warehouse.path).count() == 4
    assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"


@pytest.mark.parametrize("stopped_at", ["repairs", "bronze", "load_history"])
def test_quarantined_record_is_repaired_exactly_once(
    spark, landing, warehouse, stop_before_write, stopped_at
):
    def replay_quarantine() -> list[tuple]:
        return collect_sorted_tuples(
            loads.quarantine_replay(spark, str(landing), warehouse.path).drop("feed")
        )

    write_text(
        landing / "pos/a", build_csv_text(csv_line("T1"), "short", "short", "short")
    )
    candidates = [
        (2, csv_line("fine")),
        (3, " "),
        (3, csv_line("T2")),
        (3, csv_line("later")),
    ]
    candidates += [(4, "short"), (4, csv_line(quantity="many")), (4, None)]
    repairs = [
        (n, "pos", "pos/a", timestamp_at_minute(0), *candidate, None)
        for n, candidate in enumerate(candidates)
    ]
    write_parquet(landing / "quarantine_repairs.parquet", REPAIRS, repairs)
    loads.load_rejects(spark, str(landing), warehouse.path)
    with stop_before_write(f"{stopped_at}/pos"):
        replay_quarantine()

    for _ in range(2):
        assert replay_quarantine() == [
            ("pos/a", 3, "loaded", 2, None, 1, 9.0),
            ("pos/a", 4, "rejected", 5, "bad_value", 0, 0.0),
            ("pos/a", 5, "unrepaired", None, "field_count", 0, 0.0),
        ]
    assert loaded_ids(warehouse) == ["T1", "T2"]
    assert collect_sorted_tuples(
        warehouse.load_history("pos").read(), "rows_loaded"
    ) == [(1,), (1,)]
