"""End-to-end CLI tests using real files in a landing directory."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    change_record,
    change_schema,
    build_csv_text,
    csv_line,
    sensor_event,
    exported_order,
    sale,
    write_parquet,
    write_text,
)
from tests.comparing import collect_sorted_tuples
from tillhouse.cli import main
from tillhouse.plans.catalogue import JOBS
from tillhouse.schemas import ORDER_EXPORT, POS


@pytest.fixture
def command(spark, capsys):
    """Run a CLI command and return its stdout."""

    def run(*arguments: object) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run


@pytest.fixture
def result_of(spark, command, tmp_path_factory):
    def run(*arguments: object) -> list[tuple]:
        output = tmp_path_factory.mktemp("output") / "rows"
        command(*arguments, "--output", output)
        return collect_sorted_tuples(spark.read.parquet(str(output)))

    return run


def test_warehouse_lifecycle(command, result_of, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    sales_query = "SELECT transaction_id FROM silver_pos"

    # Only the POS feed has data on the first run.
    write_text(landing_dir / "pos/a.csv", build_csv_text(csv_line("T1"), "short"))
    command("run", landing_dir, warehouse_dir)
    assert result_of("sql", warehouse_dir, sales_query) == [("T1",)]

    write_text(
        landing_dir / "pos/b.csv", build_csv_text(csv_line("T2"), csv_line("T3"))
    )
    write_text(landing_dir / "iot/a.json", json.dumps([sensor_event()]))
    write_parquet(landing_dir / "parquet/a.parquet", ORDER_EXPORT, [exported_order()])
    command("run", landing_dir, warehouse_dir)
    command("check", warehouse_dir)
    assert result_of(
        "sql", warehouse_dir, "SELECT gross_profit_margin FROM gold_gross_margin"
    ) == [(15.0,)]
    assert result_of("job", "transaction_key_audit", warehouse_dir) == [(3, 3, 3, 0)]

    deletion = [change_record(1, "delete", sale("T2"))]
    write_parquet(tmp_path / "pos_changes.parquet", change_schema(POS), deletion)
    preview = result_of(
        "job", "pos_change_preview", warehouse_dir, "--changes-dir", tmp_path
    )
    assert preview == [(1, "T2", "DELETE", False, "deleted", 1)]
    command("apply-changes", warehouse_dir, "pos", tmp_path)
    assert (
        len(
            result_of(
                "job", "pos_change_merge", warehouse_dir, "--changes-dir", tmp_path
            )
        )
        == 2
    )
    with pytest.raises(SystemExit, match="control totals differ"):
        command("check", warehouse_dir)

    command("compact", warehouse_dir)
    assert command("unused", warehouse_dir) == ""
    unused_dirs = command("unused", warehouse_dir, "--keep-days", 0).splitlines()
    assert any("silver/pos" in folder for folder in unused_dirs)
    for index, folder in enumerate(unused_dirs):
        Path(folder.removeprefix("file:")).rename(tmp_path / f"archived {index}")
    assert result_of("sql", warehouse_dir, sales_query) == [("T1",), ("T3",)]

    command("rebuild", warehouse_dir, "pos")
    assert result_of("sql", warehouse_dir, sales_query) == [("T1",), ("T2",), ("T3",)]
    command("apply-changes", warehouse_dir, "pos", tmp_path)
    assert result_of("sql", warehouse_dir, sales_query) == [("T1",), ("T3",)]


def test_lists_all_jobs_with_descriptions(command):
    lines = command("jobs").splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_invalid_arguments_exit_with_error_message(command, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        command("merge-backlog", tmp_path, "pos")
    with pytest.raises(SystemExit, match="takes no export_dir"):
        command("job", "kpi_totals", tmp_path, "--export-dir", tmp_path)
    with pytest.raises(SystemExit, match="no landing area"):
        command("run", tmp_path / "mistyped", tmp_path / "warehouse")
