"""Test that table writes are atomic and avoid unnecessary rewrites."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import day, create_df, write_parquet
from tests.comparing import collect_sorted_tuples
from tillhouse.sources.appended import AppendTable
from tillhouse.sources.folders import Folder
from tillhouse.sources.table import Table
from tillhouse.sources.versions import STAGING_PREFIX, version_in

TABLE_SCHEMA = StructType().add("id", "integer").add("day", "date")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, TABLE_SCHEMA, pairs)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "plain table"), TABLE_SCHEMA)


@pytest.fixture
def weekly(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "weekly"), TABLE_SCHEMA, dated_by="day", period_days=7
    )


def ids(source) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_tuples(source.read(), "id")]


def days(*dates: date) -> set[int]:
    return {(date_value - date(1970, 1, 1)).days for date_value in dates}


def test_append_replace_and_truncate(table, rows):
    assert ids(table) == []
    table.append(rows((1, None)))
    table.append(rows((2, None)))
    assert ids(table) == [1, 2]
    table.replace(table.read().withColumn("id", F.col("id") * 10))
    assert ids(table) == [10, 20]
    table.replace(None)
    assert ids(table) == []
    assert table.read().schema == TABLE_SCHEMA


def test_failed_write_preserves_rows_and_commit_metadata(spark, table, rows):
    table.snapshot().commit(rows((1, None)), marks={"step": 1})
    failing_df = (
        spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull()).to(TABLE_SCHEMA)
    )
    with pytest.raises(SparkRuntimeException):
        table.snapshot().replace(failing_df, {"step": 2})
    assert ids(table) == [1]
    assert table.snapshot().marks == {"step": 1}


def test_conflicting_commit_fails(table, rows):
    first, second = table.snapshot(), table.snapshot()
    first.commit(rows((1, None)))
    with pytest.raises(FileExistsError):
        second.commit(rows((2, None)))
    assert ids(table) == [1]


def test_conflicting_commit_fails_after_passing_existence_check(
    table, rows, monkeypatch
):
    first, second = table.snapshot(), table.snapshot()
    first.commit(rows((1, None)))
    original_has = Folder.has
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        # Simulate a race: the second writer checks for the version just before the first commits it.
        patch.setattr(
            Folder,
            "has",
            lambda folder, name: STAGING_PREFIX in name and original_has(folder, name),
        )
        second.commit(rows((2, None)))
    assert ids(table) == [1]


def test_snapshot_resolves_latest_version(table):
    for version in range(19):
        snapshot = table.snapshot()
        assert snapshot.version == version
        snapshot.commit()


def test_adding_columns_does_not_rewrite_files(spark, rows, tmp_path):
    original_table = AppendTable(spark, str(tmp_path), TABLE_SCHEMA)
    original_table.append(rows((1, None)))
    evolved_table = AppendTable(
        spark, str(tmp_path), StructType([*TABLE_SCHEMA]).add("note", "string")
    )
    assert evolved_table.read().inputFiles() == original_table.read().inputFiles()
    evolved_table.append(rows((2, None)).withColumn("note", F.lit("new")))
    assert collect_sorted_tuples(evolved_table.read()) == [
        (1, None, None),
        (2, None, "new"),
    ]


def test_append_metadata_excludes_earlier_commits(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), TABLE_SCHEMA)
    for row_id in range(3):
        table.append(rows((row_id, None)))
    assert table.note(3) | {"published_at": 0} == {"published_at": 0, "marks": {}}
    assert collect_sorted_tuples(table.read_writes(1, 2), "id") == [(1,)]


def test_commit_listing_skips_earlier_blocks_of_1000_versions(spark, table):
    versions = [1, 8_999, 9_000, 9_500, 10_000, 20_001, 9_000_000]
    for version in versions:
        table.publish(table.new_draft(version), version)
    listed_files = spark.read.text(table.notes_from(9_400)).inputFiles()
    assert sorted(map(version_in, listed_files)) == versions[2:]


def test_replace_days_preserves_other_days(weekly, rows):
    weekly.append(rows((1, day(0)), (2, day(1)), (3, day(2)), (4, day(30)), (5, None)))
    unaffected_files = weekly.snapshot().read_days(days(day(30))).inputFiles()
    weekly.snapshot().replace_days(
        days(day(0), day(1)) | {None}, rows((6, day(0)), (7, day(2)))
    )
    assert ids(weekly) == [3, 4, 6]
    assert weekly.snapshot().read_days(days(day(30))).inputFiles() == unaffected_files


def test_read_days_handles_boundary_dates(weekly, rows):
    dates = [
        date.min,
        date(1582, 10, 5),
        date(1582, 10, 14),
        date(1970, 1, 1),
        date.max,
    ]
    weekly.append(rows(*enumerate(dates)))
    for date_value in dates:
        assert collect_sorted_tuples(
            weekly.snapshot().read_days(days(date_value)), "day"
        ) == [(date_value,)]


def test_inactive_partition_is_eventually_compacted(weekly, rows):
    folder_counts = []
    for row_id, day_offset in enumerate([0, 0, 30, 60, 90, 120]):
        weekly.append(rows((row_id, day(day_offset))))
        weekly.compact(least_writes=3)
        folder_counts.append(len(weekly.snapshot().folders))
    assert folder_counts == [1, 2, 3, 4, 4, 5]
    assert ids(weekly) == [0, 1, 2, 3, 4, 5]


def test_compaction_leaves_one_folder_per_partition(weekly, rows):
    weekly.append(rows((1, day(0)), (2, day(30))))
    weekly.append(rows((3, day(1)), (4, None)))
    weekly.compact()
    assert ids(weekly) == [1, 2, 3, 4]
    assert len(weekly.snapshot().folders) == 3


def test_existing_extract_is_read_in_place_without_modification(spark, rows, tmp_path):
    extract_path = tmp_path / "existing.parquet"
    write_parquet(extract_path, TABLE_SCHEMA, [{"id": 1}])
    original_bytes = extract_path.read_bytes()
    table = AppendTable(spark, str(tmp_path / "table"), TABLE_SCHEMA)
    table.create(extract=str(extract_path))
    table.append(rows((2, None)))
    assert ids(table) == [1, 2]
    assert extract_path.read_bytes() == original_bytes


def test_snapshot_is_isolated_from_later_overwrite(table, rows):
    table.append(rows((1, None)))
    snapshot = table.snapshot()
    table.replace(rows((2, None)))
    assert (ids(snapshot), ids(table)) == ([1], [2])


def test_folder_is_unused_when_no_retained_version_references_it(weekly, rows):
    def list_unused_prefixes(since: datetime) -> list[str]:
        return [Path(path).name[:17] for path in weekly.unused_folders(since)]

    stale_snapshot = weekly.snapshot()
    weekly.append(rows((1, day(3)), (2, day(30))))
    before_replace_ts = datetime.now()
    weekly.snapshot().replace_days(days(day(3)), rows((3, day(3))))
    assert list_unused_prefixes(before_replace_ts) == []

    with pytest.raises(FileExistsError):
        stale_snapshot.commit()
    assert list_unused_prefixes(datetime.now()) == [
        "_draft-v0000000-0",
        "period=2025-03-06",
    ]
    assert "v0000000/001/" in weekly.unused_folders(datetime.now())[1]
