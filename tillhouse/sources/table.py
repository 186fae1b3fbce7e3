"""Versioned tables that support overwrites, such as those in the Silver and Gold layers.

Data files are immutable. Each commit's manifest lists the directories that make up that version:
one per period partition, plus one per write since that partition was last compacted. Nothing is
ever deleted; `unused_folders` lists the directories that can be vacuumed.
"""

from __future__ import annotations

import dataclasses
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import datetime
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.periods import day_of
from tillhouse.runtime import switched_on
from tillhouse.sources.folders import Folder, escape_glob
from tillhouse.sources.versions import (
    STAGING_PREFIX,
    CommitProperties,
    VersionedTable,
    version_in,
    version_name,
)

# Streaming jobs compact a partition after this many writes: one day on the two-minute schedule.
COMPACT_AFTER = 720

# On a partition rewrite, files below this size are merged with the new rows instead of copied.
SMALL_FILE_BYTES = 512 << 10

# Each copy task reads only a few files. Keeping a writer open per partition avoids a sort.
_MAX_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "64")

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Predicates pushed down to Parquet never match the dates skipped by the Gregorian cutover.
_GREGORIAN_CUTOVER_GAP = range(-141_437, -141_427)

# Days since 1970-01-01, or None for a null date. Python dates would overflow near the minimum and
# maximum dates, which devices with unset clocks often report.
Day = int | None


class Table(VersionedTable):
    """A versioned table, optionally partitioned on `dated_by` into periods of `period_days` days.

    Passing `revise` enables merge-on-read: the table also accepts small revision rows that update
    existing rows from the same day, and readers apply them with `revise` until the partition is
    compacted. If `schema` is omitted, it is inferred from the latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        dated_by: str | None = None,
        period_days: int = 1,
        revise: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.dated_by = dated_by
        self.period_days = period_days
        self.revise = revise

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version` (default: latest). Version 0 precedes the first write."""
        version = self.latest_version() if version is None else version
        manifest = self.note(version)
        folders, revised = (
            tuple(manifest.get(key, ())) for key in ("folders", "revised")
        )
        return Snapshot(self, version, folders, revised, manifest["marks"])

    def create(self) -> None:
        self.folder.make()

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def append(self, rows: DataFrame) -> None:
        self.snapshot().commit(rows)

    def replace(self, rows: DataFrame | None) -> None:
        self.snapshot().replace(rows)

    def compact(self, least_writes: int = 2) -> None:
        """Compact partitions with at least `least_writes` writes or fragmented for as many commits.

        The age check also covers inactive partitions, so old ones end up with one directory each.
        """
        snapshot = self.snapshot()
        periods = snapshot.scattered_periods(least_writes)
        if to_compact := [
            folder for folder in snapshot.folders if _parse_period(folder) in periods
        ]:
            unmerged_periods = tuple(
                period for period in snapshot.revised if period not in periods
            )
            rows = snapshot.revised_rows(to_compact)
            dataclasses.replace(snapshot, revised=unmerged_periods).commit(
                rows, dropping=to_compact
            )

    def compact_if_due(self) -> None:
        self.compact(COMPACT_AFTER)

    def unused_folders(self, since: datetime) -> list[str]:
        """List superseded data and abandoned writes not used by any version from `since` onward."""
        versions = range(1, self.latest_version() + 1)
        cutoff_version = bisect_right(
            versions,
            since.timestamp(),
            key=lambda version: self.note(version)["published_at"],
        )
        referenced_folders = set(self.snapshot(cutoff_version).folders)
        data_folders = self.folder.glob("v*/*/{rows,period=*}")
        return sorted(
            f"{self.path}/{folder}"
            for folder in (*data_folders, *self.folder.glob(f"{STAGING_PREFIX}*"))
            if version_in(folder) <= cutoff_version and folder not in referenced_folders
        )


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """A table version: its data `folders`, `revised` partitions and commit properties (`marks`)."""

    table: Table
    version: int
    folders: tuple[str, ...]
    revised: tuple[str, ...]
    marks: Mapping[str, Any]

    @cached_property
    def schema(self) -> StructType:
        table = self.table
        if table.schema is None and not self.folders:
            raise FileNotFoundError(f"{table.path} has not been built yet")
        if table.schema is None:
            return table.spark.read.parquet(
                escape_glob(f"{table.path}/{self.folders[-1]}")
            ).schema
        return table.schema

    def folders_not_in(self, other: Snapshot) -> set[str]:
        return set(self.folders).difference(other.folders)

    def scattered_periods(self, threshold: int) -> set[str]:
        """Find partitions with at least `threshold` writes or a second write that many commits old."""
        versions_by_period = defaultdict(list)
        for folder in self.folders:
            versions_by_period[_parse_period(folder)].append(version_in(folder))
        return {
            period
            for period, versions in versions_by_period.items()
            if len(versions) + (period in self.revised) >= threshold
            or (len(versions) > 1 and self.version - versions[1] >= threshold)
        }

    def emptied(self) -> Snapshot:
        """Return an empty copy of this snapshot. Committing to it overwrites the whole table."""
        return dataclasses.replace(self, folders=(), revised=())

    def read(self) -> DataFrame:
        return self.revised_rows(self.folders)

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the rows for the given days, pruning all other partitions."""
        return self.revised_rows(self._folders_of(days), self._falls_on(days))

    def revised_rows(
        self, folders: Collection[str], condition: Column | str = "true"
    ) -> DataFrame:
        """Read whole partitions or days. Only partitions with revisions incur the merge cost."""
        revised = {
            folder for folder in folders if _parse_period(folder) in self.revised
        }
        rows = self.stored_rows(
            folder for folder in folders if folder not in revised
        ).filter(condition)
        if not revised:
            return rows
        return rows.union(
            self.table.revise(self.stored_rows(revised).filter(condition))
        )

    def stored_rows(self, folders: Iterable[str]) -> DataFrame:
        """Read the given directories as stored, leaving any revisions as separate rows."""
        return self.table.read_paths(
            (f"{self.table.path}/{folder}" for folder in folders), self.schema
        )

    def stored_rows_with_folder(self) -> DataFrame:
        """Return `stored_rows` with each row's source `folder`. The table must not be empty."""
        folder = F.regexp_extract("_metadata.file_path", r"/(v\d+/\d+/[^/]+)/[^/]+$", 1)
        return self.stored_rows(self.folders).withColumn("folder", folder)

    def commit(
        self,
        rows: DataFrame | None = None,
        *,
        dropping: Collection[str] = (),
        keeping: DataFrame | None = None,
        revising: Collection[str] = (),
        marks: CommitProperties = None,
    ) -> None:
        """Commit the next version, adding `rows` and removing the directories in `dropping`.

        `keeping` holds the `stored_rows` from the dropped directories to retain alongside `rows`.
        `revising` lists the directories whose rows are updated by revisions in `rows`.
        """
        table, version = self.table, self.version + 1
        staging_dir = table.new_draft(version)
        folders = set(self.folders).difference(dropping)
        if keeping is not None and dropping:
            remaining_df = self._copy_large_files(
                keeping, f"{table.path}/{staging_dir}"
            )
            rows = (
                remaining_df
                if rows is None
                else remaining_df.unionByName(rows.select(remaining_df.columns))
            )
        if rows is not None:
            if table.schema is not None:
                rows = rows.select(table.schema.names).to(table.schema)
            subdirs = self._write(
                rows, f"{table.path}/{staging_dir}", is_all=not folders
            )
            folders.update(f"{version_name(version)}/{subdir}" for subdir in subdirs)
        table.publish(
            staging_dir,
            version,
            folders=sorted(folders),
            revised=sorted({*self.revised, *map(_parse_period, revising)}),
            marks={**self.marks, **(marks or {})},
        )

    def replace(self, rows: DataFrame | None, marks: CommitProperties = None) -> None:
        """Commit a version that overwrites the table with `rows`."""
        self.emptied().commit(rows, marks=marks)

    def replace_days(
        self, days: Collection[Day], rows: DataFrame, marks: CommitProperties = None
    ) -> None:
        """Overwrite `days` with the matching `rows`. Days with no matching rows are cleared."""
        folders = self._folders_of(days)
        day_filter = self._falls_on(days)
        rows = rows.filter(day_filter)
        if self.table.period_days > 1:
            rows = rows.unionByName(
                self.revised_rows(folders, ~F.coalesce(day_filter, F.lit(False)))
            )
        self.commit(rows, dropping=folders, marks=marks)

    def _copy_large_files(self, stored_df: DataFrame, path: str) -> DataFrame:
        """Copy rows from large files to `path` without a shuffle, and return the remaining rows."""
        if not self.table.dated_by:
            return stored_df
        is_large = F.col("_metadata.file_size") >= SMALL_FILE_BYTES
        if not (large_files_df := stored_df.filter(is_large)).isEmpty():
            with switched_on(stored_df.sparkSession, *_MAX_WRITERS_CONF):
                self._with_period(large_files_df).write.partitionBy("period").parquet(
                    path
                )
        return stored_df.filter(~is_large)

    def _with_period(self, rows: DataFrame) -> DataFrame:
        day = day_of(self.table.dated_by)
        period_days = F.lit(self.table.period_days)
        return rows.withColumn(
            "period", F.date_sub(day, F.pmod(F.unix_date(day), period_days))
        )

    def _write(self, rows: DataFrame, path: str, is_all: bool) -> list[str]:
        """Write `rows` under `path` and return the names of the output subdirectories."""
        table = self.table
        if table.dated_by:
            # Rebalancing keeps the file count low and splits skewed partitions across tasks.
            # Sorting by day lets single-day reads skip the other days' row groups.
            rebalanced_df = self._with_period(rows).hint("rebalance", "period")
            sorted_df = rebalanced_df.sortWithinPartitions(
                "period", day_of(table.dated_by)
            )
            sorted_df.write.partitionBy("period").parquet(path, mode="append")
            if (
                partition_dirs := Folder(table.spark, path).glob("period=*")
            ) or not is_all:
                return partition_dirs
            # Write an empty file to preserve the schema of an empty table.
            rows = rows.limit(0)
        rows.write.parquet(f"{path}/rows")
        return ["rows"]

    def _falls_on(self, days: Collection[Day]) -> Column:
        """Build a predicate on the date itself, so Parquet can skip the other days' row groups."""
        date_expr = f"date({self.table.dated_by})"
        conditions = [f"{date_expr} IS NULL" if None in days else "false"]
        if date_values := [
            f"date_from_unix_date({day})" for day in days if day is not None
        ]:
            conditions.append(f"{date_expr} IN ({', '.join(date_values)})")
        conditions += [
            f"unix_date({date_expr}) = {day}"
            for day in _GREGORIAN_CUTOVER_GAP
            if day in days
        ]
        return F.expr(" OR ".join(conditions))

    def _folders_of(self, days: Collection[Day]) -> list[str]:
        periods = {_format_period(day, self.table.period_days) for day in days}
        return [folder for folder in self.folders if _parse_period(folder) in periods]


def _format_period(day: Day, period_days: int) -> str:
    return (
        _NULL_PARTITION
        if day is None
        else str(np.datetime64(day - day % period_days, "D"))
    )


def _parse_period(folder: str) -> str:
    return folder.partition("/period=")[2]
