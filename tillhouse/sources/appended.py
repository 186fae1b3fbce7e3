"""Append-only tables, such as those in the Bronze layer.

A table is the union of all its commits, so it needs no file manifest or stored schema. A reader's
offset is the last version it consumed. To add columns, open the table with the wider schema: the
new columns are null in older rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.sources.folders import Folder
from tillhouse.sources.versions import CommitProperties, VersionedTable, version_name

_EXTRACT = "extract"


class AppendTable(VersionedTable):
    def snapshot(self) -> AppendSnapshot:
        version = self.latest_version()
        return AppendSnapshot(self, version, self.note(version)["marks"])

    def create(self, extract: str | None = None) -> None:
        """Create the table if missing, optionally seeded with a Parquet extract read in place."""
        self.folder.make()
        if extract and (snapshot := self.snapshot()).version == 0:
            snapshot.commit(marks={_EXTRACT: Folder(self.spark, extract).path})

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def read_writes(
        self, after: int, up_to: int, extra_paths: Iterable[str] = ()
    ) -> DataFrame:
        """Read the versions in (`after`, `up_to`], plus any extract data in `extra_paths`."""
        names = map(version_name, range(after + 1, up_to + 1))
        return self.read_paths(
            [*extra_paths, *(f"{self.path}/{n}/rows" for n in names)], self.schema
        )

    def append(self, df: DataFrame) -> None:
        self.snapshot().commit(df)


@dataclass(frozen=True)
class AppendSnapshot:
    """An append-only table at a given version, used as the base for the next commit."""

    table: AppendTable
    version: int
    marks: dict[str, Any]

    @property
    def extract(self) -> str | None:
        """The path of the external Parquet extract that seeded this table, if any."""
        return self.marks.get(_EXTRACT)

    def read(self) -> DataFrame:
        return self.table.read_writes(0, self.version, filter(None, [self.extract]))

    def read_extract(self) -> DataFrame:
        return self.table.read_writes(0, 0, filter(None, [self.extract]))

    def commit(
        self, df: DataFrame | None = None, *, marks: CommitProperties = None
    ) -> None:
        table, version = self.table, self.version + 1
        staging_dir = table.new_draft(version)
        data_dir = Folder(table.spark, f"{table.path}/{staging_dir}/rows")
        if df is None:
            data_dir.make()
        else:
            df.select(table.schema.names).to(table.schema).write.parquet(data_dir.path)
        table.publish(staging_dir, version, marks={**self.marks, **(marks or {})})
