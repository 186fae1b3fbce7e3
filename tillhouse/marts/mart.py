"""The `Mart` definition and its full and incremental refresh strategies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.operators.differences import (
    GROUP_COLUMNS,
    GROUP_DAY_COLUMN,
    changed_groups,
    collect_distinct_days,
    with_group_columns,
)
from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import cached
from tillhouse.schemas import Feed
from tillhouse.sources.table import Day, Snapshot, Table
from tillhouse.sources.versions import CommitProperties
from tillhouse.warehouse import Warehouse

# Most marts have few rows per day, so finer partitions would add small files for little benefit.
_DAYS_PER_WEEK = 7

_INPUT_VERSIONS_KEY = "input_versions"


@dataclass(frozen=True)
class Mart:
    """A Gold table that `build` computes from Silver feeds or other marts.

    Setting `dated_by` to a column enables incremental refresh by day. Each day's output must then
    depend only on input rows from that day and the following `reach_days` days. Late-arriving data
    affects a few rows across many days, so two options further reduce recomputation:

    * If the mart has one input and `combine` can merge its partial aggregates, appended rows are
      merged in without rereading older input.
    * If `reach_days` is 0 and `grouped_by` lists SQL expressions that give the same values for
      output rows and their input rows, only the changed groups within each day are recomputed.
    """

    name: str
    inputs: tuple[Feed | Mart, ...]
    build: Callable[..., DataFrame]
    schema: StructType | None = None
    dated_by: str | None = None
    period_days: int = _DAYS_PER_WEEK
    reach_days: int = 0
    combine: Callable[[DataFrame], DataFrame] | None = None
    grouped_by: tuple[str, ...] = ()
    report_order: tuple[str, ...] = ()

    @property
    def feeds(self) -> set[Feed]:
        """The upstream feeds this mart depends on, directly or through other marts."""
        feed_sets = (
            source.feeds if isinstance(source, Mart) else {source}
            for source in self.inputs
        )
        return set().union(*feed_sets)

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(
            "gold", self.name, self.schema, self.dated_by, self.period_days
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.table(warehouse).read()

    def rebuild_from(self, warehouse: Warehouse, *inputs: DataFrame) -> DataFrame:
        """Rebuild the mart from the given DataFrames, overwrite its table and return the result."""
        self.table(warehouse).snapshot().replace(
            self.build(*inputs), {_INPUT_VERSIONS_KEY: None}
        )
        return self.read(warehouse)

    def refresh(self, warehouse: Warehouse, in_full: bool = False) -> None:
        """Refresh the table from its inputs, incrementally where possible unless `in_full` is set.

        The mart records the input versions it has processed, so refreshes are idempotent and safe
        to skip: the next one picks up all changes since those versions.
        """
        inputs = [
            _get_current_snapshot(warehouse, source, in_full) for source in self.inputs
        ]
        properties = {_INPUT_VERSIONS_KEY: [snapshot.version for snapshot in inputs]}
        target = self.table(warehouse).snapshot()
        processed_versions = None if in_full else target.marks.get(_INPUT_VERSIONS_KEY)
        if processed_versions == properties[_INPUT_VERSIONS_KEY]:
            return
        if processed_versions is None or self.dated_by is None:
            target.replace(
                self.build(*(snapshot.read() for snapshot in inputs)), properties
            )
            return

        previous_inputs = [
            current.table.snapshot(version)
            for current, version in zip(inputs, processed_versions, strict=True)
        ]
        if self.combine and not previous_inputs[0].folders_not_in(inputs[0]):
            self._fold_in(
                target,
                inputs[0].stored_rows(inputs[0].folders_not_in(previous_inputs[0])),
                properties,
            )
            return
        changes = map(
            partial(changed_groups, grouped_by=self.grouped_by), previous_inputs, inputs
        )
        recompute = self._redo_groups if self.grouped_by else self._redo_days
        recompute(target, reduce(DataFrame.union, changes), inputs, properties)

    def _fold_in(
        self, target: Snapshot, appended_df: DataFrame, properties: CommitProperties
    ) -> None:
        with cached(self.build(appended_df)) as incremental_df:
            days = collect_distinct_days(incremental_df, self.dated_by)
            merged_df = self.combine(target.read_days(days).unionByName(incremental_df))
            target.replace_days(days, merged_df, properties)

    def _redo_groups(
        self,
        target: Snapshot,
        changed_keys: DataFrame,
        inputs: Sequence[Snapshot],
        properties: CommitProperties,
    ) -> None:
        with cached(changed_keys):
            days = collect_distinct_days(changed_keys, GROUP_DAY_COLUMN)

            def join_changed_keys(snapshot: Snapshot, how: str) -> DataFrame:
                keyed_df = with_group_columns(
                    snapshot, snapshot.read_days(days), self.grouped_by
                )
                return join_per_key(keyed_df, changed_keys, GROUP_COLUMNS, how).drop(
                    *GROUP_COLUMNS
                )

            recomputed_df = self.build(
                *(join_changed_keys(snapshot, "left_semi") for snapshot in inputs)
            )
            target.replace_days(
                days,
                join_changed_keys(target, "left_anti").unionByName(recomputed_df),
                properties,
            )

    def _redo_days(
        self,
        target: Snapshot,
        changed_keys: DataFrame,
        inputs: Sequence[Snapshot],
        properties: CommitProperties,
    ) -> None:
        stale_days = _shift_days(
            collect_distinct_days(changed_keys, GROUP_DAY_COLUMN),
            range(-self.reach_days, 1),
        )
        input_days = _shift_days(stale_days, range(self.reach_days + 1))
        recomputed_df = self.build(
            *(snapshot.read_days(input_days) for snapshot in inputs)
        )
        target.replace_days(stale_days, recomputed_df, properties)


def _get_current_snapshot(
    warehouse: Warehouse, source: Feed | Mart, in_full: bool
) -> Snapshot:
    if isinstance(source, Feed):
        return warehouse.silver(source).snapshot()
    source.refresh(warehouse, in_full)
    return source.table(warehouse).snapshot()


def _shift_days(days: set[Day], offsets: range) -> set[Day]:
    return {None if day is None else day + offset for day in days for offset in offsets}
