"""Exactly-once ingestion of landed files into Bronze.

A load appends to three tables: accepted records go to Bronze, rejected ones to the quarantine, and
one row per file to the load history. The one-time load and the continuous load are the same stream
on different schedules, so neither reloads a file that the other has processed.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.documents import ALLOW_DUPLICATE_KEYS_CONF
from tillhouse.functions.periods import BATCH_SECONDS, batch_number
from tillhouse.runtime import cached
from tillhouse.schemas import ERP, IOT, POS, Feed
from tillhouse.sources import order_exports, sensor_json, till_csv
from tillhouse.sources.landing import Landing
from tillhouse.sources.records import is_accepted, is_rejected
from tillhouse.streaming.runner import (
    ONCE,
    MicroBatch,
    Schedule,
    await_all,
    start_stream,
)
from tillhouse.warehouse import DOCUMENTS_TABLE, Warehouse

_ADOPTED_FILES_LISTED_KEY = "adopted_files_listed"


class RejectedRecordError(ValueError):
    """Raised when a strict load encounters an invalid record."""


@dataclass(frozen=True)
class LoadSpec:
    """The target Bronze table, source feed and parser of a load."""

    table: str
    feed: Feed
    parse: Callable[[DataFrame], DataFrame]


POS_LOAD = LoadSpec(POS.name, POS, till_csv.parse_lines)
DOCUMENTS_LOAD = LoadSpec(DOCUMENTS_TABLE, IOT, sensor_json.parse_files)
IOT_LOAD = LoadSpec(IOT.name, IOT, sensor_json.parse_events)
ERP_LOAD = LoadSpec(ERP.name, ERP, order_exports.parse_orders)
FEED_LOADS = {spec.feed: spec for spec in (POS_LOAD, IOT_LOAD, ERP_LOAD)}
ALL_LOADS = (POS_LOAD, DOCUMENTS_LOAD, IOT_LOAD, ERP_LOAD)


@dataclass(frozen=True)
class Loader:
    """Loads one landing area into one warehouse.

    Rows are stamped with the load time. With `replay`, they get their file's landing time instead,
    so a backfill reproduces the batches of a load that ran without lag.
    If landing times overlap an adopted extract, all times are shifted forward by whole batches.
    A `strict` loader fails on a bad record, before writing, instead of quarantining it.

    Further rows of a packed order file are normally treated as its continuation, and are loaded if
    their row number is new. With `whole_files`, a file name known at startup is skipped entirely.
    """

    landing: Landing
    warehouse: Warehouse
    replay: bool = False
    strict: bool = False
    whole_files: bool = False

    def run(self, specs: Iterable[LoadSpec]) -> None:
        """Load all landed data that has not been processed yet, then return."""
        await_all(self.start(spec) for spec in specs)

    def start(self, spec: LoadSpec, schedule: Schedule = ONCE) -> StreamingQuery:
        """Start a stream that loads existing and new files from the landing area."""
        initial_history = self.known_files(spec)
        load_time = self._load_time(spec)
        return start_stream(
            self.landing.watch(
                spec.feed, schedule.source_options(self.warehouse.spark)
            ),
            self.warehouse.bronze(spec.table),
            lambda batch: self._load_batch(spec, batch, initial_history, load_time),
            schedule,
        )

    def known_files(self, spec: LoadSpec) -> DataFrame:
        """Return the load history, backfilling it from any adopted extract on first use."""
        bronze = self.warehouse.bronze(spec.table).snapshot()
        history = self.warehouse.load_history(spec.table)
        snapshot = history.snapshot()
        if bronze.extract and _ADOPTED_FILES_LISTED_KEY not in snapshot.marks:
            files = (
                bronze.read_extract()
                .groupBy("source_file")
                .agg(
                    F.max(spec.feed.load_time).alias("loaded_at"),
                    F.count("*").alias("rows_loaded"),
                )
            )
            snapshot.commit(
                files.to(snapshot.schema), marks={_ADOPTED_FILES_LISTED_KEY: True}
            )
        return history.read()

    def _load_batch(
        self,
        spec: LoadSpec,
        batch: MicroBatch,
        initial_history: DataFrame,
        load_time: Column,
    ) -> None:
        history = self.warehouse.load_history(spec.table)
        if batch.is_in(history.snapshot()):
            return
        # Each stream has its own session, so this does not affect the caller's configuration.
        batch.rows.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
        unprocessed = self._unseen(spec, batch, initial_history)
        records = spec.parse(unprocessed).withColumn("loaded_at", load_time)
        with cached(records):
            rejected = records.filter(is_rejected()).withColumnRenamed(
                "outcome", "reason"
            )
            if self.strict:
                _raise_if_rejected(rejected)
            accepted = records.filter(is_accepted()).withColumnRenamed(
                "loaded_at", spec.feed.load_time
            )
            batch.append_once(self.warehouse.bronze(spec.table), accepted)
            # Without rebalancing, every task would write a small file for its few rejected records.
            batch.append_once(
                self.warehouse.quarantine(spec.table), rejected.hint("rebalance")
            )
            # Write the history last, because a file listed there is never reprocessed.
            batch.append_once(history, _build_load_history(records))
        history.compact_if_due()

    def _load_time(self, spec: LoadSpec) -> Column:
        if not self.replay:
            return F.localtimestamp()
        bronze = self.warehouse.bronze(spec.table).snapshot()
        overlap_batches = 0
        if bronze.extract:
            last_extract_batch = (
                bronze.read_extract()
                .agg(F.max(batch_number(spec.feed.load_time)))
                .scalar()
            )
            first_landed_batch = self.landing.landing_times(spec.feed).agg(
                F.min(batch_number("landed_at"))
            )
            overlap_batches = first_landed_batch.select(
                F.greatest(last_extract_batch + 1 - first_landed_batch[0], F.lit(0))
            ).first()[0]
        return F.col("landed_at") + F.expr(
            f"INTERVAL '{overlap_batches * BATCH_SECONDS}' SECOND"
        )

    def _unseen(
        self, spec: LoadSpec, batch: MicroBatch, initial_history: DataFrame
    ) -> DataFrame:
        """Exclude processed files by name, ignoring content, or processed rows of split files."""
        landed = self.landing.unpack(spec.feed, batch.rows, batch.files)
        history = self.known_files(spec)
        if not self.landing.splits_files(spec.feed):
            return landed.join(history, "source_file", "left_anti")
        # Files adopted with an extract have no landing time, and are always complete.
        complete_files = (
            initial_history
            if self.whole_files
            else history.filter(F.isnull("landed_at"))
        )
        landed = landed.join(complete_files, "source_file", "left_anti")
        resumed_files = history.join(landed, "source_file", "left_semi")
        if resumed_files.isEmpty():
            return landed
        join_keys = ["source_file", "row_no"]
        loaded_keys = batch.rows_before(self.warehouse.bronze(spec.table)).select(
            join_keys
        )
        rejected = batch.rows_before(self.warehouse.quarantine(spec.table))
        processed_keys = loaded_keys.union(rejected.select("source_file", "record_no"))
        return landed.join(
            processed_keys.join(resumed_files, "source_file", "left_semi"),
            join_keys,
            "left_anti",
        )


def _build_load_history(records: DataFrame) -> DataFrame:
    return records.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.max("loaded_at").alias("loaded_at"),
        F.count_if(is_accepted()).alias("rows_loaded"),
        F.count_if(is_rejected()).alias("rows_quarantined"),
    )


def _raise_if_rejected(rejected: DataFrame) -> None:
    if record := rejected.select("source_file", "record_no", "reason").first():
        raise RejectedRecordError(
            f"{record.source_file}, record {record.record_no}: {record.reason}"
        )
