"""Streaming query lifecycle management and idempotent micro-batch processing."""

import json
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.periods import BATCH_SECONDS
from tillhouse.sources.appended import AppendSnapshot, AppendTable
from tillhouse.sources.folders import escape_glob
from tillhouse.sources.table import Snapshot, Table
from tillhouse.sources.versions import VersionedTable

_PROGRESS_KEY = "stream"
_BASE_VERSION_KEY = "writes_before"
_CHECKPOINT_DIR = "_checkpoint"

# The schema of a file source's checkpoint log, which has one entry per consumed file.
_SOURCE_LOG_SCHEMA = "path string, timestamp long, batchId long"


@dataclass(frozen=True)
class Schedule:
    """A stream's trigger and rate limits: run at an interval, or once over all available data.

    A backlog is split into micro-batches, which bounds how much is cached and how much a restart
    reprocesses. A batch has `max_files` files if set, or else about `bytes_per_core` per core.
    Bronze consumers read whole commits, which the load has already sized, up to `max_writes` per
    batch.
    """

    every_seconds: float | None = None
    max_files: int | None = None
    bytes_per_core: int | None = 256 << 20
    max_writes: int | None = 30

    def note_options(self) -> dict[str, Any]:
        return {"maxFilesPerTrigger": self.max_writes} if self.max_writes else {}

    def source_options(self, spark: SparkSession) -> dict[str, Any]:
        if self.max_files:
            return {"maxFilesPerTrigger": self.max_files}
        if self.bytes_per_core:
            cores = spark.sparkContext.defaultParallelism
            return {"maxBytesPerTrigger": cores * self.bytes_per_core}
        return {}

    @property
    def trigger(self) -> dict[str, Any]:
        if self.every_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.every_seconds} seconds"}


ONCE = Schedule()
IN_ONE_BATCH = Schedule(bytes_per_core=None, max_writes=None)
EVERY_TWO_MINUTES = Schedule(every_seconds=BATCH_SECONDS)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, which Spark replays with the same batch ID if processing is interrupted."""

    rows: DataFrame
    stream_id: str
    number: int
    target: VersionedTable

    def files(self) -> DataFrame:
        """Return the `path` and `timestamp` of this batch's files, including those with no rows."""
        return _read_source_log(self.target, 0, self.number - 1, self.number)

    @property
    def marks(self) -> dict[str, Any]:
        """The commit properties that let `is_in` detect that this batch was committed."""
        return {_PROGRESS_KEY: [self.stream_id, self.number]}

    def is_in(self, snapshot: Snapshot | AppendSnapshot) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        stream_id, last_batch_id = snapshot.marks.get(
            _PROGRESS_KEY, (self.stream_id, -1)
        )
        if stream_id != self.stream_id:
            raise RuntimeError(
                f"{snapshot.table.path} was filled from a checkpoint that is gone; "
                "going on would repeat its rows"
            )
        return last_batch_id >= self.number

    def append_once(self, table: Table | AppendTable, df: DataFrame) -> None:
        snapshot = table.snapshot()
        if not self.is_in(snapshot):
            snapshot.commit(
                df, marks=self.marks | {_BASE_VERSION_KEY: snapshot.version}
            )

    def rows_before(self, table: AppendTable) -> DataFrame:
        """Read the table as it was before this micro-batch, even if an earlier attempt appended."""
        snapshot = table.snapshot()
        if self.is_in(snapshot):
            snapshot = replace(snapshot, version=snapshot.marks[_BASE_VERSION_KEY])
        return snapshot.read()


def start_stream(
    source: DataFrame,
    target: VersionedTable,
    batch_handler: Callable[[MicroBatch], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the single stream that writes to `target`. Stop the query to suspend it, and call this
    again to resume from the checkpoint in the table's directory."""
    sc = source.sparkSession.sparkContext

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            MicroBatch(
                batch_df, sc.getLocalProperty("sql.streaming.queryId"), batch_id, target
            )
        )

    return (
        source.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{target.path}/{_CHECKPOINT_DIR}")
        .trigger(**schedule.trigger)
        .start()
    )


def has_streamed(snapshot: Snapshot) -> bool:
    return _PROGRESS_KEY in snapshot.marks


def get_consumed_files(snapshot: Snapshot, source_index: int) -> DataFrame:
    """Return the `path` of every file the table has consumed from the given stream source."""
    _, last_batch_id = snapshot.marks.get(_PROGRESS_KEY, (None, -1))
    return _read_source_log(snapshot.table, source_index, -1, last_batch_id)


def _read_source_log(
    target: VersionedTable, source_index: int, after_batch_id: int, last_batch_id: int
) -> DataFrame:
    """Read the checkpoint's file entries for batches in (`after_batch_id`, `last_batch_id`]."""

    def read_log_offset(batch_id: int) -> int:
        if batch_id < 0:
            return -1
        _, _, *offsets = target.folder.read_text(
            f"{_CHECKPOINT_DIR}/offsets/{batch_id}"
        ).splitlines()
        return (
            -1
            if offsets[source_index] == "-"
            else json.loads(offsets[source_index])["logOffset"]
        )

    start_offset = read_log_offset(after_batch_id) + 1
    end_offset = read_log_offset(last_batch_id)
    file_glob = (
        f"{{{','.join(f'{n},{n}.compact' for n in range(start_offset, end_offset + 1))}}}"
        if start_offset
        else "*"
    )
    log_paths = [
        f"{escape_glob(target.path)}/{_CHECKPOINT_DIR}/sources/{source_index}/{file_glob}"
    ] * (start_offset <= end_offset)
    log_entries = target.spark.read.schema(_SOURCE_LOG_SCHEMA).json(log_paths)
    return log_entries.filter(
        F.col("batchId").between(start_offset, end_offset)
    ).distinct()


def start_all(queries: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Collect the streams that a generator starts. If one fails to start, stop the earlier ones."""
    with ExitStack() as cleanup_stack:
        started = []
        for query in queries:
            cleanup_stack.callback(query.stop)
            started.append(query)
        cleanup_stack.pop_all()
    return started


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all streams to terminate. If one fails or the wait is interrupted, stop the rest."""
    running = start_all(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
