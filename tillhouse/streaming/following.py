"""Streams that consume each Bronze row exactly once, and access to their backlog.

A stream watches the metadata files of recent Bronze commits rather than the data files. The last
consumed version is committed together with the output rows. As a result, a trigger never lists all
of Bronze, and each micro-batch is a regular Parquet scan that benefits from column pruning.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.appended import AppendTable
from tillhouse.sources.folders import (
    ALL_FILES_OPTIONS,
    uri_to_path,
    escape_glob,
    read_file_stream,
)
from tillhouse.sources.table import Snapshot, Table
from tillhouse.sources.versions import CommitProperties, version_in
from tillhouse.streaming.runner import (
    MicroBatch,
    Schedule,
    get_consumed_files,
    start_stream,
)

# Commits the next version of a table from new Bronze rows, with the given commit properties.
BatchConsumer = Callable[[Snapshot, DataFrame, CommitProperties], None]

_CONSUMED_BRONZE_VERSION_KEY = "bronze_writes"

# The index of an adopted extract among a stream's sources.
_EXTRACT_SOURCE_INDEX = 1


def start_bronze_consumer(
    bronze: AppendTable,
    target: Table,
    consumer: BatchConsumer,
    schedule: Schedule,
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start the stream into `target`. `after_batch` also runs after a replayed micro-batch."""

    def process_batch(batch: MicroBatch) -> None:
        snapshot = target.snapshot()
        if not batch.is_in(snapshot):
            # Collects one row per file in the micro-batch, no more than the checkpoint lists.
            files = batch.rows.collect()
            consumed_version = _get_consumed_version(snapshot)
            latest_version = max(
                [
                    consumed_version,
                    *(version_in(file.path) for file in files if file.is_note),
                ]
            )
            new_rows = bronze.read_writes(
                consumed_version,
                latest_version,
                (f.path for f in files if not f.is_note),
            )
            consumer(
                snapshot,
                new_rows,
                batch.marks | {_CONSUMED_BRONZE_VERSION_KEY: latest_version},
            )
        target.compact_if_due()
        after_batch()

    spark = bronze.spark
    metadata_glob = bronze.notes_from(_get_consumed_version(target.snapshot()) + 1)
    source = read_file_stream(spark, metadata_glob, schedule.note_options()).withColumn(
        "is_note", F.lit(True)
    )
    if extract := bronze.snapshot().extract:
        # A file stream can read a single file only if its path is a glob.
        extract_glob = "{}/{{{}}}".format(*escape_glob(extract).rsplit("/", 1))
        extract_files = read_file_stream(
            spark, extract_glob, ALL_FILES_OPTIONS | schedule.source_options(spark)
        )
        source = source.union(extract_files.withColumn("is_note", F.lit(False)))
    return start_stream(
        source.select("path", "is_note"), target, process_batch, schedule
    )


def get_unconsumed_rows(bronze: AppendTable, target: Table) -> DataFrame:
    """Return the Bronze rows not yet consumed into `target`, without advancing the offset."""
    target_snapshot = target.snapshot()
    bronze_snapshot = bronze.snapshot()
    appended_rows = bronze.read_writes(
        _get_consumed_version(target_snapshot), bronze_snapshot.version
    )
    if not bronze_snapshot.extract:
        return appended_rows
    consumed_files = get_consumed_files(target_snapshot, _EXTRACT_SOURCE_INDEX).select(
        uri_to_path("path").alias("file")
    )
    extract_rows = bronze_snapshot.read_extract().withColumn(
        "file", uri_to_path("_metadata.file_path")
    )
    return appended_rows.union(
        extract_rows.join(consumed_files, "file", "left_anti").select(
            appended_rows.columns
        )
    )


def _get_consumed_version(snapshot: Snapshot) -> int:
    return snapshot.marks.get(_CONSUMED_BRONZE_VERSION_KEY, 0)
