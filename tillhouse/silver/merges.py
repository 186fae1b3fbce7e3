"""Scheduled, manual and CDC merges into the Silver tables."""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.periods import MANUAL_BATCH, batch_number
from tillhouse.operators.joins import join_per_key
from tillhouse.operators.keyed_writes import (
    Upsert,
    insert_if_absent,
    insert_first_batches,
    rewrite_folders,
)
from tillhouse.runtime import cached, repartition_to_cores
from tillhouse.schemas import ERP, IOT, POS, Feed
from tillhouse.silver import orders, readings, sales
from tillhouse.silver.changes import as_inserts
from tillhouse.sources.appended import AppendSnapshot, AppendTable
from tillhouse.sources.table import Snapshot, Table
from tillhouse.sources.versions import CommitProperties

_CHANGE_BATCHES_KEY = "change_batches"


class LateChangeError(ValueError):
    """Raised when a change arrives after a newer change for the same key has been applied."""


@dataclass(frozen=True)
class MergeRules:
    """Rules for transforming a feed's Bronze rows into Silver rows with schema `columns`.

    `prepare` applies row-level transformations, `merge_all` also resolves redelivered keys, and
    `apply_changes` applies prepared changes to Silver rows. Without `upsert`, redeliveries are
    ignored.
    """

    columns: StructType
    prepare: Callable[[DataFrame], DataFrame]
    merge_all: Callable[[DataFrame], DataFrame]
    apply_changes: Callable[[DataFrame, DataFrame], DataFrame]
    upsert: Upsert | None = None
    costly_to_prepare: bool = False


MERGE_RULES = {
    POS: MergeRules(
        schemas.SALES,
        sales.clean_sales,
        lambda bronze: sales.drop_redelivered_sales(sales.clean_sales(bronze)),
        sales.apply_sale_changes,
    ),
    IOT: MergeRules(
        schemas.READINGS,
        lambda events: readings.flatten_events(repartition_to_cores(events)),
        readings.first_readings,
        readings.apply_reading_changes,
        costly_to_prepare=True,
    ),
    ERP: MergeRules(
        schemas.ORDERS,
        orders.with_version,
        lambda bronze: orders.settle_orders(orders.with_version(bronze)),
        orders.apply_order_changes,
        Upsert(
            ERP.key,
            "batch_no",
            settle=orders.settle_orders,
            condense=orders.latest_versions,
        ),
    ),
}


def build_merge_source(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Build the source for scheduled merges: prepared Bronze rows with their `batch_no`."""
    return _prepare(feed, bronze, batch_number(feed.load_time))


def build_silver_view(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Return the rows that scheduled merges would produce from `bronze`, without writing them."""
    batches = _with_merge_metadata(bronze, batch_number(feed.load_time))
    return select_business_columns(feed, MERGE_RULES[feed].merge_all(batches))


def select_business_columns(feed: Feed, silver: DataFrame) -> DataFrame:
    """Return Silver rows without the merge metadata columns."""
    return silver.select(MERGE_RULES[feed].columns.names)


def merge_scheduled(
    silver: Snapshot, feed: Feed, bronze: DataFrame, marks: CommitProperties = None
) -> None:
    """Merge new Bronze rows in two-minute batches based on their load time.

    The result does not depend on how Bronze is split across calls, or on the order of the calls.
    """
    rules = MERGE_RULES[feed]
    source = build_merge_source(feed, bronze).select(feed.silver.names)
    # Keys are needed before the write. An initial load gets them from a separate column-pruned
    # scan, which is cheaper than caching that many rows. Incremental batches read Bronze once.
    with cached(source) if silver.folders or rules.costly_to_prepare else nullcontext():
        if rules.upsert:
            rules.upsert.apply(silver, source, marks)
        else:
            insert_first_batches(silver, source, feed.key, marks)


def merge_backlog(
    silver: Snapshot, feed: Feed, bronze: DataFrame, marks: CommitProperties = None
) -> None:
    """Merge Bronze rows as a single batch, so a new key delivered twice is inserted twice."""
    if MERGE_RULES[feed].upsert:
        _apply_changes(
            silver, feed, as_inserts(bronze).withColumn("change_id", F.lit(0)), marks
        )
    else:
        insert_if_absent(
            silver, _prepare(feed, bronze, F.lit(MANUAL_BATCH)), feed.key, marks
        )


def refill(
    silver: Snapshot, feed: Feed, bronze: DataFrame, marks: CommitProperties = None
) -> None:
    """Fully refresh Silver with a single merge of `bronze` and reset the CDC batch offset."""
    merge_backlog(
        silver.emptied(), feed, bronze, {**(marks or {}), _CHANGE_BATCHES_KEY: 0}
    )


def open_change_log(silver: Table, feed: Feed) -> AppendTable:
    """Open a table's full change log: one commit per batch, late changes flagged `is_overtaken`."""
    schema = StructType([*schemas.CHANGE_COLUMNS, *feed.bronze]).add(
        "is_overtaken", "boolean"
    )
    return AppendTable(silver.spark, f"{silver.path}/changes", schema)


def merge_changes(silver: Table, feed: Feed, changes: DataFrame) -> None:
    """Apply changes with previously unseen ids as one batch, regardless of input order.

    The batch is logged first, and its number is committed with the Silver rows. Reruns are
    therefore idempotent, and all earlier batches are replayed after a `refill`.

    A late-arriving change would overwrite a newer change for the same key, so it is logged but not
    applied. LateChangeError is raised once, after the other changes have been committed.
    """
    change_log = open_change_log(silver, feed)
    log_snapshot = change_log.snapshot()
    with cached(_find_new_changes(log_snapshot, feed, changes)) as new_changes:
        new_count, late_count = new_changes.agg(
            F.count("*"), F.count_if("is_overtaken")
        ).first()
        if new_count:
            log_snapshot.commit(new_changes)
    start_offset = silver.snapshot().marks.get(_CHANGE_BATCHES_KEY, 0)
    for offset in range(start_offset, change_log.latest_version()):
        batch = change_log.read_writes(offset, offset + 1).filter("NOT is_overtaken")
        _apply_changes(
            silver.snapshot(), feed, batch, {_CHANGE_BATCHES_KEY: offset + 1}
        )
    if late_count:
        raise LateChangeError(
            f"{late_count} overtaken changes were left out; see {change_log.path}"
        )


def _find_new_changes(
    log_snapshot: AppendSnapshot, feed: Feed, changes: DataFrame
) -> DataFrame:
    logged = log_snapshot.read()
    latest = (
        logged.dropna(subset=feed.key)
        .groupBy(feed.key)
        .agg(F.max("change_id").alias("latest"))
    )
    new = join_per_key(
        changes.join(logged, "change_id", "left_anti"), latest, [feed.key]
    )
    return new.withColumn(
        "is_overtaken", (F.col("change_id") < F.col("latest")).eqNullSafe(True)
    )


def _apply_changes(
    silver: Snapshot, feed: Feed, changes: DataFrame, marks: CommitProperties
) -> None:
    rules = MERGE_RULES[feed]
    source = _prepare(feed, changes, F.lit(MANUAL_BATCH))
    rewrite_folders(
        silver,
        changes,
        feed.key,
        lambda target: rules.apply_changes(target, source),
        marks,
    )


def _prepare(feed: Feed, bronze: DataFrame, batch_no: Column) -> DataFrame:
    return MERGE_RULES[feed].prepare(_with_merge_metadata(bronze, batch_no))


def _with_merge_metadata(bronze: DataFrame, batch_no: Column) -> DataFrame:
    metadata = {
        "batch_no": batch_no.cast("bigint"),
        "processing_time": F.localtimestamp(),
    }
    return bronze.withColumns(metadata)
