"""Keyed inserts and upserts into a large table, at a cost proportional to the batch size.

Only the table's key column is scanned, and only within the batch's key range, so Parquet statistics
can be used to skip row groups. Only folder names and Bloom filters of bounded size are collected to
the driver. Inserts and upserts are append-only unless rows arrive out of order.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.periods import day_of
from tillhouse.operators.batches import (
    get_batch_ranges,
    filter_redelivered_keys,
    drop_later_batches,
)
from tillhouse.operators.joins import join_per_key
from tillhouse.operators.merge import find_unmatched
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.runtime import cached
from tillhouse.sources.table import Snapshot
from tillhouse.sources.versions import CommitProperties

Rewrite = Callable[[DataFrame], DataFrame]


def insert_if_absent(
    snapshot: Snapshot, df: DataFrame, key: str, properties: CommitProperties = None
) -> None:
    """Append the rows whose key is null or not in the table yet."""
    if not snapshot.folders:
        snapshot.commit(df, marks=properties)
        return
    with cached(_distinct_keys(df, key)) as incoming_keys:
        snapshot.commit(
            find_unmatched(
                df, _find_stored_matches(snapshot, incoming_keys, key), [key]
            ),
            marks=properties,
        )


def insert_first_batches(
    snapshot: Snapshot, df: DataFrame, key: str, properties: CommitProperties = None
) -> None:
    """Store only the rows from each key's lowest `batch_no`, regardless of arrival order.

    Rows from a later batch than the stored one are ignored and rows from the same batch are added,
    so this is normally append-only. A late-arriving earlier batch replaces the stored rows.
    """
    if not snapshot.folders:
        with cached(filter_redelivered_keys(get_batch_ranges(df, key))) as batch_ranges:
            # Populate the cache so Spark knows this side is small and can join without a shuffle.
            batch_ranges.count()
            snapshot.commit(
                _filter_first_deliveries(df, batch_ranges, key), marks=properties
            )
        return
    with cached(get_batch_ranges(df, key)) as batch_ranges:
        matches = _find_stored_matches(snapshot, batch_ranges, key).select(
            *batch_ranges.columns, "batch_no", "folder"
        )
        with cached(matches.distinct()) as stored_keys:
            stored_ranges = stored_keys.select(
                key, F.col("batch_no").alias("first_batch"), "last_batch"
            )
            output = _filter_first_deliveries(
                df, batch_ranges.unionByName(stored_ranges), key
            )
            superseded = stored_keys.filter(F.col("first_batch") < F.col("batch_no"))
            if folders := _collect_folders(superseded):
                unaffected = find_unmatched(
                    snapshot.stored_rows(folders), superseded, [key]
                )
                output = output.unionByName(unaffected)
            snapshot.commit(output, dropping=folders, marks=properties)


@dataclass(frozen=True)
class Upsert:
    """Upserts rows into a table that supports `revise`. A key's lowest-`rank` rows are its base rows.

    `settle` merges all rows of each key into the final table rows, and `condense` reduces later
    rows to one revision per key. A revision is appended under the date of the rows it updates, so
    each day can be read independently. Stored rows are rewritten only when an incoming row does not
    rank after the base rows.
    """

    key: str
    rank: str
    settle: Rewrite
    condense: Rewrite

    def apply(
        self, snapshot: Snapshot, df: DataFrame, properties: CommitProperties = None
    ) -> None:
        if not snapshot.folders:
            snapshot.commit(self.settle(df), marks=properties)
            return
        keys = [self.key]
        date_col = snapshot.table.dated_by
        incoming_ranks = (
            df.dropna(subset=keys).groupBy(keys).agg(F.min(self.rank).alias("offered"))
        )
        with cached(incoming_ranks), cached(
            self._places(snapshot, incoming_ranks)
        ) as locations:
            affected_folders = (
                locations.select("folder", "is_later").distinct().collect()
            )
            revision_days = locations.filter("is_later").select(*keys, "day").distinct()
            revisions = join_per_key(revision_days, self.condense(df), keys, "inner")
            output = revisions.withColumn(
                date_col, F.col("day").cast("timestamp_ntz")
            ).drop("day")
            rows_to_merge = find_unmatched(df, revision_days, keys)
            if folders_to_rewrite := [
                folder for folder, is_later in affected_folders if not is_later
            ]:
                stored = snapshot.stored_rows(folders_to_rewrite)
                out_of_order_keys = locations.filter("NOT is_later").select(keys)
                rows_to_merge = rows_to_merge.unionByName(
                    join_per_key(stored, out_of_order_keys, keys, "left_semi")
                )
                output = output.unionByName(
                    find_unmatched(stored, out_of_order_keys, keys)
                )
            snapshot.commit(
                output.unionByName(self.settle(rows_to_merge)),
                dropping=folders_to_rewrite,
                revising=[folder for folder, is_later in affected_folders if is_later],
                marks=properties,
            )

    def _places(self, snapshot: Snapshot, incoming_ranks: DataFrame) -> DataFrame:
        """Find each `folder` and `day` storing an incoming key, and whether its new rank `is_later`."""
        base_rank = F.min("held").over(Window.partitionBy(self.key))
        return (
            _find_stored_matches(snapshot, incoming_ranks, self.key)
            .groupBy(
                self.key,
                "offered",
                "folder",
                day_of(snapshot.table.dated_by).alias("day"),
            )
            .agg(F.min(self.rank).alias("held"))
            .withColumn("is_later", F.col("offered") > base_rank)
        )


def rewrite_folders(
    snapshot: Snapshot,
    batch: DataFrame,
    key: str,
    rewrite: Rewrite,
    properties: CommitProperties = None,
) -> None:
    """Replace the folders that share a key with `batch` by applying `rewrite` to their rows.

    `rewrite` must leave rows with other keys unchanged, and most of those bypass it. They are split
    off with a Bloom filter, because a second join on the same key would prevent skew handling.
    """
    if not snapshot.folders:
        snapshot.commit(rewrite(snapshot.stored_rows([])), marks=properties)
        return
    with cached(_distinct_keys(batch, key)) as incoming_keys:
        folders = _collect_folders(_find_stored_matches(snapshot, incoming_keys, key))
        candidates, unaffected = split_by_bloom_filter(
            snapshot.stored_rows(folders), incoming_keys, key
        )
        snapshot.commit(
            rewrite(candidates), dropping=folders, keeping=unaffected, marks=properties
        )


def _filter_first_deliveries(
    df: DataFrame, batch_ranges: DataFrame, key: str
) -> DataFrame:
    """Apply `drop_later_batches` to possibly redelivered rows only. `batch_ranges` must be cached."""
    candidates, unaffected = split_by_bloom_filter(
        df, filter_redelivered_keys(batch_ranges), key
    )
    return unaffected.unionByName(drop_later_batches(candidates, batch_ranges, key))


def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).filter(F.isnotnull(key)).distinct()


def _find_stored_matches(
    snapshot: Snapshot, incoming_keys: DataFrame, key: str
) -> DataFrame:
    """Join the stored rows, with their folder, to the cached `incoming_keys`.

    Computing the key range populates the cache, so Spark plans the join with the batch's actual size.
    """
    min_key, max_key = incoming_keys.agg(F.min(key), F.max(key)).first()
    in_range = snapshot.stored_rows_with_folder().filter(
        F.col(key).between(min_key, max_key)
    )
    candidates, _ = split_by_bloom_filter(in_range, incoming_keys, key)
    return join_per_key(candidates, incoming_keys, [key], "inner")


def _collect_folders(matches: DataFrame) -> list[str]:
    return [row.folder for row in matches.select("folder").distinct().collect()]
