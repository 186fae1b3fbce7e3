"""Shard a corpus so that identical windows always land in the same small index.

A *window* is a fixed number of consecutive symbols (bytes or words). Its *anchor* is the minimum
hash of the shorter n-grams inside it, so identical windows have the same anchor (Schleimer et al.,
"Winnowing", 2003). Adjacent windows usually share an anchor, and together form a *segment*.

1. Split each text into segments. Only their positions and hashes are shuffled.
2. Drop segments whose anchor occurs only once, since they cannot contain a repeat. Count and
   deduplicate identical segments, so indexing a million copies costs the same as indexing two.
3. Extract the remaining segments' text, shard it by anchor and search it with a `RepeatMatcher`.
4. Reprocess *skewed* anchors (`is_crowded`) using longer anchors. An anchor is skewed if it has too
   many distinct segments, such as a boilerplate line that appears in many contexts. The final
   anchor covers the whole window, so it cannot be skewed.

Segments are considered identical if both their anchor and a second 64-bit hash match.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.frames import DOC_JOIN_KEYS, stored, text_bytes, doc_join_key_columns
from tillhouse.llm.spans import Span, sliding_reduce
from tillhouse.llm.workers import Batches, iter_values, map_batches, slices_by_size
from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import cached, switched_on

# An anchor with more distinct segments than this is treated as skewed.
MAX_GROUP_SIZE = 256

# Sized so that a shard's index fits in one core's CPU cache.
_SHARD_BYTES = 1 << 18
_WINDOW_BATCH_SIZE = 1 << 15
_SLICE_BYTES = 1 << 22

# Cap the batch size: a task holds several copies of each batch, off-heap and in its Python worker.
_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(_SLICE_BYTES))

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEGMENT_KEYS = ["anchor", "digest"]
_WEIGHT_COLUMNS = ["copies", "owner"]


class Shard(NamedTuple):
    """Distinct segments, each with its anchor, occurrence count and owner (minimum document id)."""

    bodies: Sequence[bytes]
    anchors: np.ndarray
    copies: np.ndarray
    owners: np.ndarray


class RepeatedSpans(NamedTuple):
    """Repeated spans within a shard's segments.

    `stretch` is the segment's index in the shard. `owner` is the smallest id of the documents
    containing the span, or 0 if every occurrence counts as a repeat.
    """

    stretch: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    owner: np.ndarray


@dataclass(frozen=True)
class RepeatMatcher(ABC):
    """Base class for tokenising text into symbols and finding repeated windows within a shard."""

    window: int

    # Whether to keep a repeated span in the document with the smallest id.
    spares_owner: ClassVar[bool] = False

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window needs at least one symbol")

    @abstractmethod
    def symbols(self, body: bytes) -> np.ndarray:
        """Encode a text as one unsigned integer per symbol."""

    @abstractmethod
    def excerpts(self, body: bytes, ranges: Sequence[Span]) -> list[bytes]:
        """Extract the text for each range of symbols."""

    @abstractmethod
    def repeats(self, shard: Shard) -> RepeatedSpans:
        """Find the spans in a shard that are covered by repeated windows."""


def find_repeated_spans(
    docs: DataFrame, matcher: RepeatMatcher, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return the spans to remove (`DOC_JOIN_KEYS`, `start`, `stop`), at most one per segment."""
    texts = docs.select(
        *doc_join_key_columns(),
        F.lit(1).cast("long").alias("copies"),
        doc_join_key_columns()[0].alias("owner"),
        text_bytes().alias("body"),
    )
    window = matcher.window
    anchor_lengths = {max(1, window // 4), max(1, window - math.isqrt(window)), window}
    spans = F.col("spans")
    if matcher.spares_owner:
        spans = F.filter(spans, lambda span: span.owner < F.col("key_id"))
    span_cols = _to_absolute_offsets(F.array_min(spans.start), F.array_max(spans.stop))
    with switched_on(docs.sparkSession, *_ARROW_BATCH_CONF):
        occurrences = _find_segment_repeats(
            texts, matcher, sorted(anchor_lengths), max_group
        )
    return occurrences.filter(F.size(spans) > 0).select(*DOC_JOIN_KEYS, *span_cols)


def _find_segment_repeats(
    texts: DataFrame,
    matcher: RepeatMatcher,
    anchor_lengths: Sequence[int],
    max_group: int,
) -> DataFrame:
    """Find every occurrence of a segment that contains repeats.

    Returns the text's `DOC_JOIN_KEYS`, the segment's offset in that text (`origin`) and `spans`.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    # Most segments are filtered out immediately, so cache on executor disk instead of writing files.
    with cached(
        _extract_segments(texts, matcher, anchor_length), StorageLevel.DISK_ONLY
    ) as segments:
        # Materialise the cache, or both sides of the join would segment the same texts concurrently.
        segments.count()
        occurrences = stored(_filter_shared_anchors(segments))
    distinct = stored(
        _with_segment_text(
            _deduplicate_segments(occurrences, max_group), texts, matcher
        )
    )
    is_skewed = F.col("is_crowded") & F.lit(bool(remaining_lengths))
    matches = _match_by_shard(distinct.filter(~is_skewed), matcher)
    skewed = (
        distinct.filter(is_skewed)
        .select(*_SEGMENT_KEYS, *_WEIGHT_COLUMNS, "body")
        .toDF(*texts.columns)
    )
    if not skewed.isEmpty():
        skewed_matches = _find_segment_repeats(
            skewed, matcher, remaining_lengths, max_group
        ).select("*", F.inline("spans"))
        span_cols = _to_absolute_offsets(F.col("start"), F.col("stop"))
        matches = matches.union(
            skewed_matches.select(*DOC_JOIN_KEYS, *span_cols, "owner")
        )
    segment_offsets = occurrences.select(
        *DOC_JOIN_KEYS, *_SEGMENT_KEYS, F.col("start").alias("origin")
    )
    return segment_offsets.join(stored(_aggregate_spans(matches)), _SEGMENT_KEYS).drop(
        *_SEGMENT_KEYS
    )


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    """Aggregate to one row per segment, with one merged span per owner.

    Merging is safe because all windows in a segment overlap each other.
    """
    return (
        spans.groupBy(*_SEGMENT_KEYS, "owner")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(_SEGMENT_KEYS)
        .agg(F.collect_list(F.struct("start", "stop", "owner")).alias("spans"))
    )


def _to_absolute_offsets(start: Column, stop: Column) -> list[Column]:
    return [
        (F.col("origin") + start).alias("start"),
        (F.col("origin") + stop).alias("stop"),
    ]


def _extract_segments(
    texts: DataFrame, matcher: RepeatMatcher, anchor_length: int
) -> DataFrame:
    """Split texts into segments and return the position, anchor and digest of each."""
    passthrough_cols = [*DOC_JOIN_KEYS, *_WEIGHT_COLUMNS]
    segment_cols = ["start", "stop", *_SEGMENT_KEYS, "anchor_count"]

    def segment_batches(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            tables = [
                _split_into_segments(
                    matcher.symbols(body), matcher.window, anchor_length
                )
                for body in iter_values(batch["body"])
            ]
            row_indices = np.repeat(
                np.arange(len(tables)), [table.shape[1] for table in tables]
            )
            columns = [
                *batch.select(passthrough_cols).take(row_indices).columns,
                *np.hstack(tables),
            ]
            yield pa.record_batch(columns, names=[*passthrough_cols, *segment_cols])

    return map_batches(
        texts, segment_batches, _long_columns_ddl(*passthrough_cols, *segment_cols)
    )


def _split_into_segments(
    symbols: np.ndarray, window: int, anchor_length: int
) -> np.ndarray:
    """Return an array with one column per segment: start, stop, anchor, digest and anchor count."""
    ngrams_per_window = window - anchor_length + 1
    segments = []
    for offset in range(0, len(symbols) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = symbols[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
        hashes = (
            sliding_reduce(_combine_hashes, chunk.astype(np.uint64), anchor_length)
            * _HASH_MULTIPLIER
        )
        anchors = sliding_reduce(np.minimum, hashes, ngrams_per_window)
        boundaries = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()
        for run_start, run_stop in zip(
            [0, *boundaries], [*boundaries, len(anchors)], strict=True
        ):
            anchor = anchors[run_start]
            # Periodic text has the same anchor throughout, so cap the segment length.
            for start in range(run_start, run_stop, ngrams_per_window):
                last = min(start + ngrams_per_window, run_stop) - 1
                digest = xxh3_64_intdigest(chunk[start : last + window])
                count = np.count_nonzero(
                    hashes[start : last + ngrams_per_window] == anchor
                )
                segments.append(
                    (offset + start, offset + last + window, anchor, digest, count)
                )
    return np.array(segments, np.uint64).reshape(-1, 5).view(np.int64).T


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    occurrence_count = F.sum(F.col("copies") * F.col("anchor_count")).alias(
        "occurrences"
    )
    shared_anchors = (
        segments.groupBy("anchor").agg(occurrence_count).filter("occurrences > 1")
    )
    return join_per_key(
        segments.drop("anchor_count"), shared_anchors, ["anchor"], "left_semi"
    )


def _deduplicate_segments(occurrences: DataFrame, max_group: int) -> DataFrame:
    """Keep one occurrence per distinct segment, with its total count, owner and anchor skew flag."""
    distinct = occurrences.groupBy(_SEGMENT_KEYS).agg(
        F.sum("copies").alias("copies"),
        F.min("owner").alias("owner"),
        F.min(F.struct(*DOC_JOIN_KEYS, "start", "stop")).alias("place"),
    )
    skewed_anchors = (
        distinct.groupBy("anchor").count().filter(F.col("count") > max_group)
    )
    return join_per_key(distinct, skewed_anchors, ["anchor"]).select(
        "place.*",
        *_SEGMENT_KEYS,
        *_WEIGHT_COLUMNS,
        F.isnotnull("count").alias("is_crowded"),
    )


def _with_segment_text(
    segments: DataFrame, texts: DataFrame, matcher: RepeatMatcher
) -> DataFrame:
    """Extract each segment's text as `body`, processing each source text only once."""
    passthrough_cols = [*_SEGMENT_KEYS, *_WEIGHT_COLUMNS, "is_crowded"]
    segment_list = F.collect_list(F.struct("start", "stop", *passthrough_cols)).alias(
        "wanted"
    )
    bodies = texts.select(*DOC_JOIN_KEYS, "body").dropDuplicates(DOC_JOIN_KEYS)
    joined = bodies.join(
        segments.groupBy(DOC_JOIN_KEYS).agg(segment_list), DOC_JOIN_KEYS
    ).select("body", "wanted")

    def extract_excerpts(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            flattened = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            spans = np.column_stack([flattened["start"], flattened["stop"]])
            spans_per_text = np.split(
                spans, np.cumsum(batch["wanted"].value_lengths())[:-1]
            )
            excerpts = [
                excerpt
                for body, text_spans in zip(
                    iter_values(batch["body"]), spans_per_text, strict=True
                )
                for excerpt in matcher.excerpts(body, text_spans.tolist())
            ]
            yield flattened.select(passthrough_cols).append_column(
                "body", pa.array(excerpts, pa.binary())
            )

    schema = f"{_long_columns_ddl(*_SEGMENT_KEYS, *_WEIGHT_COLUMNS)}, is_crowded boolean, body binary"
    return map_batches(joined, extract_excerpts, schema)


def _match_by_shard(segments: DataFrame, matcher: RepeatMatcher) -> DataFrame:
    """Partition segments into shards by anchor and run the matcher on each shard."""
    names = [*_SEGMENT_KEYS, "start", "stop", "owner"]

    def search_shards(batches: Batches) -> Batches:
        for shard in _group_into_shards(batches):
            *numeric_cols, bodies = zip(*shard, strict=True)
            anchors, digests, copies, owners = np.array(numeric_cols, np.int64)
            segment_indices, *span_cols = matcher.repeats(
                Shard(bodies, anchors, copies, owners)
            )
            yield pa.record_batch(
                [anchors[segment_indices], digests[segment_indices], *span_cols],
                names=names,
            )

    by_anchor = segments.select(*_SEGMENT_KEYS, *_WEIGHT_COLUMNS, "body").repartition(
        "anchor"
    )
    return map_batches(
        by_anchor.sortWithinPartitions("anchor"),
        search_shards,
        _long_columns_ddl(*names),
    )


def _group_into_shards(batches: Batches) -> Iterator[list[tuple]]:
    """Group rows sorted by anchor into shards, keeping each anchor's rows in the same shard."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    shard, shard_bytes = [], 0
    for _, group in groupby(rows, itemgetter(0)):
        for row in group:
            shard.append(row)
            shard_bytes += len(row[-1])
        if shard_bytes >= _SHARD_BYTES:
            yield shard
            shard, shard_bytes = [], 0
    if shard:
        yield shard


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices_by_size(batch["body"], _SLICE_BYTES)
        )


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)
