"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

The corpus is sharded so that identical substrings land in the same shard (see `stretches`). For
each shard, we build a suffix array and its Burrows-Wheeler transform (BWT). Longest common prefix
(LCP) lengths of adjacent suffixes are then computed in increasing order by a breadth-first backward
search that stops at the minimum match length. Adjacent suffixes whose LCP is still unresolved at
that point share a prefix of at least that length.

See Beller et al., "Computing the Longest Common Prefix Array Based on the Burrows-Wheeler
Transform" (2013), and Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import spans
from tillhouse.llm.frames import unique_column_name, text_bytes, with_struct_fields
from tillhouse.llm.stretches import (
    MAX_GROUP_SIZE,
    RepeatMatcher,
    RepeatedSpans,
    Shard,
    find_repeated_spans,
)
from tillhouse.llm.workers import apply_arrow_udf, iter_values

# Terminates each text in a shard. It is outside the byte range, so it cannot collide with data.
_SEPARATOR = 256


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every UTF-8 byte covered by a duplicate substring of at least `min_bytes` bytes.

    Adds `removed`, the maximal removed spans as `start` and `stop` byte offsets, and `kept`, the
    remaining bytes. `kept` is binary because a span may end inside a multi-byte character.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Every input row is returned. Duplicate rows count as
    additional occurrences, and ids are ignored. Nothing is removed from texts that are null, empty
    or shorter than `min_bytes`. `max_group` only tunes execution and does not affect the result.
    """
    spans_col = unique_column_name(docs, "repeats")
    annotated_df = spans.with_spans(
        docs, spans_col, find_repeated_spans(docs, _BwtMatcher(min_bytes), max_group)
    )
    result_schema = f"removed {spans.SPANS_TYPE}, kept binary"
    return with_struct_fields(
        annotated_df,
        apply_arrow_udf(_cut_out, result_schema, text_bytes(), F.col(spans_col)),
    ).drop(spans_col)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic text, sorted by at least the first `depth` symbols."""
    ranks, prefix_length = text, 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        keys = ranks
        ranks_per_key = max(2, (63 - len(text).bit_length()) // rank_bits)
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        order = _fast_argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        sorted_keys = keys[order]
        ranks = np.empty_like(keys)
        ranks[order] = np.cumsum(sorted_keys != np.roll(sorted_keys, 1))


def bounded_common_prefixes(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at `limit`.

    The result has a zero sentinel at each end. Suffixes that share a prefix form an interval, and
    prepending a symbol yields another interval. If its end boundary has not been visited yet, the
    suffixes on either side share exactly `length` symbols. Only those intervals are extended further.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.append(
        -1, np.where(is_same_symbol, symbol_order[:-1], -1)
    )
    next_occurrence[symbol_order] = np.append(
        np.where(is_same_symbol, symbol_order[1:], size), size
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, stops = np.array([0]), np.array([size])
    for length in range(limit):
        sizes = stops - starts
        rows = spans.expand_ranges(starts, sizes)
        # A symbol's first and last occurrences in an interval map to its new interval's bounds.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, sizes)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(stops, sizes)]
        # Intervals at the same depth are disjoint, so sorting aligns each start with its stop.
        starts = np.sort(lf_mapping[first_rows])
        stops = np.sort(lf_mapping[last_rows]) + 1
        is_unvisited = lcp[stops] == limit
        starts = starts[is_unvisited]
        stops = stops[is_unvisited]
        if not len(stops):
            break
        lcp[stops] = length
    return lcp


class _BwtMatcher(RepeatMatcher):
    def symbols(self, body: bytes) -> np.ndarray:
        return np.frombuffer(body, np.uint8)

    def excerpts(self, body: bytes, excerpt_spans: Sequence[spans.Span]) -> list[bytes]:
        return [body[start:stop] for start, stop in excerpt_spans]

    def repeats(self, shard: Shard) -> RepeatedSpans:
        sizes = np.array([len(body) + 1 for body in shard.bodies])
        ends = np.cumsum(sizes)
        text = self.symbols(b" ".join([*shard.bodies, b""])).astype(np.int64)
        text[ends - 1] = _SEPARATOR

        # A segment with multiple copies is a full duplicate. It is indexed only so that unique
        # segments can match against it.
        is_repeated = np.repeat(shard.copies > 1, sizes)
        is_indexed = np.repeat(
            np.isin(shard.anchors, shard.anchors[shard.copies == 1]), sizes
        )
        if is_indexed.any():
            is_repeated[
                np.flatnonzero(is_indexed)[self._repeat_starts(text[is_indexed])]
            ] = True
        is_repeated &= np.arange(len(text)) + self.window < np.repeat(ends, sizes)

        starts, stops = spans.find_true_runs(is_repeated)
        segment_indices = np.searchsorted(ends, starts, side="right")
        segment_offsets = (ends - sizes)[segment_indices]
        stops = stops + self.window - 1
        return RepeatedSpans(
            segment_indices,
            starts - segment_offsets,
            stops - segment_offsets,
            np.zeros_like(segment_indices),
        )

    def _repeat_starts(self, text: np.ndarray) -> np.ndarray:
        order = suffix_array(text, self.window)
        bwt = text[order - 1].astype(np.uint16)
        matches_previous = bounded_common_prefixes(bwt, self.window) == self.window
        return order[matches_previous[:-1] | matches_previous[1:]]


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by packing indices into the keys if they fit, as `np.sort` is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _cut_out(bodies: pa.Array, repeats: pa.Array) -> pa.Array:
    removed_spans = list(spans.merge_spans(repeats))
    remaining_bytes = pa.array(
        map(spans.without, iter_values(bodies), removed_spans),
        pa.binary(),
        size=len(bodies),
    )
    columns = [pa.array(removed_spans, spans.ARROW_SPANS_TYPE), remaining_bytes]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
