"""Utilities for spans: half-open ranges of positions in a text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import DOC_JOIN_KEYS, with_lookup_column

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: long, stop: long>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def with_spans(docs: DataFrame, col_name: str, spans: DataFrame) -> DataFrame:
    """Add a column containing each document's sorted, distinct spans.

    The array size is bounded by the document's length, however many duplicates the document has.
    """
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "stop")))
    return with_lookup_column(
        docs,
        col_name,
        spans.groupBy(DOC_JOIN_KEYS).agg(sorted_spans.alias("spans")),
        F.col("spans"),
    )


def merge_spans(span_lists: pa.ListArray) -> Iterator[list[Span]]:
    """Merge overlapping or adjacent spans in each sorted list. A null list is treated as empty."""
    starts, stops = (
        field.to_numpy().tolist() for field in span_lists.flatten().flatten()
    )
    offset = 0
    for size in span_lists.value_lengths().fill_null(0).to_numpy().tolist():
        merged: list[Span] = []
        for i in range(offset, offset + size):
            if merged and starts[i] <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], stops[i]))
            else:
                merged.append((starts[i], stops[i]))
        offset += size
        yield merged


def without(body: bytes, runs: Iterable[Span]) -> bytes:
    """Return `body` with the byte ranges in `runs` removed. They must be sorted and disjoint."""
    parts, cursor = [], 0
    for start, stop in runs:
        parts.append(body[cursor:start])
        cursor = stop
    return b"".join([*parts, body[cursor:]])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand each range into its indices and concatenate the results."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. Combined ranges may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
