"""Passage-level deduplication: remove long passages that also occur in an earlier document.

The corpus is sharded so that identical word windows land in the same shard (see `stretches`).
Within each shard, repeated windows are verified word by word, merged into passages and compiled
into an Aho-Corasick automaton, which then locates every occurrence. Each document segment is routed
only to the automaton that can match it, so the cost does not grow with the number of shards and no
automaton is ever broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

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

# Each word is encoded as one character for the automaton. Starting here leaves about a million
# code points and avoids the surrogate range.
_BASE_CODE_POINT = 0x10000

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation. Adds `n_words`;
    `removed`, the merged removed spans as `start` and `stop` word indices; and `kept`, the text
    without those words and their trailing whitespace. A text with no removals is preserved exactly.

    All input rows are returned. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching. Null and empty texts, and texts shorter than
    `min_words`, have nothing removed. `max_group` affects performance only, not the result.
    """
    repeated_spans = find_repeated_spans(
        docs.filter(F.isnotnull("doc_id")), _PhraseMatcher(min_words), max_group
    )
    spans_col = unique_column_name(docs, "repeats")
    annotated = spans.with_spans(docs, spans_col, repeated_spans)
    schema = f"n_words long, removed {spans.SPANS_TYPE}, kept binary"
    cleaned = with_struct_fields(
        annotated, apply_arrow_udf(_cut_out, schema, text_bytes(), F.col(spans_col))
    )
    return cleaned.drop(spans_col).withColumn("kept", F.col("kept").cast("string"))


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Apply `remove_repeated_passages` to `text` and drop rows whose words are all removed.

    The output has the same columns as the input. Columns in `derived` are recomputed for each
    modified text. Rows with no removals, including those with null text, are returned unchanged.
    """
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    has_removals = F.size("removed") > 0
    is_fully_removed = F.exists(
        "removed", lambda span: span.stop - span.start == F.col("n_words")
    )
    row = F.col("row")
    for name, derive in {"text": lambda text: text, **(derived or {})}.items():
        if name in docs.columns:
            recomputed = derive(F.col("kept")).cast(docs.schema[name].dataType)
            original = F.col("text") if name == "text" else F.col("row")[name]
            row = row.withField(
                name, F.when(has_removals, recomputed).otherwise(original)
            )
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", row_without_text), min_words
    )
    return cleaned.filter(~is_fully_removed).select(row.alias("row")).select("row.*")


class _PhraseMatcher(RepeatMatcher):
    spares_owner = True

    def symbols(self, body: bytes) -> np.ndarray:
        words = body.split()
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def excerpts(self, body: bytes, ranges: Sequence[spans.Span]) -> list[bytes]:
        words = body.split()
        return [b" ".join(words[start:stop]) for start, stop in ranges]

    def repeats(self, shard: Shard) -> RepeatedSpans:
        bodies, _, copies, owners = shard
        # The trailing space ends each segment with an empty sentinel word that no passage contains.
        words = pc.split_pattern(
            pa.array([body + b" " for body in bodies], pa.large_binary()), " "
        )
        sizes = words.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        codes = _dictionary_encode(words.flatten())
        encoded_text = (
            (codes + _BASE_CODE_POINT).astype("<u4").tobytes().decode("utf-32-le")
        )

        is_valid_start = np.arange(len(codes)) + self.window < np.repeat(ends, sizes)
        automaton = ahocorasick.Automaton()
        for start, stop in self._recurring_passages(
            codes, np.repeat(copies, sizes) * is_valid_start
        ):
            automaton.add_word(encoded_text[start:stop], (start, stop - start))
        if not len(automaton):
            return RepeatedSpans(*np.empty((4, 0), np.int64))
        automaton.make_automaton()

        matches = [
            (last + 1, *passage) for last, passage in automaton.iter(encoded_text)
        ]
        stops, passage_ids, lengths = np.array(matches, np.int64).T
        segment_indices = np.searchsorted(ends, stops)
        min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, passage_ids, owners[segment_indices])
        stops = stops - (ends - sizes)[segment_indices]
        return RepeatedSpans(
            segment_indices, stops - lengths, stops, min_doc_ids[passage_ids]
        )

    def _recurring_passages(
        self, codes: np.ndarray, weights: np.ndarray
    ) -> list[spans.Span]:
        """Return one span for each maximal chain of repeated windows that always co-occur."""
        window_ids = spans.sliding_reduce(_encode_pairs, codes, self.window)
        is_repeated = (
            np.bincount(window_ids, weights[: len(window_ids)])[window_ids] > 1
        )
        counts = _frequencies(window_ids)
        pair_counts = _frequencies(_encode_pairs(window_ids[:-1], window_ids[1:]))
        is_chained = (
            is_repeated[:-1]
            & is_repeated[1:]
            & (pair_counts == counts[:-1])
            & (pair_counts == counts[1:])
        )
        starts = np.flatnonzero(is_repeated & ~np.append(False, is_chained))
        stops = (
            np.flatnonzero(is_repeated & ~np.append(is_chained, False)) + self.window
        )
        _, unique_indices = np.unique(window_ids[starts], return_index=True)
        return list(
            zip(
                starts[unique_indices].tolist(),
                stops[unique_indices].tolist(),
                strict=True,
            )
        )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dictionary_encode(pa.array(left << 32 | right))


def _frequencies(codes: np.ndarray) -> np.ndarray:
    return np.bincount(codes)[codes]


def _cut_out(bodies: pa.Array, repeats: pa.Array) -> pa.Array:
    removed_spans = list(spans.merge_spans(repeats))
    word_counts, cleaned_texts = [], []
    for body, doc_spans in zip(iter_values(bodies), removed_spans, strict=True):
        word_starts, _ = spans.find_true_runs(
            _IS_WORD_BYTE.take(np.frombuffer(body, np.uint8))
        )
        offsets = np.append(word_starts, len(body))
        word_counts.append(len(word_starts))
        cleaned_texts.append(
            spans.without(
                body, [(offsets[start], offsets[stop]) for start, stop in doc_spans]
            )
        )
    columns = {
        "n_words": pa.array(word_counts, pa.int64()),
        "removed": pa.array(removed_spans, spans.ARROW_SPANS_TYPE),
        "kept": pa.array(cleaned_texts, pa.binary()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
