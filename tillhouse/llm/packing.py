"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

A document is split only if it exceeds the sequence capacity. Each sequence starts with the longest
remaining chunk, and a subset sum over the other remaining lengths minimizes the unused space.

Chunks of equal length are interchangeable, so the plan is computed from a histogram of chunk
lengths. The histogram has at most `capacity` rows regardless of corpus size, and each packing
pattern is reused while enough chunks remain. Chunks are then assigned to slots by their rank among
chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import nested_lit, unique_column_name, numbered
from tillhouse.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TokenizerFile,
    valid_utf8_text,
    library_encoder,
)
from tillhouse.llm.workers import Batches, map_batches, slices_by_size

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)
_SLICE_BYTES = 1 << 22


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into `capacity`-sized chunks and a remainder.

    Each chunk has `doc_id`, `start`, `length`, its document's `doc_tokens` and binary `ids`. Null
    and empty texts produce only `end_id`, and duplicate rows produce duplicate chunks.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    itemsize = TOKEN_ID_DTYPE.itemsize
    end_bytes = end_id.to_bytes(itemsize, "little")

    def tokenize_and_chunk(batches: Batches) -> Batches:
        sub_batches = (
            b[rows] for b in batches for rows in slices_by_size(b["text"], _SLICE_BYTES)
        )
        for batch in sub_batches:
            chunks = []
            for row_index, ids in enumerate(
                library_encoder(tokenizer).each(batch["text"])
            ):
                doc_bytes = ids.tobytes() + end_bytes
                doc_tokens = len(ids) + 1
                for start in range(0, doc_tokens, capacity):
                    chunk = doc_bytes[start * itemsize : (start + capacity) * itemsize]
                    chunks.append(
                        (row_index, start, len(chunk) // itemsize, doc_tokens, chunk)
                    )
            row_indices, *columns = map(pa.array, zip(*chunks, strict=True))
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), *columns], names=names
            )

    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return map_batches(texts, tokenize_and_chunk, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    Chunks of equal `length` are assigned in `doc_id`, `start` order, with ties broken arbitrarily.
    Raises ValueError if any length is not between 1 and `capacity`.
    """
    rank_col = unique_column_name(chunks, "rank")
    slot_col = unique_column_name(chunks, "slot")
    ranked_df = numbered(
        chunks, rank_col, F.col("length"), [F.col("doc_id"), F.col("start")]
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(ranked_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    rank, slot = F.col(rank_col), F.col(slot_col)
    slot_type = f"array<struct<{', '.join(f'{name}: long' for name in _SLOT_FIELDS)}>>"
    plan = nested_lit(list(_generate_slots(histogram, capacity)), slot_type)
    slots = chunks.sparkSession.range(0, 1, 1, 1).select(
        F.explode(plan).alias(slot_col)
    )
    conditions = [
        F.col("length") == slot["length"],
        rank >= slot.first_rank,
        rank < slot.end_rank,
    ]
    slot_rank = rank - slot.first_rank
    position_cols = {
        "sequence_id": slot.first_sequence
        + F.call_function("div", slot_rank, slot.per_sequence),
        "offset": slot.offset + slot_rank % slot.per_sequence * slot["length"],
    }
    # Safe to broadcast: capacity alone bounds the slot count; see `generate_packing_patterns`.
    return (
        ranked_df.join(F.broadcast(slots), conditions)
        .withColumns(position_cols)
        .drop(rank_col, slot_col)
    )


def build_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Concatenate packed chunks into rows of `sequence_id`, chunk `lengths` and binary `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    n_tokens = F.col("used")
    padded_size = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_bytes = F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("used"))
        .select(
            "sequence_id",
            F.col("pieces.length").alias("lengths"),
            F.rpad(token_bytes, padded_size.cast("int"), pad_bytes).alias("ids"),
        )
    )


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of lengths) with the number of sequences that use it.

    Every pattern at least halves the count of some length, so there are at most 64 * `capacity`.
    """
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = find_best_fill(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= n_sequences * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def find_best_fill(length_counts: Mapping[int, int], free_space: int) -> Counter:
    """Return the length counts with the largest sum up to `free_space`, preferring earlier keys."""
    # Subset-sum bitset: bit s is set if some combination of the lengths seen so far sums to s.
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for length, count in length_counts.items():
        if reachable >> free_space:
            break
        if max_count := min(count, free_space // length):
            steps.append((length, reachable))
            for _ in range(max_count):
                reachable |= (reachable << length) & capacity_mask
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, reachable_before in reversed(steps):
        while not reachable_before >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield one slot per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in generate_packing_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rank_range = next_rank[length], next_rank[length] + n_sequences * count
            yield dict(
                zip(_SLOT_FIELDS, (length, *rank_range, count, first_sequence, offset))
            )
            next_rank[length] += n_sequences * count
            offset += length * count
        first_sequence += n_sequences
