"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Each fingerprint is split into segments whose popcounts form its coordinates on an integer grid.
Flipping a bit moves it by one step, so the Manhattan distance between two points is a lower bound
on the Hamming distance. Two points within the threshold can both reach a common cell in half as
many steps, which turns the range join into an equi-join on cells. Candidate pairs are then filtered
by exact Hamming distance.

Only distinct fingerprints are joined, so exact duplicates add no work. The number of edges per
fingerprint is bounded by its Hamming ball (2,080 for two bits), regardless of component size.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.frames import (
    DOC_JOIN_KEYS,
    nested_lit,
    stored,
    text_bytes,
    doc_join_key_columns,
)
from tillhouse.llm.workers import apply_arrow_udf, iter_values
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_per_key

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_CELL_OFFSETS_TYPE = "array<struct<shift: int, change: int>>"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 32,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints that differ in at most `max_distance` bits are connected. `component_id` is the
    smallest id in the connected component, or null if all its ids are null. ASCII letters are
    lowercased. A text with fewer than `shingle_words` words forms a single shingle. Null, empty and
    blank texts have fingerprint zero and are matched like any other text.

    Increasing `num_segments` tightens the bound but generates more cells; the result is the same.
    """
    components = _assign_components(docs, shingle_words, max_distance, num_segments)
    return components.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 32,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each `group_near_duplicates` component.

    Null ids sort last. Ties on id are broken by a hash of the text, and any remaining ties are
    broken arbitrarily.
    """
    components = _assign_components(docs, shingle_words, max_distance, num_segments)
    canonical_keys = components.select("leader.*").select(DOC_JOIN_KEYS).distinct()
    keyed_docs = docs.select(
        *doc_join_key_columns(), F.struct("*").alias("row")
    ).dropDuplicates(DOC_JOIN_KEYS)
    return keyed_docs.join(canonical_keys, DOC_JOIN_KEYS, "left_semi").select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, num_segments: int = 32
) -> DataFrame:
    """Return all pairs (`low` < `high`) within `max_distance`. Expects distinct `fingerprint`s."""
    if _BITS % num_segments or not 2 <= num_segments <= _BITS // 2:
        raise ValueError("segments must be 2, 4, 8, 16 or 32")
    width = _BITS // num_segments
    radius = max_distance // 2
    low_cells = _explode_neighbour_cells(fingerprints, radius, width).toDF(
        "low", "cell"
    )
    high_cells = _explode_neighbour_cells(
        fingerprints, max_distance - radius, width
    ).toDF("high", "cell")
    distance = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    # Force a sort-merge join: the fingerprint table may look small enough to broadcast, but it
    # explodes into many cells.
    candidates = (
        low_cells.hint("merge")
        .join(high_cells, "cell")
        .filter(F.col("low") < F.col("high"))
    )
    return candidates.filter(distance <= max_distance).select("low", "high").distinct()


def simhash(body: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the shingle hashes, counting duplicates."""
    words = body.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        hashes = [
            xxh64_intdigest(shingle, _SEED)
            for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
        ]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `leader`.

    `leader` holds the id and `DOC_JOIN_KEYS` of the canonical document in the row's component.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive, and max_distance not negative"
        )

    def compute_fingerprints(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(body, shingle_words) for body in iter_values(bodies)], pa.int64()
        )

    fingerprint = apply_arrow_udf(compute_fingerprints, "long", text_bytes()).alias(
        "fingerprint"
    )
    doc_fingerprints = stored(
        docs.select("doc_id", *doc_join_key_columns(), fingerprint)
    )
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *DOC_JOIN_KEYS)
    ).alias("first")
    nodes = stored(doc_fingerprints.groupBy("fingerprint").agg(first_doc))

    edges = find_near_duplicate_pairs(nodes, max_distance, num_segments)
    roots = connected_components(edges, "low", "high").toDF("fingerprint", "root")
    connected_nodes = stored(nodes.join(roots, "fingerprint"))
    canonical_docs = connected_nodes.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = join_per_key(connected_nodes, canonical_docs, ["root"]).select(
        "fingerprint", "leader"
    )
    canonical_by_node = nodes.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    return join_per_key(
        doc_fingerprints.select("doc_id", "fingerprint"),
        canonical_by_node,
        ["fingerprint"],
    )


def _explode_neighbour_cells(
    fingerprints: DataFrame, radius: int, width: int
) -> DataFrame:
    """Pair each fingerprint with every grid cell within Manhattan distance `radius` of its own.

    A cell is packed into one integer, where each segment's bits store that segment's popcount.
    """
    shifts = range(0, _BITS, width)
    base_cell = F.lit(0).cast("long")
    for shift in shifts:
        count = F.bit_count(_extract_segment("fingerprint", shift, width)).cast("long")
        base_cell = base_cell.bitwiseOR(F.shiftleft(count, shift))
    cells = fingerprints.select("fingerprint", base_cell.alias("cell"))

    offsets = [(0, 0), *((shift, delta) for shift in shifts for delta in (-1, 1))]
    exploded_offsets = F.inline(
        nested_lit([{"shift": s, "change": c} for s, c in offsets], _CELL_OFFSETS_TYPE)
    )
    count = _extract_segment("cell", F.col("shift"), width)
    new_count = count + F.col("change")
    xor_mask = F.call_function("shiftleft", count.bitwiseXOR(new_count), F.col("shift"))
    for _ in range(radius):
        in_bounds = cells.select("*", exploded_offsets).filter(
            new_count.between(0, width)
        )
        cells = in_bounds.select(
            "fingerprint", F.col("cell").bitwiseXOR(xor_mask).alias("cell")
        )
    return cells.distinct() if radius > 1 else cells


def _extract_segment(col_name: str, shift: Column | int, width: int) -> Column:
    shifted = F.call_function("shiftrightunsigned", F.col(col_name), F.lit(shift))
    return shifted.bitwiseAND((1 << width) - 1)
