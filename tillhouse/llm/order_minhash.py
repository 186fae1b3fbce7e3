"""Order MinHash: signatures whose similarity decreases as the edit distance between texts grows.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
tagged with its occurrence number, so repeats are distinct. For each hash function, the k-mers with
the smallest hashes are selected, restored to text order, and hashed as a tuple. Two signatures
match at a position only if both texts select the same k-mers in the same order.

The hash functions are rotations of one 32-bit hash, as in densified one-permutation hashing. They
can therefore share a single sort: the smallest values under a rotation directly follow its offset.

Uses only per-row column expressions: no Python UDFs, no shuffle, and O(n log n) for n tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    WORD_PATTERN,
    nested_lit,
    count_below,
    unique_column_name,
    text_or_empty,
)

# Token pattern for character-level k-mers, for languages written without spaces.
CHARACTER = "(?s)."

# Pack a hash and an array index into one non-negative long, which sorts much faster than a struct.
_HASH_BITS = 32
_INDEX_BITS = 31


def with_order_minhash(
    docs: DataFrame,
    kmer: int = 2,
    tuple_size: int = 2,
    hashes: int = 64,
    token: str = WORD_PATTERN,
    output_col: str = "signature",
) -> DataFrame:
    """Add a signature of `hashes` integers, computed over k-mers of the `token` regex matches.

    The signature depends only on the tokens, so identical texts have identical signatures. A text
    with fewer than `kmer` tokens forms a single k-mer. Null, empty and blank texts all get the
    signature of the empty k-mer.
    """
    if min(kmer, tuple_size, hashes) < 1:
        raise ValueError("kmer, tuple_size and hashes must be positive")
    # Each array is a column referenced more than once, so Spark does not inline it into a loop.
    temp_cols = [
        unique_column_name(docs, base_name)
        for base_name in ("words", "kmers", "ranked")
    ]
    tokens, kmers, ranked = map(F.col, temp_cols)
    return (
        docs.withColumn(
            temp_cols[0], F.regexp_extract_all(text_or_empty(), F.lit(token), 0)
        )
        .withColumn(temp_cols[1], _sorted_kmers(tokens, kmer))
        .withColumn(temp_cols[2], _ranked_occurrences(kmers))
        .withColumn(output_col, _compute_signature(kmers, ranked, tuple_size, hashes))
        .drop(*temp_cols)
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of positions at which two signatures match, from 0 to 1."""
    matches = F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False)
    return F.size(matches) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight hex digits per position."""
    digits = F.transform(
        signature, lambda value: F.right(F.hex(value + F.lit(1 << 36)), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def _sorted_kmers(tokens: Column, kmer: int) -> Column:
    """Return sorted (hash, position) entries, so equal k-mers are adjacent and in text order."""

    def build_entry(index: Column) -> Column:
        return _pack_entry(
            F.xxhash64(*(F.get(tokens, index + i) for i in range(kmer))), index
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - kmer, F.lit(0)))
    return F.sort_array(F.transform(starts, build_entry))


def _ranked_occurrences(kmers: Column) -> Column:
    """Return sorted (hash of k-mer and occurrence number, index into `kmers`) entries."""

    def build_entry(kmer: Column, index: Column) -> Column:
        prior_count = index - count_below(
            kmers, F.shiftleft(_unpack_hash(kmer), _INDEX_BITS)
        )
        occurrence = F.when(
            _unpack_hash(F.get(kmers, index - 1)) == _unpack_hash(kmer), prior_count
        ).otherwise(0)
        return _pack_entry(F.xxhash64(_unpack_hash(kmer), occurrence), index)

    return F.sort_array(F.transform(kmers, build_entry))


def _compute_signature(
    kmers: Column, ranked: Column, tuple_size: int, hashes: int
) -> Column:
    def to_position_key(rank: Column) -> Column:
        kmer = kmers[_unpack_index(ranked[rank % F.size(ranked)]).cast("int")]
        return F.shiftleft(_unpack_index(kmer), _HASH_BITS) + _unpack_hash(kmer)

    def hash_tuple(start_rank: Column) -> Column:
        selected = F.transform(
            F.sequence(start_rank, start_rank + tuple_size - 1), to_position_key
        )
        in_text_order = F.sort_array(selected)
        return F.hash(F.transform(in_text_order, lambda key: key % (1 << _HASH_BITS)))

    stride = (1 << _HASH_BITS) // hashes
    offsets = nested_lit([i * stride for i in range(hashes)], "array<long>")
    start_ranks = F.transform(
        offsets, lambda x: count_below(ranked, F.shiftleft(x, _INDEX_BITS))
    )
    return F.transform(start_ranks, hash_tuple)


def _pack_entry(hash_value: Column, index: Column) -> Column:
    return F.shiftleft(
        F.shiftrightunsigned(hash_value, 64 - _HASH_BITS), _INDEX_BITS
    ).bitwiseOR(index)


def _unpack_hash(entry: Column) -> Column:
    return F.shiftright(entry, _INDEX_BITS)


def _unpack_index(entry: Column) -> Column:
    return entry.bitwiseAND((1 << _INDEX_BITS) - 1)
