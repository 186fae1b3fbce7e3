"""Bloom filter pre-filtering for joins, to avoid shuffling rows that cannot match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import single_bit_mask

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MAX_WORDS = 1 << 20

# Each key sets three bits in one word. Their positions are read from its hash at these offsets.
_BIT_OFFSETS = (40, 46, 52)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys_df` and non-matches.

    The first result contains every matching row and no null keys. Only a Bloom filter of the keys
    is broadcast, so it also contains false positives, more as the filter saturates: follow it with
    an exact join. Both inputs are evaluated for each result and must be deterministic.
    """
    index, mask = _get_word_index_and_mask(F.xxhash64(key), max_words)
    words_df = keys_df.groupBy(index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    may_match = (
        F.isnotnull(key)
        & (index == F.col("_word"))
        & (F.col("_bits").bitwiseAND(mask) == mask)
    )
    bloom_df = F.broadcast(words_df)
    return df.join(bloom_df, may_match, "left_semi"), df.join(
        bloom_df, may_match, "left_anti"
    )


def _get_word_index_and_mask(key_hash: Column, max_words: int) -> tuple[Column, Column]:
    bits = (single_bit_mask(F.shiftright(key_hash, offset)) for offset in _BIT_OFFSETS)
    return F.pmod(key_hash, F.lit(max_words)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
