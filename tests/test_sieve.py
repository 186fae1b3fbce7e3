"""Test that a Bloom filter split never drops or duplicates rows, even with a saturated filter."""

import pytest
from pyspark.sql import functions as F

from tillhouse.operators.sieve import MAX_WORDS, split_by_bloom_filter

NUM_ROWS = 5000


@pytest.mark.parametrize(
    ("max_words", "most_picked"), [(MAX_WORDS, 510), (1, NUM_ROWS)]
)
def test_split_preserves_rows_and_has_no_false_negatives(spark, max_words, most_picked):
    key = F.when(F.col("id") % 10 != 1, (F.col("id") % 2500).cast("string"))
    df = spark.range(NUM_ROWS).withColumn("key", key)
    keys_df = df.filter("id % 10 < 2").select("key")
    splits = split_by_bloom_filter(df, keys_df, "key", max_words)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(NUM_ROWS))
    assert set(candidate_ids) >= set(range(0, NUM_ROWS, 10))
    assert set(unmatched_ids) >= set(range(1, NUM_ROWS, 10))
    assert len(candidate_ids) <= most_picked


def test_empty_key_set_matches_no_rows(spark):
    df = spark.range(10)
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, df.filter("id < 0"), "id")
    ] == [0, 10]
