"""Cross-batch deduplication, equivalent to many insert-if-absent merges but done in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_per_key


def filter_first_batch(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows from each key's lowest `batch_no`, duplicates included, and all null-key rows.

    A window over the key would sort all rows and put a hot key into one task. This aggregates the
    key column instead, and joins back only the few keys that appear in multiple batches.
    """
    return drop_later_batches(df, get_batch_ranges(df, key), key)


def get_batch_ranges(df: DataFrame, key: str) -> DataFrame:
    """Return the `first_batch` and `last_batch` of each non-null key."""
    return (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
    )


def filter_redelivered_keys(batch_ranges: DataFrame) -> DataFrame:
    """Keep the batch ranges of keys that appear in more than one batch."""
    return batch_ranges.filter(F.col("first_batch") < F.col("last_batch"))


def drop_later_batches(df: DataFrame, batch_ranges: DataFrame, key: str) -> DataFrame:
    """Drop rows whose `batch_no` is greater than their key's `first_batch` in `batch_ranges`."""
    is_later_batch = F.col("batch_no") > F.col("first_batch")
    return join_per_key(
        df, filter_redelivered_keys(batch_ranges), [key], "left_anti", is_later_batch
    )
