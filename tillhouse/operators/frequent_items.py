"""A Misra-Gries summary of the most frequent items, stored as a small DataFrame.

With `capacity` counters, counts are never overestimated and are underestimated by at most
`rows seen / (capacity + 1)`, regardless of how the input is batched. See Agarwal et al.,
"Mergeable Summaries" (2012).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def update_counters(
    counters: DataFrame, batch: DataFrame, item_col: str, capacity: int
) -> DataFrame:
    """Merge `batch` into a summary that holds a `counted` value for each item in `item_col`."""
    counts = (
        counters.unionByName(batch.select(item_col, F.lit(1).alias("counted")))
        .groupBy(item_col)
        .agg(F.sum("counted").alias("counted"))
    )
    # The limit keeps the unpartitioned window small. On overflow, subtract the lowest count from all.
    top_items = counts.orderBy(F.desc("counted"), item_col).limit(capacity + 1)
    global_window = Window.partitionBy()
    exceeds_capacity = F.count("*").over(global_window) > capacity
    decrement = F.when(
        exceeds_capacity, F.min("counted").over(global_window)
    ).otherwise(0)
    return top_items.withColumn("counted", F.col("counted") - decrement).filter(
        F.col("counted") > 0
    )
