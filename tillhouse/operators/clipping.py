"""Iterative sigma clipping of many series at once.

Each iteration removes values more than `sigmas` standard deviations from the mean, until none are
removed. An iteration is one aggregation over distinct values and their counts, so no series is
collected into a single task. Converged series are excluded from later iterations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import materialize

# Added to the clipping threshold so that rounding errors do not clip a nearly constant series.
CLIP_TOLERANCE = 1e-6


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Clip each series of non-null values. Return the number of `rounds` that removed values, the
    `kept` and `removed` counts, and the `mean`, `lowest` and `highest` of the kept values.
    """
    if sigmas <= 1:
        raise ValueError("with sigmas of 1 or less, a pass could remove a whole series")
    value_counts = materialize(
        df.groupBy(*keys, F.col(value_col).alias("value")).count()
    )
    # Centre the sums on a median, which is an actual value within a standard deviation of the mean.
    centres = value_counts.groupBy(*keys).agg(
        F.percentile_approx("value", 0.5, 100).alias("centre"),
        F.sum("count").alias("length"),
    )
    remaining = materialize(join_per_key(value_counts, centres, keys))

    results = []
    while not results or not remaining.isEmpty():
        stats = materialize(_compute_series_stats(remaining, keys, sigmas))
        results.append(
            stats.filter("is_settled").withColumn("rounds", F.lit(len(results)))
        )
        unconverged = stats.filter("NOT is_settled").select(*keys, "mean", "reach")
        is_inlier = F.abs(F.col("value") - F.col("mean")) <= F.col("reach")
        remaining = materialize(
            join_per_key(remaining, unconverged, keys, "left_semi", is_inlier)
        )
    stat_cols = ("rounds", "kept", "removed", "mean", "lowest", "highest")
    return reduce(DataFrame.union, results).select(*keys, *stat_cols)


def _compute_series_stats(
    value_counts: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Compute each series' statistics, clipping threshold (`reach`) and convergence flag."""
    offset = F.col("value") - F.col("centre")
    kept_count = F.sum("count")
    mean_offset = F.sum(offset * F.col("count")) / kept_count
    variance = (
        F.sum(offset * offset * F.col("count")) / kept_count - mean_offset * mean_offset
    )
    max_deviation = F.greatest(
        F.col("highest") - F.col("mean"), F.col("mean") - F.col("lowest")
    )
    return (
        value_counts.groupBy(*keys, "centre", "length")
        .agg(
            kept_count.alias("kept"),
            (F.col("length") - kept_count).alias("removed"),
            (F.col("centre") + mean_offset).alias("mean"),
            (sigmas * F.sqrt(F.abs(variance)) + CLIP_TOLERANCE).alias("reach"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .withColumn(
            "is_settled", F.expr("lowest = highest") | (max_deviation <= F.col("reach"))
        )
    )
