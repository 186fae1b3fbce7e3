"""Skew-tolerant joins to per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_of


def join_per_key(
    df: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join `df` to a DataFrame aggregated by `keys`, using null-safe equality.

    Use this wherever `df` may be skewed. Adaptive query execution splits a skewed partition only if
    both sides of the join come directly from a shuffle, and a plain equi-join would reuse the
    aggregation's partitioning instead. Null-safe equality hashes differently, so the small side is
    reshuffled: Spark learns its actual size, and either broadcasts it or splits the hot key.
    Two consecutive such joins on the same keys share a partitioning, so neither gets skew handling.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if extra_condition is not None:
        conditions.append(extra_condition)
    joined = df.join(aggregates.withColumnsRenamed(aliases), all_of(conditions), how)
    return joined.drop(*aliases.values())
