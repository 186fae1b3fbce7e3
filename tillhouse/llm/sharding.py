"""K-d tree partitioning on metadata: cluster similar rows into shards of nearly equal byte size.

The tree is built level by level. Each node is split along its widest dimension at the byte-weighted
median until the leaves reach the target size. A node with an odd shard count is split
proportionally, slightly off the median.

Medians are exact and require no shuffle of the input rows: weighted histograms shrink each search
range about 1000x per pass over a narrow table. Each split key ends in a tie-breaking hash, so even
a heavily skewed value can be split across shards. Only one row per node is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.functions.numbers import total
from tillhouse.llm.frames import nested_lit, numbered, stored

_NUM_BUCKETS = 1024
_POSITION_BITS = 30
_TIEBREAK_BITS = 32


@dataclass(frozen=True)
class _SplitSearch:
    """Candidate key range for a node's split. The first `weight` bytes from key `low` go left."""

    dimension: int
    left_shards: int
    low: int
    high: int
    weight: float


def assign_shards(
    rows: DataFrame,
    size: Column,
    dimensions: Sequence[str],
    tiebreak_cols: Sequence[str],
    *,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Add a zero-based `shard` column. If `shards` is set, it overrides `target_bytes`.

    Numeric `dimensions` are min-max scaled, with null and non-finite values mapped to the minimum.
    Other types are treated as categorical and hashed. Ties along a dimension are broken by a hash
    of `tiebreak_cols`; rows that also match on those columns stay together.

    A null or negative `size` counts as 0. Each split is within half a row of its target, so shards
    can be empty if there are few rows or a row exceeds the shard size. Empty input returns no rows.
    """
    if (
        target_bytes < 1
        or (shards is not None and shards < 1)
        or not dimensions
        or not tiebreak_cols
    ):
        raise ValueError("a positive target, a dimension and a tie column are needed")
    keys = _build_split_keys(rows, dimensions, tiebreak_cols)
    weight = F.greatest(size.cast("long"), F.lit(0))
    points = stored(
        rows.select(keys.alias("keys"), weight.alias("weight"), F.lit(0).alias("node"))
    )
    if shards is None:
        shards = -(-points.agg(total("weight")).first()[0] // target_bytes)

    # A node's id is the id of its first shard.
    shard_counts, levels = {0: shards}, []
    while shard_counts := {
        node: count for node, count in shard_counts.items() if count > 1
    }:
        if levels:
            child_node = _child(F.col("node"), levels[-1], F.col("keys"))
            points = stored(points.withColumn("node", child_node))
        splits = _find_split_points(
            points, _init_split_searches(points, shard_counts, len(dimensions))
        )
        levels.append(_searches_by_node(splits))
        left_counts = {node: split.left_shards for node, split in splits.items()}
        shard_counts = left_counts | {
            node + left: shard_counts[node] - left for node, left in left_counts.items()
        }

    tree = F.array(*(levels or [_searches_by_node({})]))
    leaf = F.aggregate(tree, F.lit(0), lambda node, level: _child(node, level, keys))
    return rows.withColumn("shard", leaf)


def with_slots(sharded_df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add `slot`, the zero-based row number per shard. Nulls sort first; tie order is arbitrary."""
    return numbered(
        sharded_df, "slot", F.col("shard"), [F.col(name) for name in sort_cols]
    )


def write_shards(sharded_df: DataFrame, sort_cols: Sequence[str], path: str) -> None:
    """Write one sorted Parquet file per shard to `<path>/shard=<id>`. `path` must not exist."""
    by_shard = sharded_df.repartition("shard").sortWithinPartitions("shard", *sort_cols)
    by_shard.write.partitionBy("shard").parquet(path)


def _build_split_keys(
    rows: DataFrame, dimensions: Sequence[str], tiebreak_cols: Sequence[str]
) -> Column:
    """Build one integer key per dimension from the row's position and its tie-breaking hash."""
    types = [field.dataType for field in rows.select(*dimensions).schema]
    numeric_cols = {
        name: F.when(
            F.abs(F.col(name).cast("double")) < float("inf"), F.col(name) / 2.0
        )
        for name, data_type in zip(dimensions, types, strict=True)
        if isinstance(data_type, NumericType)
    }
    bounds = [F.array(F.min(value), F.max(value)) for value in numeric_cols.values()]
    ranges = (
        dict(zip(numeric_cols, rows.agg(*bounds).first(), strict=True))
        if numeric_cols
        else {}
    )

    def encode_position(name: str) -> Column:
        if name not in numeric_cols:
            return F.shiftrightunsigned(F.xxhash64(name), 64 - _POSITION_BITS)
        low, high = (bound or 0.0 for bound in ranges[name])
        scaled = F.coalesce(
            F.try_divide(numeric_cols[name] - low, F.lit(high - low)), F.lit(0)
        )
        return (scaled * ((1 << _POSITION_BITS) - 1)).cast("long")

    tie_hash = F.shiftrightunsigned(F.xxhash64(*tiebreak_cols), 64 - _TIEBREAK_BITS)
    return F.array(
        *(
            F.shiftleft(encode_position(name), _TIEBREAK_BITS) + tie_hash
            for name in dimensions
        )
    )


def _init_split_searches(
    points: DataFrame, shard_counts: dict[int, int], num_dims: int
) -> dict[int, _SplitSearch]:
    """Initialise a split search over the full range of each non-empty node's widest dimension."""
    keys = [F.col("keys")[dimension] for dimension in range(num_dims)]
    node_stats = points.groupBy("node").agg(
        F.sum("weight"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    searches = {}
    for node, weight, min_keys, max_keys in node_stats.collect():
        if count := shard_counts.get(node):
            widest_dim = max(
                range(num_dims), key=lambda dim: max_keys[dim] - min_keys[dim]
            )
            left_shards = count // 2
            low = min_keys[widest_dim]
            high = max_keys[widest_dim]
            searches[node] = _SplitSearch(
                widest_dim, left_shards, low, high, weight * left_shards / count
            )
    return searches


def _find_split_points(
    points: DataFrame, searches: dict[int, _SplitSearch]
) -> dict[int, _SplitSearch]:
    """Narrow each search until `low` is the inclusive lower bound of the right child."""
    splits = {}
    while searches:
        narrowed = {}
        for node, low, high, bucket_bytes, left_bytes in _find_split_buckets(
            points, searches
        ).collect():
            if low < high:
                narrowed[node] = replace(
                    searches[node], low=low, high=high, weight=left_bytes
                )
            else:
                splits[node] = replace(
                    searches[node], low=low + (2 * left_bytes >= bucket_bytes)
                )
        searches = narrowed
    return splits


def _find_split_buckets(
    points: DataFrame, searches: dict[int, _SplitSearch]
) -> DataFrame:
    """Find the histogram bucket that contains each node's split point.

    Returns its key range, total bytes (`inside`) and bytes to assign to the left child (`wanted`).
    """
    search = F.col("search")
    key = F.col("keys")[search.dimension]
    width = F.call_function("div", search.high - search.low, F.lit(_NUM_BUCKETS)) + 1
    bucket = F.call_function("div", key - search.low, width).alias("bucket")
    histogram = (
        points.withColumn("search", F.get(_searches_by_node(searches), F.col("node")))
        .filter(key.between(search.low, search.high))
        .groupBy("node", search.weight.alias("wanted"), bucket)
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.sum("weight").alias("inside"),
        )
    )
    preceding_bytes = F.sum("inside").over(
        Window.partitionBy("node").orderBy("bucket")
    ) - F.col("inside")
    candidates = histogram.withColumn(
        "wanted", F.col("wanted") - preceding_bytes
    ).filter("wanted <= inside")
    first_bucket = F.min(F.struct("low", "high", "inside", "wanted")).alias("first")
    return candidates.groupBy("node").agg(first_bucket).select("node", "first.*")


def _child(node: Column, splits: Column, keys: Column) -> Column:
    split = F.get(splits, node)
    return node + F.when(
        keys[split.dimension] >= split.low, split.left_shards
    ).otherwise(0)


def _searches_by_node(searches: dict[int, _SplitSearch]) -> Column:
    """Build an array literal of searches indexed by node id, with null for missing nodes."""
    nodes = range(max(searches, default=0) + 1)
    entries = [vars(searches[node]) if node in searches else None for node in nodes]
    entry_type = "struct<dimension: int, left_shards: int, low: long, high: long, weight: double>"
    return nested_lit(entries, f"array<{entry_type}>")
