"""Exact top-k maximum inner product search (MIPS), with candidates bucketed by norm.

See Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015). Buckets
are scanned in descending norm order. A query's current k-th best score, divided by its norm and the
bucket's maximum norm, gives its local threshold: the minimum cosine similarity a candidate needs.
If the threshold exceeds 1, the bucket is skipped. A high threshold restricts each coordinate of a
candidate's unit vector to a narrow interval, so coordinate-based pruning is used. Otherwise,
candidates are pruned by norm. The remaining ones are verified with exact integer inner products.

The distributed search uses the same order. Candidates are sharded by norm, and the shards are
searched in rounds of increasing size. A query's k-th best score from previous rounds is its score
threshold (`floor`): the query is sent only to shards whose norms are large enough to reach it, and
only scores that meet it are returned. Each task compares one bounded query block with one bounded
shard, and only counts are collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import nested_lit, stored
from tillhouse.runtime import ship_package

_BUCKET_ROWS = 1024
_BUCKET_LENGTH_RATIO = 0.9
_FOCUS_COORDINATES = 4

# Minimum local threshold at which coordinate-based pruning saves more work than it costs.
_COORDINATE_THRESHOLD = 0.8

# Bounds are widened by this much so that rounding errors never prune a tie.
_TOLERANCE = 1e-6

# If both squared norms are below this, no partial sum of an inner product overflows int64.
_MAX_SQUARED_LENGTH = 2.0**63 * (1 - _TOLERANCE)

# Number of norm bands. Each band spans the same norm ratio as a bucket.
_NUM_BANDS = math.ceil(math.log(_MAX_SQUARED_LENGTH, 1 / _BUCKET_LENGTH_RATIO) / 2) + 1

# Each round multiplies the number of shards searched by this factor. Ignoring ties, a round finds
# about factor * k scores above a query's threshold, regardless of how many shards it covers.
_ROUND_GROWTH_FACTOR = 8

_NO_SCORE = -np.iinfo(np.int64).max
_MATCH_SCHEMA = "row long, query_id long, vec_id long, score long"


def quantize(embedding: Column, scale: int = 64) -> Column:
    """Quantize each component to floor(scale * x), or null if the result does not fit in int64."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    block_rows: int = 2048,
    shard_rows: int = 16384,
) -> DataFrame:
    """For each row matching `is_query`, return the `k` other rows with the largest inner product.

    `vectors` must have `vec_id` and an integer array `vector`. The result has `query_id`, a 1-based
    `rank`, `vec_id` and `score`. Ties are broken by ascending id. A query with fewer than `k`
    candidates returns all of them.

    Rows are not deduplicated: each copy is a separate query and a candidate for the other copies.
    Vectors with fewer dimensions are zero-padded. A row is excluded if its id, its vector or any
    component is null, or if its norm is large enough (about 3e9) that scores could overflow. Other
    columns are ignored.
    """
    if min(k, block_rows, shard_rows) < 1:
        raise ValueError("k, block_rows and shard_rows must be positive")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = stored(
        vectors.filter(
            F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_LENGTH)
        ).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            F.col("vector").cast("array<long>"),
            F.sqrt(squared_norm).alias("length"),
            is_query.alias("is_query"),
        )
    )
    shards = _BandPartitions(
        valid_df.withColumn("band", _length_band(F.col("length"))),
        shard_rows,
        descending=True,
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    top_k_df = vectors.sparkSession.createDataFrame(
        [], f"{_MATCH_SCHEMA}, rank int"
    ).limit(0)
    for shard_range in _search_rounds(shards.count):
        blocks = _BandPartitions(
            _with_score_thresholds(valid_df.filter("is_query"), top_k_df, k),
            block_rows,
            descending=False,
        )
        matches_df = top_k_df.drop("rank").union(
            _run_search_round(blocks, shards, shard_range, k)
        )
        top_k_df = stored(
            matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


class _BandPartitions:
    """Assigns rows to partitions of about `size` rows, ordered by `band` and then by hash."""

    def __init__(self, rows: DataFrame, size: int, descending: bool):
        counts = np.zeros(_NUM_BANDS, np.int64)
        for band, count in rows.groupBy("band").count().collect():
            counts[band] = count
        ends = np.cumsum(counts[::-1])[::-1] if descending else np.cumsum(counts)
        position = _lookup_by_band(ends - counts) + F.pmod(
            F.xxhash64("row"), _lookup_by_band(counts.clip(min=1))
        )
        self.rows = rows
        self.count = -(-int(counts.sum()) // size)
        self.own = F.call_function("div", position, F.lit(size))
        self._last = _lookup_by_band((ends - 1) // size)

    def each_up_to_band(self, partition_range: range) -> Column:
        """Explode a row from the other side of the cogroup into its target partition ids.

        Targets are the partitions in `partition_range` that hold the row's band or an earlier one.
        """
        last_partition = F.least(self._last, F.lit(partition_range.stop - 1))
        return F.explode(
            F.when(
                last_partition >= partition_range.start,
                F.sequence(F.lit(partition_range.start), last_partition),
            )
        )


def _length_band(norm: Column) -> Column:
    return F.ceil(F.log(1 / _BUCKET_LENGTH_RATIO, F.greatest(norm, F.lit(1.0)))).cast(
        "int"
    )


def _lookup_by_band(values: np.ndarray) -> Column:
    return nested_lit(values.tolist(), "array<long>")[F.col("band")]


def _search_rounds(shards: int) -> Iterator[range]:
    start, stop = 0, 1
    while start < shards:
        yield range(start, min(stop, shards))
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR


def _with_score_thresholds(
    queries: DataFrame, top_k_df: DataFrame, k: int
) -> DataFrame:
    """Add each query's score threshold (`floor`) and the lowest norm `band` that could reach it."""
    thresholds_df = top_k_df.filter(F.col("rank") == k).select(
        "row", F.col("score").alias("floor")
    )
    min_norm = F.try_divide("floor", "length") * (1 - _TOLERANCE)
    return queries.join(thresholds_df, "row", "left").withColumns(
        {"band": _length_band(min_norm), "floor": F.coalesce("floor", F.lit(_NO_SCORE))}
    )


def _run_search_round(
    blocks: _BandPartitions, shards: _BandPartitions, shard_range: range, k: int
) -> DataFrame:
    """Search each shard in `shard_range` against the query blocks whose top-k it could improve."""
    queries_df = blocks.rows.withColumns(
        {"block": blocks.own, "shard": shards.each_up_to_band(shard_range)}
    )
    candidates_df = (
        shards.rows.withColumn("shard", shards.own)
        .filter(F.col("shard").between(shard_range.start, shard_range.stop - 1))
        .withColumn("block", blocks.each_up_to_band(range(blocks.count)))
    )

    def group_by_tile(df: DataFrame, *extra_columns: str) -> GroupedData:
        # Alias every column so that Spark can disambiguate the two sides of the cogroup.
        column_names = ("block", "shard", "row", "vec_id", "vector", *extra_columns)
        return df.select(*(F.col(name).alias(name) for name in column_names)).groupBy(
            "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_tile(block, shard, k, block["floor"].to_numpy())

    ship_package(queries_df.sparkSession)
    return (
        group_by_tile(queries_df, "floor")
        .cogroup(group_by_tile(candidates_df))
        .applyInArrow(search, _MATCH_SCHEMA)
    )


def search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    floors: np.ndarray | int = _NO_SCORE,
) -> pa.Table:
    """Return each query's top `k` matches in one shard that meet its threshold in `floors`."""
    dims = [
        table["vector"].combine_chunks().value_lengths()
        for table in (queries, candidates)
    ]
    max_dim = int(np.concatenate(dims).max(initial=1))
    query_batch = _VectorBatch(queries, max_dim)
    candidate_batch = _VectorBatch(candidates, max_dim)
    top_k = _TopKBuffer(queries.num_rows, k)
    for bucket in _length_buckets(candidate_batch.lengths):
        thresholds = np.maximum(top_k.scores[:, -1], floors)
        active_queries, mask = _prune(query_batch, candidate_batch, bucket, thresholds)
        needs_scoring = mask.any(axis=0)
        bucket = bucket[needs_scoring]
        mask = mask[:, needs_scoring]
        mask &= query_batch.rows[active_queries, None] != candidate_batch.rows[bucket]
        scores = np.where(
            mask,
            _inner_products(query_batch, active_queries, candidate_batch, bucket),
            _NO_SCORE,
        )
        row_indices, col_indices = _select_top_candidates(
            scores, thresholds[active_queries], k
        )
        top_k.update(
            active_queries[row_indices],
            scores[row_indices, col_indices],
            candidate_batch.ids[bucket[col_indices]],
        )
    query_indices, ranks = np.nonzero(top_k.scores != _NO_SCORE)
    match_columns = [
        top_k.ids[query_indices, ranks],
        top_k.scores[query_indices, ranks],
    ]
    columns = [
        query_batch.rows[query_indices],
        query_batch.ids[query_indices],
        *match_columns,
    ]
    return pa.table(columns, names=["row", "query_id", "vec_id", "score"])


class _VectorBatch:
    def __init__(self, table: pa.Table, dim: int):
        vectors = table["vector"].combine_chunks()
        self.rows = table["row"].to_numpy()
        self.ids = table["vec_id"].to_numpy()
        self.values = np.zeros((len(vectors), dim), np.int64)
        self.values[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten()
        )
        self.lengths = np.linalg.norm(self.values, axis=1)
        self.directions = self.values / np.maximum(self.lengths, 1)[:, None]


class _TopKBuffer:
    """Tracks each query's running top `k` scores, in descending order, and their candidate ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), _NO_SCORE)
        self.ids = np.zeros((queries, k), np.int64)

    def update(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge new matches, given as parallel arrays of query indices, scores and candidate ids."""
        updated_queries = np.unique(queries)
        queries = np.append(np.repeat(updated_queries, self.k), queries)
        scores = np.append(self.scores[updated_queries], scores)
        ids = np.append(self.ids[updated_queries], ids)
        order = np.lexsort((ids, -scores, queries))
        top_indices = order[
            np.searchsorted(queries[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


def _select_top_candidates(
    scores: np.ndarray, to_beat: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores, including ties, that are at least `to_beat`."""
    mask = scores >= to_beat[:, None]
    if (exceeds_k := np.count_nonzero(mask, axis=1) > k).any():
        scores_to_trim = scores[exceeds_k]
        mask[exceeds_k] = (
            scores_to_trim >= np.partition(scores_to_trim, -k, axis=1)[:, [-k]]
        )
    return np.unravel_index(np.flatnonzero(mask), scores.shape)


def _length_buckets(norms: np.ndarray) -> list[np.ndarray]:
    """Group vector indices into buckets of similar norm, in descending norm order."""
    order = np.argsort(-norms)
    negated_norms = -norms[order]
    buckets = []
    start = 0
    while start < len(order):
        stop = np.searchsorted(
            negated_norms, negated_norms[start] * _BUCKET_LENGTH_RATIO, side="right"
        )
        buckets.append(order[start : min(stop, start + _BUCKET_ROWS)])
        start += len(buckets[-1])
    return buckets


def _prune(
    queries: _VectorBatch,
    candidates: _VectorBatch,
    bucket: np.ndarray,
    to_beat: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of queries that must scan `bucket` and a mask of candidates to verify."""
    to_beat = to_beat - _TOLERANCE * np.abs(to_beat)
    upper_bounds = queries.lengths * candidates.lengths[bucket[0]]
    active_queries = np.flatnonzero(upper_bounds >= to_beat)
    min_cosines = to_beat[active_queries] / np.maximum(upper_bounds[active_queries], 1)
    use_coordinates = min_cosines >= _COORDINATE_THRESHOLD

    mask = np.empty((len(active_queries), len(bucket)), bool)
    norm_pruning_queries = active_queries[~use_coordinates]
    norm_products = np.outer(
        queries.lengths[norm_pruning_queries], candidates.lengths[bucket]
    )
    mask[~use_coordinates] = norm_products >= to_beat[norm_pruning_queries, None]
    mask[use_coordinates] = _cosine_bound_mask(
        queries.directions[active_queries[use_coordinates]],
        min_cosines[use_coordinates],
        candidates.directions[bucket],
    )
    return active_queries, mask


def _cosine_bound_mask(
    queries: np.ndarray, min_cosines: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidates that could meet each query's cosine threshold.

    Only the query's largest-magnitude coordinates are checked. The bound holds because the angle
    between two unit vectors is at least the difference between their angles to any one axis.
    """
    mask = np.ones((len(queries), len(candidates)), bool)
    max_angle = np.arccos(min_cosines) + _TOLERANCE
    for axis in np.argsort(-np.abs(queries), axis=1).T[:_FOCUS_COORDINATES]:
        angle = np.arccos(queries[np.arange(len(queries)), axis].clip(-1, 1))
        low, high = np.cos(np.clip([angle + max_angle, angle - max_angle], 0, np.pi))
        coordinates = candidates.T[axis]
        mask &= (coordinates >= low[:, None] - _TOLERANCE) & (
            coordinates <= high[:, None] + _TOLERANCE
        )
    return mask


def _inner_products(
    left: _VectorBatch, rows: np.ndarray, right: _VectorBatch, columns: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 matmul when it is lossless."""
    upper_bound = left.lengths[rows].max(initial=0) * right.lengths[columns].max(
        initial=0
    )
    dtype = np.float64 if upper_bound < 2.0**52 else np.int64
    return (
        left.values[rows].astype(dtype) @ right.values[columns].astype(dtype).T
    ).astype(np.int64)
