"""Tests that the pruned top-k search exactly matches a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm import top_k


def brute_force_top_k(
    rows: list[tuple[int, list[int]]], query_stride: int, k: int
) -> list[tuple]:
    results = []
    for query_index, (query_id, query) in enumerate(rows):
        if query_id % query_stride == 0:
            candidates = (row for index, row in enumerate(rows) if index != query_index)
            scored = sorted(
                (-sum(a * b for a, b in zip(query, v)), i) for i, v in candidates
            )[:k]
            results += [
                (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)
            ]
    return sorted(results)


def generate_clustered_vectors(count: int) -> list[tuple[int, list[int]]]:
    """Generate vectors clustered by direction, with varied norms, to trigger both pruning rules."""
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(9, 8))[rng.integers(9, size=count)]
    directions += rng.normal(0, 0.1, (count, 8))
    return list(
        enumerate((directions * rng.lognormal(3, 0.7, (count, 1))).astype(int).tolist())
    )


def collect_top_k(spark, rows, query_stride: int, k: int) -> list[tuple]:
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    result_df = top_k.top_inner_products(
        vectors_df, F.col("vec_id") % query_stride == 0, k, 40, 500
    )
    return sorted(map(tuple, result_df.collect()))


def test_matches_brute_force_across_blocks_and_shards(spark):
    rows = generate_clustered_vectors(1500) + [
        (2000 + i, [90, -3, 5, 0, 0, 7, 1, 1]) for i in range(700)
    ]
    assert collect_top_k(spark, rows, 20, 5) == brute_force_top_k(rows, 20, 5)


@pytest.mark.parametrize("k", [1, 7])
def test_lower_bounds_preserve_ties_zeros_and_negative_scores(spark, k):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.integers(0, 4, (200, 2)).tolist()))
    rows += [
        (200, [-1, -2]),
        (205, [0, 0]),
        (210, [3 * 10**9, 0]),
        (215, [3 * 10**9, 1]),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    result_df = top_k.top_inner_products(vectors_df, F.col("vec_id") % 5 == 0, k, 16, 5)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(rows, 5, k)


def test_low_norm_vectors_are_pruned_before_tile_search(spark, monkeypatch):
    rows = [(n, [1000 + n, 900] if n < 30 else [n % 7, 1]) for n in range(3000)]
    candidate_count = spark.sparkContext.accumulator(0)
    search_tile = top_k.search_tile

    def search_tile_spy(queries, candidates, *args):
        candidate_count.add(candidates.num_rows)
        return search_tile(queries, candidates, *args)

    monkeypatch.setattr(top_k, "search_tile", search_tile_spy)
    assert collect_top_k(spark, rows, 100, 3) == brute_force_top_k(rows, 100, 3)
    assert 30 <= candidate_count.value < 600


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_vectors(spark, k):
    large_value = 2 * 10**9 + 1
    rows = [
        (0, [0, 0]),
        (2, [3, -4]),
        (2, [3, -4]),
        (3, [-3, 4, 9]),
        (4, []),
        (6, [large_value, 7]),
    ]
    rows += [(8, [large_value, 8]), (-2, [-1]), (5, [3, -4])]
    invalid_rows = [(None, [1, 1]), (10, None), (12, [1, None]), (14, [2**62, 2**62])]
    assert collect_top_k(spark, rows + invalid_rows, 2, k) == brute_force_top_k(
        rows, 2, k
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (3, [2])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert collect_top_k(spark, rows, 2, 3) == []


def test_norm_and_coordinate_pruning_both_reduce_comparisons(monkeypatch):
    ids, vectors = zip(*generate_clustered_vectors(6000), strict=True)
    table = pa.table({"row": ids, "vec_id": ids, "vector": vectors})
    prune = top_k._prune

    def count_verified_pairs() -> int:
        prune_results = []

        def prune_spy(*args):
            prune_results.append(prune(*args))
            return prune_results[-1]

        monkeypatch.setattr(top_k, "_prune", prune_spy)
        top_k.search_tile(table[:50], table, 40)
        return sum(mask.sum() for _, mask in prune_results)

    pairs_with_both_rules = count_verified_pairs()
    monkeypatch.setattr(top_k, "_COORDINATE_THRESHOLD", 2)
    assert pairs_with_both_rules < count_verified_pairs() < 0.2 * 50 * 6000


def test_quantize_rounds_down_and_nulls_invalid_components(spark):
    values = [0.999, -0.001, float("nan"), float("-inf"), 1e30, None]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(top_k.quantize(F.col("embedding"))).first()[0] == [
        63,
        -1,
        *[None] * 4,
    ]
