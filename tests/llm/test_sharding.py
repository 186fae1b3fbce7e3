"""Test that shards are balanced by bytes, range-partitioned on metadata and have contiguous slots."""

import random
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import keeps_clashing_columns, with_conflicting_columns
from tillhouse.llm.sharding import assign_shards, with_slots, write_shards


def collect_shards(
    spark, rows, dimensions: list[str], num_shards: int, **options
) -> dict[int, list]:
    df = spark.createDataFrame(
        rows, "doc_id long, source string, age double, bytes long"
    )
    df = with_conflicting_columns(df)
    options = options or {"shards": num_shards}
    sharded_df = assign_shards(df, F.col("bytes"), dimensions, ["doc_id"], **options)
    rows_by_shard = defaultdict(list)
    for row in with_slots(sharded_df, ["doc_id"]).orderBy("slot").collect():
        assert row.slot == len(rows_by_shard[row.shard]) and 0 <= row.shard < num_shards
        rows_by_shard[row.shard].append(row)
    assert sum(map(len, rows_by_shard.values())) == len(rows)
    assert all(map(keeps_clashing_columns, rows_by_shard.values()))
    return rows_by_shard


def skewed_rows(num_rows: int) -> list[tuple]:
    """Generate skewed rows, half of which share the same value in every dimension."""
    rng = random.Random(0)
    random_rows = [
        (rng.choice("abcd"), rng.random(), rng.randint(1, 200)) for _ in range(num_rows)
    ]
    return [
        (n, *(row if n % 2 else ("hot", 0.5, 100))) for n, row in enumerate(random_rows)
    ]


def test_shard_bytes_are_balanced_within_one_row_despite_skew(spark):
    rows = skewed_rows(5000)
    total_bytes = sum(row[-1] for row in rows)
    shards = collect_shards(
        spark, rows, ["source", "age", "bytes"], 7, target_bytes=total_bytes // 7 + 1
    )
    assert len(shards) == 7
    assert all(
        abs(sum(row.bytes for row in shard_rows) - total_bytes / 7) <= 200
        for shard_rows in shards.values()
    )


def test_shards_are_range_partitioned_on_both_dimensions(spark):
    shards = collect_shards(
        spark, skewed_rows(2000)[1::2], ["age", "bytes"], 4
    ).values()
    bounding_boxes = [
        [
            (
                min(row[column] for row in shard_rows),
                max(row[column] for row in shard_rows),
            )
            for column in ("age", "bytes")
        ]
        for shard_rows in shards
    ]
    for left_box, right_box in combinations(bounding_boxes, 2):
        assert any(
            a[1] <= b[0] or b[1] <= a[0]
            for a, b in zip(left_box, right_box, strict=True)
        )
    assert all(
        age_range[1] - age_range[0] < 0.6 and size_range[1] - size_range[0] < 160
        for age_range, size_range in bounding_boxes
    )


@pytest.mark.parametrize("shards", [1, 12])
def test_assigns_every_edge_case_row_to_a_shard(spark, shards):
    rows = [(None, None, None, None), *[(1, "a", 1.0, 5)] * 3, (2, "", float("nan"), 0)]
    rows += [(3, "b", float("inf"), -4), (4, "c", -1e308, 10**12), (5, "c", 1e308, 1)]
    collect_shards(spark, rows, ["source", "age", "bytes"], shards)


def test_empty_input_produces_no_shards(spark):
    assert collect_shards(spark, [], ["source", "age"], 3) == {}


def test_each_shard_is_written_as_one_sorted_file(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(99, -1, -1), F.lit(1), ["id"], ["id"], target_bytes=50
    )
    write_shards(sharded_df, ["id"], str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [pq.read_table(file)["id"].to_pylist() for file in files] == [
        list(range(50)),
        list(range(50, 100)),
    ]
