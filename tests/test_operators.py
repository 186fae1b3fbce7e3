"""Test generic operators against brute force, including low limits that force large-group paths."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import day, create_df
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tillhouse.operators.clipping import CLIP_TOLERANCE, sigma_clip
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import build_baskets, count_cooccurrences
from tillhouse.operators.frequent_items import update_counters
from tillhouse.operators.history import build_attribute_history
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.sequences import Sequences, compute_rank_counts


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.fixture
def many_slices(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 9,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def baskets(draw) -> list[list[int]]:
    random_baskets = [
        draw.sample(range(14), draw.choice([1, 2, 3, 3, 4, 7, 9])) for _ in range(40)
    ]
    return random_baskets + [
        [2, 3, 5, 7, 11, extra_item] for extra_item in (0, 1, 4, 20)
    ]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, "basket int, item int", rows)


def count_itemsets(baskets, sizes) -> Counter:
    return Counter(
        subset
        for basket in baskets
        for n in sizes
        for subset in combinations(sorted(basket), n)
    )


@pytest.mark.usefixtures("many_slices")
def test_running_totals_and_lag_span_partition_boundaries(spark, draw):
    lengths = {"hot": 300, None: 60, "a": 1, "z": 5}
    values = {
        key: [draw.randint(-9, 9) for _ in range(count)]
        for key, count in lengths.items()
    }
    rows = [
        (key, step, value) for key in values for step, value in enumerate(values[key])
    ]
    sequences = Sequences(["key"], ["step"])

    sliced_df = sequences.slice(
        create_df(spark, "key string, step int, value int", rows)
    )
    result_df = sequences.with_running_totals(sliced_df, so_far=F.col("value"))
    result_df = sequences.with_previous(result_df, "before", F.col("value"))

    assert (
        max(
            count
            for _, count in collect_sorted_tuples(sliced_df.groupBy("slice").count())
        )
        < 100
    )
    expected = [
        {
            "key": key,
            "step": step,
            "so_far": running_total,
            "before": [None, *series][step],
        }
        for key, series in values.items()
        for step, running_total in enumerate(accumulate(series))
    ]
    assert_same_rows(result_df.drop("slice", "value"), expected)


@pytest.mark.usefixtures("many_slices")
def test_rank_counts_group_tied_values(spark, draw):
    values = [draw.randint(-20, 20) for _ in range(100)] + [3] * 50
    expected = []
    for value in sorted(set(values)):
        at_or_above = [other for other in values if other >= value]
        expected.append(
            (
                value,
                len(at_or_above) - values.count(value),
                len(at_or_above),
                sum(at_or_above),
            )
        )
    df = create_df(spark, "value int", [(value,) for value in values])
    assert collect_sorted_tuples(compute_rank_counts(df, "value")) == expected


def test_connected_components_on_chain_star_and_cycle_graphs(spark, draw):
    nodes = draw.sample(range(1000), 100)
    chain = nodes[:60]
    star = nodes[60:90]
    cycle = nodes[90:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1]),
        (cycle[1], cycle[0]),
        (1001, 1001),
        (1002, None),
    ]
    result_df = connected_components(create_df(spark, "a int, b int", edges), "a", "b")
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert collect_sorted_tuples(result_df) == sorted(expected)


@pytest.mark.parametrize(("block", "at_least"), [(64, 3), (3, 1), (3, 3), (2, 6)])
def test_cooccurrence_counts_match_brute_force(spark, baskets, block, at_least):
    baskets_df = build_baskets(
        create_basket_items_df(spark, baskets), ["basket"], block
    )
    expected = [
        (*pair, n) for pair, n in count_itemsets(baskets, [2]).items() if n >= at_least
    ]
    assert (
        collect_sorted_tuples(count_cooccurrences(baskets_df, at_least))
        == sorted(expected)
        != []
    )


@pytest.mark.parametrize("block", [64, 3])
def test_frequent_itemsets_match_brute_force(spark, baskets, block):
    counts = count_itemsets(baskets, range(1, 10))
    expected = sorted((list(items), n) for items, n in counts.items() if n >= 4)
    assert max(len(items) for items, _ in expected) >= 4
    assert (
        collect_sorted_tuples(
            find_frequent_itemsets(
                create_basket_items_df(spark, baskets), ["basket"], 4, block
            )
        )
        == expected
    )


def test_frequent_itemsets_avoid_pair_explosion_on_large_baskets(spark):
    all_items = range(60_000)
    basket_items_df = create_basket_items_df(
        spark, [all_items, all_items, [1, 2, 3], *([n] for n in all_items)]
    )
    itemsets_df = find_frequent_itemsets(basket_items_df, ["basket"], 3)
    expected = [([1, 2], 3), ([1, 2, 3], 3), ([1, 3], 3), ([2, 3], 3)]
    assert collect_sorted_tuples(itemsets_df.filter(F.size("items") > 1)) == expected
    assert itemsets_df.count() == len(all_items) + len(expected)


def test_sigma_clip_matches_python_reference(spark, draw):
    series = {
        "spiky": [draw.gauss(4, 1) for _ in range(200)] + [30.0, -500.0, 9000.0],
        "constant": [0.1] * 50,
        "short": [1.0] * 15 + [99.0],
        None: [5.0],
    }
    expected = []
    for key, values in series.items():
        iterations = [values]
        while True:
            inliers = iterations[-1]
            mean, threshold = (
                statistics.fmean(inliers),
                3 * statistics.pstdev(inliers) + CLIP_TOLERANCE,
            )
            if (
                next_inliers := [
                    value for value in inliers if abs(value - mean) <= threshold
                ]
            ) == inliers:
                break
            iterations.append(next_inliers)
        counts = (len(iterations) - 1, len(inliers), len(values) - len(inliers))
        expected.append((key, *counts, mean, min(inliers), max(inliers)))

    rows = [(key, value) for key, values in series.items() for value in values]
    df = create_df(spark, "key string, value double", rows)
    result_df = sigma_clip(df, ["key"], "value")
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


def test_counters_respect_capacity_and_error_bound(spark, draw):
    capacity = 9
    items = [int(draw.paretovariate(0.6)) % 500 for _ in range(3000)]
    counters_df = create_df(spark, "item int, counted bigint", [])
    for batch in (sorted(items)[start : start + 1000] for start in (2000, 0, 1000)):
        batch_df = create_df(spark, "item int", [(item,) for item in batch])
        counters_df = update_counters(counters_df, batch_df, "item", capacity)
    estimated_counts = dict(collect_sorted_tuples(counters_df))
    assert len(estimated_counts) <= capacity < len(set(items))
    for item, count in Counter(items).items():
        assert 0 <= count - estimated_counts.get(item, 0) <= len(items) / (capacity + 1)


def test_attribute_history_uses_most_frequent_value_per_day(spark):
    names = {0: ["old"], 1: ["old", "old", "typo"], 4: ["new", None, None], 9: ["old"]}
    rows = [("k", day(offset), name) for offset in names for name in names[offset]]
    df = create_df(spark, "key string, day date, name string", rows)
    assert collect_sorted_tuples(
        build_attribute_history(df, "key", "day", ["name"])
    ) == [
        ("k", 1, "old", day(0), day(4), False),
        ("k", 2, "new", day(4), day(9), False),
        ("k", 3, "old", day(9), None, True),
    ]


def test_sigma_clip_retains_long_constant_series(spark):
    constant_df = spark.range(1_000_001).select(
        F.lit("stuck").alias("key"), F.lit(9999999.9).alias("v")
    )
    expected = ("stuck", 0, 1_000_001, 0, 9999999.9, 9999999.9, 9999999.9)
    assert collect_sorted_tuples(sigma_clip(constant_df, ["key"], "v")) == [expected]


def test_attribute_history_keeps_keys_with_always_null_attributes(spark):
    rows = [
        ("k", day(0), None, None),
        ("k", day(1), "old", None),
        ("k", day(2), None, None),
    ]
    rows += [
        ("k", day(3), "new", None),
        ("k", None, "stray", None),
        ("undated", None, None, 7),
    ]
    df = create_df(spark, "key string, day date, name string, size int", rows)
    assert collect_sorted_tuples(
        build_attribute_history(df, "key", "day", ["name", "size"])
    ) == [
        ("k", 1, "old", None, day(0), day(3), False),
        ("k", 2, "new", None, day(3), None, True),
        ("undated", 1, None, 7, None, None, True),
    ]
