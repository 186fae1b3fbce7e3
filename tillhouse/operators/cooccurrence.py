"""Exact co-occurrence counts of item pairs, for baskets of any size.

Pairs are only generated from blocks of about `block_size` items and are pre-aggregated before the
shuffle. An ordinary basket is one block. A large basket would produce a quadratic number of pairs,
so it is first pruned by a prefix filter, as in set-similarity joins:

a pair with a support of at least `m` still co-occurs in some basket if each item is pruned from up
to `m - 1` of its largest baskets. Candidate pairs are generated without those entries, and the
pruned baskets are then looked up for the pairs that can still reach `m`. The rest of a large basket
is paired block by block, across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import materialize

PAIR_COLUMNS = ["item_a", "item_b"]
BLOCK_SIZE = 64


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size into two representations.

    `ordinary` has one row of sorted `contents` per basket of two to `block` items. `large` has one
    row per `key` and `item` of the larger baskets, with their `size`; it is None if there are none.
    """

    ordinary: DataFrame
    large: DataFrame | None
    key: Sequence[str]
    block: int


def build_baskets(
    basket_items: DataFrame, keys: Sequence[str], block_size: int = BLOCK_SIZE
) -> Baskets:
    """Split baskets by size. The input must be unique per basket and `item`, and cheap to rescan."""
    sizes = basket_items.groupBy(*keys).agg(F.count("*").alias("size"))
    oversized = sizes.filter(F.col("size") > block_size)
    large_baskets = None
    if not oversized.isEmpty():
        large_baskets = materialize(
            join_per_key(basket_items, oversized, keys, "inner")
        )
        basket_items = join_per_key(basket_items, oversized, keys, "left_anti")
    grouped = basket_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("contents")
    )
    return Baskets(
        grouped.select("contents").filter(F.size("contents") > 1),
        large_baskets,
        keys,
        block_size,
    )


def count_cooccurrences(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that occur `together` in at least `min_support` baskets."""
    occurrences = _generate_single_block_pairs(baskets.ordinary)
    if baskets.large is not None:
        cutoffs = materialize(_compute_size_cutoffs(baskets.large, min_support - 1))
        retained_items = join_per_key(
            baskets.large, cutoffs, ["item"], "left_anti", _is_pruned()
        )
        partial_counts = _sum_pair_counts(
            occurrences.union(_generate_blocked_pairs(retained_items, baskets))
        )
        occurrences = _add_pruned_cooccurrences(
            partial_counts, cutoffs, baskets, min_support
        )
    return _sum_pair_counts(occurrences).filter(F.col("together") >= min_support)


def _select_pair_occurrences(
    item_a: Column | str, item_b: Column | str, df: DataFrame
) -> DataFrame:
    return df.select(item_a, item_b, F.lit(1)).toDF(*PAIR_COLUMNS, "together")


def _sum_pair_counts(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*PAIR_COLUMNS).agg(F.sum("together").alias("together"))


def _generate_single_block_pairs(ordinary_baskets: DataFrame) -> DataFrame:
    exploded = ordinary_baskets.select(
        "contents", F.posexplode("contents").alias("index", "first")
    )
    later_items = F.slice("contents", F.col("index") + 2, F.size("contents"))
    return _select_pair_occurrences("first", F.explode(later_items), exploded)


def _compute_size_cutoffs(large_baskets: DataFrame, max_pruned: int) -> DataFrame:
    """Find each item's smallest basket size (`cut`) with at most `max_pruned` baskets at or above it.

    `left_out` counts those baskets. The window runs over distinct sizes, so it stays small even for
    a hot item.
    """
    size_window = Window.partitionBy("item").orderBy(F.desc("size"))
    return (
        large_baskets.groupBy("item", "size")
        .count()
        .withColumn("left_out", F.sum("count").over(size_window))
        .filter(F.col("left_out") <= max_pruned)
        .groupBy("item")
        .agg(F.min("size").alias("cut"), F.max("left_out").alias("left_out"))
    )


def _is_pruned() -> Column:
    return F.col("size") >= F.col("cut")


def _generate_blocked_pairs(basket_items: DataFrame, baskets: Baskets) -> DataFrame:
    """Generate pairs by hashing each basket's items into blocks, with one join key per block pair."""
    keys = baskets.key
    block_count = F.ceil(F.col("size") / baskets.block)
    blocks = basket_items.groupBy(
        *keys,
        block_count.alias("blocks"),
        F.pmod(F.xxhash64("item"), block_count).alias("own"),
    ).agg(F.collect_list("item").alias("items"))
    block_id, items = F.col("own"), F.col("items")
    right_block_id = F.explode(F.sequence(block_id, F.col("blocks") - 1))
    left_block_id = F.explode(F.sequence(F.lit(0), block_id))
    left_blocks = blocks.select(
        *keys, block_id.alias("i"), right_block_id.alias("j"), items.alias("lefts")
    )
    right_blocks = blocks.select(
        *keys, left_block_id.alias("i"), block_id.alias("j"), items.alias("rights")
    )
    pairs = (
        left_blocks.join(right_blocks.hint("merge"), [*keys, "i", "j"])
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .filter((F.col("i") < F.col("j")) | (F.col("left") < F.col("right")))
    )
    return _select_pair_occurrences(
        F.least("left", "right"), F.greatest("left", "right"), pairs
    )


def _add_pruned_cooccurrences(
    partial_counts: DataFrame, cutoffs: DataFrame, baskets: Baskets, min_support: int
) -> DataFrame:
    """Return the pairs that can still reach `min_support`, plus their occurrences in pruned baskets.

    The item with the lower cutoff was pruned from every basket in which the pair went uncounted.
    """

    def build_lookup(item_col: str, partner_col: str) -> Column:
        cutoff = F.col(f"cut_of_{item_col}")
        return cutoff.withField("item", F.col(item_col)).withField(
            "partner", F.col(partner_col)
        )

    for item_col in PAIR_COLUMNS:
        item_cutoffs = cutoffs.select("item", F.struct("cut", "left_out")).toDF(
            item_col, f"cut_of_{item_col}"
        )
        partial_counts = join_per_key(partial_counts, item_cutoffs, [item_col])
    lower_cutoff = F.least(
        build_lookup("item_a", "item_b"), build_lookup("item_b", "item_a")
    ).alias("lower")
    can_reach_support = (
        F.col("together") + null_to_zero("lower.left_out") >= min_support
    )
    candidates = materialize(
        partial_counts.select(*PAIR_COLUMNS, "together", lower_cutoff).filter(
            can_reach_support
        )
    )

    pruned_items = join_per_key(
        baskets.large, cutoffs, ["item"], "left_semi", _is_pruned()
    )
    partners = baskets.large.withColumnRenamed("item", "partner")
    pruned_occurrences = (
        candidates.select(*PAIR_COLUMNS, "lower.item", "lower.partner")
        .join(pruned_items, "item")
        .join(partners, [*baskets.key, "partner"], "left_semi")
    )
    return candidates.drop("lower").union(
        _select_pair_occurrences(*PAIR_COLUMNS, pruned_occurrences)
    )
