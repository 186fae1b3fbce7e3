"""Level-wise frequent itemset mining using joins and counts.

MLlib's FP-growth builds the tree of all of an item's baskets inside one task, and overflows the
stack on a basket of a few hundred items. Here each row represents one itemset in one basket, so a
hot item or a very large basket is distributed across all tasks.

An itemset is extended only with a more frequent item that forms a frequent pair with its last item.
Each itemset is thus generated once, and the items in the most pairs have the fewest extensions.
"""

import dataclasses
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import (
    BLOCK_SIZE,
    PAIR_COLUMNS,
    Baskets,
    build_baskets,
    count_cooccurrences,
)
from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import materialize


def find_frequent_itemsets(
    basket_items: DataFrame,
    keys: Sequence[str],
    min_support: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each sorted set of `items` found in at least `min_support` baskets, with its count.

    The count is in `baskets`. The input must be unique per basket and `item`, and cheap to rescan.
    """
    frequent_items = _filter_by_min_support(basket_items, "item", min_support)
    baskets = build_baskets(
        join_per_key(basket_items, frequent_items, ["item"], "left_semi"),
        keys,
        block_size,
    )
    baskets = dataclasses.replace(baskets, ordinary=materialize(baskets.ordinary))
    extensions = materialize(
        _orient_pairs_by_frequency(
            count_cooccurrences(baskets, min_support), frequent_items
        )
    )

    levels = [
        frequent_items.select(F.array("item").alias("items"), "baskets"),
        extensions.select(F.array("last", "item"), "baskets"),
    ]
    itemsets = _extend_itemsets(_build_singleton_itemsets(baskets), extensions, baskets)
    while True:
        candidates = materialize(_extend_itemsets(itemsets, extensions, baskets))
        level = _filter_by_min_support(candidates, "items", min_support)
        if level.isEmpty():
            return reduce(DataFrame.union, levels).withColumn(
                "items", F.sort_array("items")
            )
        levels.append(level)
        itemsets = join_per_key(candidates, level, ["items"], "left_semi")


def _filter_by_min_support(df: DataFrame, column: str, min_support: int) -> DataFrame:
    counts = df.groupBy(column).agg(F.count("*").alias("baskets"))
    return materialize(counts.filter(F.col("baskets") >= min_support))


def _orient_pairs_by_frequency(
    pairs: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Orient each pair from its less frequent item (`last`) to its more frequent one (`item`)."""
    for item_col in PAIR_COLUMNS:
        pairs = join_per_key(
            pairs, frequent_items.toDF(item_col, f"{item_col}_baskets"), [item_col]
        )
    sort_keys = [
        F.struct(
            F.col(f"{item_col}_baskets").alias("baskets"), F.col(item_col).alias("item")
        )
        for item_col in PAIR_COLUMNS
    ]
    return pairs.select(
        F.least(*sort_keys)["item"].alias("last"),
        F.greatest(*sort_keys)["item"].alias("item"),
        F.col("together").alias("baskets"),
    )


def _build_singleton_itemsets(baskets: Baskets) -> DataFrame:
    """Build the 1-itemsets of each basket with more than two items."""
    itemsets = baskets.ordinary.filter(F.size("contents") > 2).withColumn(
        "last", F.explode("contents")
    )
    if baskets.large is not None:
        large_basket_items = baskets.large.select(
            *baskets.key, F.col("item").alias("last")
        )
        itemsets = itemsets.unionByName(large_basket_items, allowMissingColumns=True)
    return itemsets.withColumn("items", F.array("last"))


def _extend_itemsets(
    itemsets: DataFrame, extensions: DataFrame, baskets: Baskets
) -> DataFrame:
    """Extend each itemset by one item, for every extension found in the same basket."""
    candidates = itemsets.join(extensions.select("last", "item"), "last")
    matched = candidates.filter(F.array_contains("contents", F.col("item")))
    if baskets.large is not None:
        large_basket_candidates = candidates.filter(F.isnull("contents"))
        matched = matched.unionByName(
            large_basket_candidates.join(
                baskets.large, [*baskets.key, "item"], "left_semi"
            )
        )
    extended_cols = {
        "items": F.array_append("items", F.col("item")),
        "last": F.col("item"),
    }
    return matched.withColumns(extended_cols).drop("item")
