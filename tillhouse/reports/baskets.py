"""Market basket analysis.

A basket is the set of products that one customer bought in one store on one day.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.functions.numbers import null_to_zero, safe_divide
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    PAIR_COLUMNS,
    build_baskets,
    count_cooccurrences,
)
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import materialize

BASKET_KEYS = ["customer_id", "store_id", "transaction_date"]


def product_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that share at least `min_baskets` baskets, with confidence and lift."""
    entries = _build_basket_entries(sales)
    total_baskets = entries.agg(F.count_distinct(*BASKET_KEYS)).scalar()
    pair_count = F.col("together")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return _count_pairs(entries, min_baskets).select(
        F.col("item_a").alias("sku_a"),
        F.col("item_b").alias("sku_b"),
        pair_count.alias("baskets_both"),
        count_a,
        count_b,
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count / count_a * total_baskets / count_b).alias("lift"),
    )


def frequent_product_sets(
    sales: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(5, 10_000)
) -> DataFrame:
    """Find frequent itemsets of any size that meet both `min_baskets` and `min_support`."""
    entries = _build_basket_entries(sales)
    total_baskets = entries.agg(F.count_distinct(*BASKET_KEYS)).first()[0]
    min_support_count = max(min_baskets, math.ceil(min_support * total_baskets))
    return find_frequent_itemsets(entries, BASKET_KEYS, min_support_count).select(
        F.col("items").alias("product_skus"),
        F.size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def product_families(
    sales: DataFrame, min_baskets: int = 2, min_percent: int = 5
) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph.

    An edge connects two products that share at least `min_baskets` baskets and have a Jaccard
    similarity of at least `min_percent` percent. A family is identified by its lowest SKU.
    """
    entries = _build_basket_entries(sales)
    union_count = F.col("baskets_a") + F.col("baskets_b") - F.col("together")
    is_similar = F.col("together") * 100 >= union_count * min_percent
    edges = materialize(
        _count_pairs(entries, min_baskets).filter(is_similar).select(*PAIR_COLUMNS)
    )

    components = connected_components(edges, *PAIR_COLUMNS).withColumnRenamed(
        "node", "item"
    )
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("family_size")
    )
    degrees = (
        edges.select(F.explode(F.array(*PAIR_COLUMNS)).alias("item"))
        .groupBy("item")
        .count()
    )
    return (
        entries.select("item")
        .distinct()
        .join(join_per_key(components, component_sizes, ["component"]), "item", "left")
        .join(degrees, "item", "left")
        .select(
            F.col("item").alias("product_sku"),
            F.coalesce("component", "item").alias("family_sku"),
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
            null_to_zero("count").alias("links"),
        )
    )


def _build_basket_entries(sales: DataFrame) -> DataFrame:
    valid_sales = sales.filter(
        all_not_null(*BASKET_KEYS, "product_sku") & (F.col("quantity") > 0)
    )
    return materialize(
        valid_sales.select(*BASKET_KEYS, F.col("product_sku").alias("item")).distinct()
    )


def _count_baskets_per_item(entries: DataFrame) -> DataFrame:
    return entries.groupBy("item").agg(F.count("*").alias("baskets"))


def _count_pairs(entries: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs with their co-occurrence count (`together`) and each item's basket count."""
    item_counts = _count_baskets_per_item(entries)
    pairs = count_cooccurrences(build_baskets(entries, BASKET_KEYS), min_baskets)
    pairs = join_per_key(pairs, item_counts.toDF("item_a", "baskets_a"), ["item_a"])
    return join_per_key(pairs, item_counts.toDF("item_b", "baskets_b"), ["item_b"])
