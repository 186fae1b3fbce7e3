"""Next-product recommendations for each customer.

The model assumes that a customer picks a scope, then a product within it in proportion to
popularity. A scope is either a category, weighted by the customer's purchases in it, or the whole
catalogue, weighted by `EXPLORATION_WEIGHT`. A product's score is its likelihood of being picked.

The ranking within a scope is the same for all customers. A customer's top `n` new products are
therefore among the top `n + already bought` of their scopes, and only those need to be scored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import all_not_null
from tillhouse.operators.joins import join_per_key
from tillhouse.operators.sequences import Sequences
from tillhouse.runtime import materialize

EXPLORATION_WEIGHT = 5.0

_SCOPE_KEYS = ["whole_range", "category"]


def recommend(sales: DataFrame, top_n: int = 10, held_out_days: int = 0) -> DataFrame:
    """Return up to `top_n` products per customer that others have bought and the customer has not.

    If `held_out_days` is set, that many of the latest days are held out for evaluation.
    """
    purchases = sales.filter(
        all_not_null("customer_id", "product_sku", "transaction_date")
        & (F.col("quantity") > 0)
    )
    if held_out_days:
        purchases = materialize(
            purchases.groupBy("customer_id", "product_sku", "category").agg(
                F.min("transaction_date").alias("first_day"),
                F.max("transaction_date").alias("last_day"),
            )
        )
        last_day = purchases.agg(F.max("last_day")).scalar()
        purchases = purchases.filter(F.datediff(last_day, "first_day") >= held_out_days)
    history = materialize(
        purchases.groupBy("customer_id", "product_sku").agg(
            F.min("category").alias("category")
        )
    )
    products = materialize(_aggregate_product_popularity(history))

    candidates = join_per_key(
        _generate_candidate_ranks(history, products, top_n),
        _rank_by_popularity(products),
        [*_SCOPE_KEYS, "place"],
        "inner",
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_sku"
    )
    return (
        candidates.groupBy("customer_id", "product_sku")
        .agg(F.max(F.col("buyers") * F.col("appeal")).alias("score"))
        .join(history, ["customer_id", "product_sku"], "left_anti")
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("position"),
            "product_sku",
        )
        .filter(F.col("position") <= top_n)
    )


def _aggregate_product_popularity(history: DataFrame) -> DataFrame:
    """Return each product's number of `buyers` and its most common category, preferring non-null."""
    category_priority = F.struct(all_not_null("category"), "count", "category")
    return (
        history.groupBy("product_sku", "category")
        .count()
        .groupBy("product_sku")
        .agg(
            F.sum("count").alias("buyers"),
            F.max(category_priority)["category"].alias("category"),
        )
    )


def _expand_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its category and once for the whole catalogue."""
    return df.withColumn("whole_range", F.explode(F.lit([False, True]))).withColumn(
        "category", F.when(~F.col("whole_range"), F.col("category"))
    )


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    by_popularity = Sequences(_SCOPE_KEYS, [F.desc("buyers"), "product_sku"])
    return by_popularity.numbered(_expand_scopes(products), "place")


def _generate_candidate_ranks(
    history: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the ranks to score per customer and scope, with the per-buyer weight (`appeal`)."""
    purchases = join_per_key(history.drop("category"), products, ["product_sku"])
    scope_counts = (
        _expand_scopes(purchases).groupBy("customer_id", *_SCOPE_KEYS).count()
    )
    categories = products.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    exploration = EXPLORATION_WEIGHT / products.agg(F.sum("buyers")).scalar()
    affinity = F.when(F.col("whole_range"), 0).otherwise(
        F.col("count") / F.col("category_buyers")
    )
    return join_per_key(scope_counts, categories, ["category"]).select(
        "customer_id",
        *_SCOPE_KEYS,
        (exploration + affinity).alias("appeal"),
        F.explode(F.sequence(F.lit(1), F.col("count") + top_n)).alias("place"),
    )
