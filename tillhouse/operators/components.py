"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain converges in a logarithmic number of steps. A step only needs each node's minimum
neighbour, so no task ever holds all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_per_key
from tillhouse.runtime import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` that is connected to another with the minimum node of its `component`."""
    oriented_edges = materialize(
        edges.filter(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
    )
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    members = oriented_edges.toDF("node", "component")
    return members.union(oriented_edges.select("low").distinct().select("low", "low"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_per_key(edges, min_neighbours, ["low"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_per_key(edges, _get_min_neighbours(edges), ["high"])
    return joined.select(endpoint.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check for the fixed point, where every node with a smaller neighbour has no other edge."""
    endpoints = edges.select(
        F.col("high").alias("node"), F.lit(True).alias("is_leaf")
    ).union(edges.select("low", F.lit(False)))
    is_unconverged = (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()
