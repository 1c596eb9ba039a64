"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from servicebay.llm.tasks import store


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node. Component roots are omitted.

    Each iteration is materialized to the shared directory. Neighbor lists are never collected: they are reduced
    to their minimum before the shuffle, and Spark can split joins skewed by a high-degree node.
    """
    oriented = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = store(oriented.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("node", "lowest")
    # A null-safe join reshuffles both sides on a derived key, which lets AQE split skewed partitions.
    return edges.join(min_neighbours, col(join_key).eqNullSafe(col("node")), "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its smallest neighbor."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = _with_min_neighbour(edges, "high")
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()
