"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from spinney.llm.documents import MAX_BROADCAST_KEYS, materialize
from spinney.storage import broadcast_if_small


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component, given edges ``(a, b)``.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints (Liu and
    Tarjan, 2019), which halves path lengths. The edge count never grows, and even a high-degree
    node joins against only one parent row.
    """
    edges = materialize(_canonicalize_edges(input_edges.withColumn("moved", lit(True))))
    while not edges.filter("moved").isEmpty():
        parents = broadcast_if_small(
            edges.groupBy("high").agg(F.min("low").alias("parent")), MAX_BROADCAST_KEYS
        )
        edges_with_parents = edges.join(
            parents.toDF("high", "high_parent"), "high"
        ).join(parents.toDF("low", "low_parent"), "low", "left")
        is_parent_edge = col("low") == col("high_parent")
        updated_edges = edges_with_parents.select(
            when(is_parent_edge, col("high")).otherwise(col("high_parent")).alias("a"),
            coalesce("low_parent", "low").alias("b"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
        )
        edges = materialize(_canonicalize_edges(updated_edges))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [greatest("a", "b").alias("high"), least("a", "b").alias("low")]
    return edges.filter("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))
