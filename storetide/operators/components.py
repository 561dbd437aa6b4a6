"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, the edge count never grows, and a node's neighbours are
only ever aggregated to their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from storetide.operators.joins import join_skew_aware
from storetide.sources.scratch import IterationStore


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per non-isolated ``node`` with its ``root``, the smallest node in its component."""
    store = IterationStore("edges")
    edges = store.advance(_orient_edges(pairs, src_col, dst_col).distinct())
    while not _is_star_forest(edges):
        edges = store.advance(_small_star(_large_star(edges)))
    roots = edges.select("root").distinct()
    return edges.unionByName(roots.withColumn("node", col("root")))


def _orient_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Direct each edge from its larger endpoint (``node``) to its smaller (``root``), dropping self-loops."""
    edges = pairs.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    return edges.filter(col("node") != col("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's own smallest root, if it has one."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_skew_aware(edges, min_roots, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    root_edges = _orient_edges(
        join_skew_aware(edges, min_roots, "node"), "root", "lowest"
    )
    return root_edges.unionByName(
        min_roots.withColumnRenamed("lowest", "root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points AND edges > 1").isEmpty()
