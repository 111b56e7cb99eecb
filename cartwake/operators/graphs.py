"""Graph algorithms implemented as iterative joins.

Each pass is materialized to keep query plans small and limit recomputation after an executor loss to one pass.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cartwake.operators.skew import find_hot_keys, salted_join
from cartwake.workspace import materialize_with_count, materialize_with_metrics

HOPS_PER_PASS = 6


def breadth_first_search(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``roots`` along directed ``source`` to ``target`` edges.

    ``depth`` is the shortest path length, and ``via`` is the smallest predecessor on a shortest path.
    """
    # Self-loops carry visited nodes through the joins, so several hops fit into one query plan.
    nodes = edges.select("target").union(roots.select("node")).distinct()
    adjacency = edges.select(
        col("source").alias("node"), "target", lit(False).alias("stays")
    )
    adjacency, edge_count = materialize_with_count(
        adjacency.union(nodes.select("target", "target", lit(True)))
    )
    hot_nodes = find_hot_keys(adjacency, "node", row_count=edge_count)
    route = when(col("stays"), struct("depth", "via")).otherwise(
        struct((col("depth") + 1).alias("depth"), col("node").alias("via"))
    )
    null_node = lit(None).cast(roots.schema["node"].dataType)
    visited = roots.select("node", lit(0).alias("depth"), null_node.alias("via"))
    for depth in count(1):
        candidates = salted_join(adjacency, visited, hot_nodes).where(
            col("stays") | (col("depth") == depth - 1)
        )
        shortest = candidates.groupBy("target").agg(F.min(route).alias("route"))
        visited = shortest.select(col("target").alias("node"), "route.*")
        if depth % HOPS_PER_PASS == 0:
            visited, metrics = materialize_with_metrics(visited, deepest=F.max("depth"))
            if metrics["deepest"] != depth:
                break
    return visited


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its ``component``.

    ``node_pairs`` has two columns of node ids. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond": a chain of n nodes converges in about log n passes, and the
    number of edges never grows.
    """
    endpoint_cols = node_pairs.columns
    edges = node_pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges, metrics = materialize_with_metrics(
        edges.where(col("node") != col("parent")).distinct(),
        edges=F.count("*"),
        moved=F.count("*"),
    )
    while metrics["moved"]:
        edges, metrics = materialize_with_metrics(
            _compress_paths(edges.select("node", "parent"), metrics["edges"]),
            edges=F.count("*"),
            moved=count_if("moved"),
        )
    roots = edges.select(col("parent").alias("node"), "parent").distinct()
    return (
        edges.select("node", "parent")
        .union(roots)
        .withColumnRenamed("parent", "component")
    )


def _compress_paths(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each parent with its own minimum parent, then link each node and its new parents to their minimum."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    relinked = salted_join(
        edges,
        grandparents,
        find_hot_keys(edges, "parent", row_count=edge_count),
        "left",
    ).select(
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        col("grandparent").isNotNull().alias("moved"),
    )
    min_parents = relinked.groupBy("node").agg(F.min("parent").alias("least"))
    is_min_parent = col("parent") == col("least")
    return (
        salted_join(
            relinked, min_parents, find_hot_keys(edges, "node", row_count=edge_count)
        )
        .groupBy(when(is_min_parent, col("node")).otherwise(col("parent")), "least")
        .agg(F.max(col("moved") | ~is_min_parent))
        .toDF("node", "parent", "moved")
    )
