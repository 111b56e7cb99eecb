"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond". The edge count never grows, and a path of
n nodes converges in about log n iterations. Each iteration is materialized, so losing an executor costs at most one
iteration. A node's edges are only aggregated or joined with salting, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, when

from cartwake.llm.frames import SaltedGroups
from cartwake.workspace import materialize, materialize_with_metrics


def star_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node ID in its connected ``component``.

    ``input_edges`` has two node ID columns and is scanned multiple times. Duplicate edges, self-loops and edges with
    a null endpoint are ignored.
    """
    edges = input_edges.toDF("node", "neighbour").where("node <> neighbour")
    while True:
        edges_by_node = SaltedGroups(
            edges.union(edges.select("neighbour", "node")),
            "node",
            spread_by="neighbour",
        )
        # Convergence check: in a star forest, a node with a smaller neighbour has no other neighbours.
        nodes, metrics = materialize_with_metrics(
            edges_by_node.totals(least=F.min("neighbour"), greatest=F.max("neighbour")),
            unsettled=count_if(expr("least < node AND least < greatest")),
        )
        nodes = nodes.withColumn("least", least("least", "node"))
        if not metrics["unsettled"]:
            return nodes.select("node", col("least").alias("component"))
        edges = materialize(
            _small_star(_large_star(edges_by_node.join(nodes))).distinct()
        )


def _large_star(neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        neighbourhoods.where("neighbour > node")
        .select("neighbour", "least")
        .toDF("node", "neighbour")
    )


def _small_star(edges_to_smaller: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_by_node = SaltedGroups(edges_to_smaller, "node", spread_by="neighbour")
    source_node = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        edges_by_node.join(edges_by_node.totals(least=F.min("neighbour")))
        .select(source_node, "least")
        .toDF("node", "neighbour")
    )
