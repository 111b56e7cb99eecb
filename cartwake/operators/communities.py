"""Modularity-based community detection using the Louvain method (Blondel et al.) with synchronous node updates.

Weights are integers and every tie is broken by ID, so results are deterministic on any cluster.
Labels change with every sweep, so they are never broadcast: that would repeatedly collect the graph on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartwake.functions.columns import sum_if
from cartwake.operators.partitions import repartition_by_keys
from cartwake.operators.skew import HotKeys, find_hot_keys, repeated_join, shuffled_join
from cartwake.workspace import materialize, materialize_with_metrics

# One in this many nodes is skipped per sweep, which stops neighbours from swapping communities indefinitely.
_NODE_SKIP_MODULUS = 8


@dataclass(frozen=True)
class _Graph:
    """Materialized symmetric ``edges``, with internal weights as self-loops, and ``nodes`` with their ``strength``."""

    edges: DataFrame
    nodes: DataFrame
    edge_count: int
    node_count: int
    volume: float
    modularity: float

    @classmethod
    def of(cls, edges: DataFrame) -> _Graph:
        merged = edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
        merged, edge_metrics = materialize_with_metrics(
            merged,
            rows=F.count("*"),
            volume=F.sum("weight"),
            inner=sum_if(col("node") == col("other"), "weight"),
        )
        nodes, node_metrics = materialize_with_metrics(
            merged.groupBy("node").agg(F.sum("weight").alias("strength")),
            rows=F.count("*"),
            squares=F.sum(
                col("strength").cast("decimal(18)")
                * col("strength").cast("decimal(18)")
            ),
        )
        volume = edge_metrics["volume"] or 1
        modularity = (
            edge_metrics["inner"] / volume
            - int(node_metrics["squares"] or 0) / volume**2
        )
        return cls(
            merged,
            nodes,
            edge_metrics["rows"],
            node_metrics["rows"],
            float(volume),
            modularity,
        )


def find_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Detect communities in an undirected graph, given as rows of two distinct nodes and an integer weight.

    Returns each ``node`` with its ``strength``, ``community`` (the smallest member ID) and that community's ``size``.
    Each level moves nodes to neighbouring communities, then contracts each community into a node. Both sweeps and
    levels stop once the modularity gain falls below ``tolerance``.
    """
    src, dst, weight = edges.columns
    graph = base_graph = _Graph.of(
        edges.union(edges.select(dst, src, weight)).toDF("node", "other", "weight")
    )
    members = base_graph.nodes.select(col("node").alias("member"), "strength", "node")
    gain = tolerance
    while gain >= tolerance:
        hot_nodes = find_hot_keys(graph.edges, "node", row_count=graph.edge_count)
        labels = _optimize_modularity(graph, hot_nodes, tolerance)
        relabelled_edges = _relabel(graph.edges, labels, hot_nodes, graph.edge_count)
        contracted = _Graph.of(
            _relabel(
                relabelled_edges, labels, hot_nodes.renamed("other"), graph.edge_count
            )
        )
        gain = contracted.modularity - graph.modularity
        if gain <= 0:
            break
        hot_communities = find_hot_keys(
            members, "node", row_count=base_graph.node_count
        )
        members = materialize(
            _relabel(members, labels, hot_communities, base_graph.node_count)
        )
        graph = contracted
    aggregates = F.min("member").alias("community"), F.count("*").alias("size")
    assignments = _with_totals(
        members, "node", *aggregates, row_count=base_graph.node_count
    )
    return assignments.select(
        col("member").alias("node"), "strength", "community", "size"
    )


def _optimize_modularity(
    graph: _Graph, hot_nodes: HotKeys, tolerance: float
) -> DataFrame:
    """Run sweeps from singleton communities until modularity stops improving, and return the best labels found."""
    best_labels = labels = graph.nodes.withColumns(
        {"community": col("node"), "volume": col("strength")}
    )
    best_modularity = -math.inf
    with repeated_join(
        graph.edges, hot_nodes.renamed("other"), graph.edge_count
    ) as join_edges:
        for sweep in count():
            # A sweep scans every edge, so it also yields the modularity of its input labels, excluding self-loops.
            moved, metrics = materialize_with_metrics(
                _move_nodes(graph, join_edges, labels, hot_nodes, sweep),
                inner=F.sum("home_tie"),
                squares=F.sum(
                    col("strength").cast("decimal(18)")
                    * col("volume").cast("decimal(18)")
                ),
            )
            modularity = (metrics["inner"] or 0) / graph.volume - int(
                metrics["squares"] or 0
            ) / graph.volume**2
            best_labels = labels if modularity > best_modularity else best_labels
            if modularity < best_modularity + tolerance:
                break
            best_modularity, volume = modularity, F.sum("strength").alias("volume")
            labels = _with_totals(
                moved.drop("home_tie", "volume"),
                "community",
                volume,
                row_count=graph.node_count,
            )
            labels = materialize(labels)
    return best_labels


def _with_totals(
    df: DataFrame, key: str, *aggregates: Column, row_count: int
) -> DataFrame:
    """Join per-group aggregates onto each row. There may be as many groups as rows."""
    return shuffled_join(
        df,
        df.groupBy(key).agg(*aggregates),
        find_hot_keys(df, key, row_count=row_count),
        row_count,
    )


def _relabel(
    df: DataFrame, labels: DataFrame, hot_keys: HotKeys, row_count: int
) -> DataFrame:
    """Replace each node ID in the key column of ``hot_keys`` with its community label."""
    (join_key,) = hot_keys.columns
    joined = shuffled_join(
        df, labels.select(col("node").alias(join_key), "community"), hot_keys, row_count
    )
    return joined.drop(join_key).withColumnRenamed("community", join_key)


def _move_nodes(
    graph: _Graph,
    join_edges: Callable[[DataFrame], DataFrame],
    labels: DataFrame,
    hot_nodes: HotKeys,
    sweep: int,
) -> DataFrame:
    """Move each node to the neighbouring community with the highest modularity gain, assuming no other node moves."""
    neighbours = labels.select("node", "volume", "community").toDF(
        "other", "option_volume", "option"
    )
    non_loop_weight = when(col("node") != col("other"), col("weight")).alias("weight")
    edges = join_edges(neighbours).select(
        "node", "option_volume", "option", non_loop_weight
    )
    is_own_community = col("option") == col("community")
    strength_share = col("strength") / graph.volume
    candidate = struct(
        col("option_volume").alias("volume"), col("option").alias("community")
    )
    move = struct(
        (col("tie") - strength_share * col("option_volume")).alias("gain"),
        candidate.alias("option"),
    )

    def find_best_moves(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        return (
            edges_df.groupBy("node", "option_volume", "option")
            .agg(zeroifnull(F.sum("weight")).alias("tie"))
            .join(labels_df, "node")
            .groupBy(*labels.columns)
            .agg(
                F.max(when(~is_own_community, move)).alias("best"),
                sum_if(is_own_community, "tie").alias("home_tie"),
            )
        )

    # Non-hot nodes need a single shuffle. Only the few hot nodes have their edge weights summed across many tasks.
    is_hot = hot_nodes.suspected() if hot_nodes else lit(False)
    non_hot_dfs = [
        repartition_by_keys(df.where(~is_hot), "node", row_count=graph.edge_count)
        for df in (edges, labels)
    ]
    best_moves = find_best_moves(non_hot_dfs[0], non_hot_dfs[1].hint("shuffle_hash"))
    if hot_nodes:
        best_moves = best_moves.union(
            find_best_moves(edges.where(is_hot), broadcast(labels.where(is_hot)))
        )
    improves = col("best.gain") > col("home_tie") - strength_share * (
        col("volume") - col("strength")
    )
    if sweep == 0:
        # All communities start as singletons. If two nodes pick each other, only the one with lower volume may move.
        can_move = col("best.option") > struct("volume", "community")
    else:
        can_move = pmod(xxhash64("node", lit(sweep)), _NODE_SKIP_MODULUS) != 0
    community = when(improves & can_move, col("best.option.community")).otherwise(
        col("community")
    )
    return best_moves.select(
        "node", "strength", community.alias("community"), "home_tie", "volume"
    )
