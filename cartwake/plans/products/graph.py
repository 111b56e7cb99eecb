"""PageRank and community detection on the graph of consecutive product clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartwake.functions.columns import sum_if
from cartwake.jobs import job
from cartwake.operators.actions import count_product_transitions
from cartwake.operators.communities import find_communities
from cartwake.operators.fixed_point import solve_fixed_point
from cartwake.operators.skew import find_hot_keys, salted_join
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize_with_count


def compute_product_pagerank(actions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank to convergence.

    Dangling nodes (products with no outgoing edges) distribute their score uniformly, as teleportation does. This only
    scales the solution, so the redistribution is skipped and the scores are normalized to sum to 1 at the end.
    """
    transitions, row_count = materialize_with_count(count_product_transitions(actions))
    is_outbound = col("next_product") != col("product_id")
    products = transitions.groupBy("product_id").agg(
        F.sum("moves").alias("click_count"), sum_if(is_outbound, "moves").alias("out")
    )
    hot_products = find_hot_keys(transitions, "product_id", row_count=row_count)
    edges = salted_join(transitions.where(is_outbound), products, hot_products).select(
        col("product_id").alias("source"),
        col("next_product").alias("target"),
        (damping * col("moves") / col("out")).alias("share"),
    )
    teleport_weights = products.select(
        col("product_id").alias("node"), lit(1.0).alias("value")
    )
    raw_scores = solve_fixed_point(edges, teleport_weights)
    total_score = raw_scores.agg(F.sum("value")).first()[0]
    scores = raw_scores.select(
        col("node").alias("product_id"), (col("value") / total_score).alias("score")
    )
    return scores.join(products.drop("out"), "product_id")


def detect_product_communities(actions: DataFrame) -> DataFrame:
    """Detect communities in the undirected click graph, labeling each with its smallest product ID."""
    edges = count_product_transitions(actions).where(
        col("next_product") != col("product_id")
    )
    return find_communities(edges).toDF(
        "product_id", "strength", "community_id", "community_size"
    )


@job
def product_rank(spark: SparkSession, source: str, damping: float = 0.85) -> DataFrame:
    """Score products by PageRank centrality, which accounts for the source of clicks as well as their volume."""
    return compute_product_pagerank(read_actions(spark, source), damping)


@job
def product_communities(spark: SparkSession, source: str) -> DataFrame:
    """Cluster products that shoppers browse together, independently of catalog categories."""
    return detect_product_communities(read_actions(spark, source))
