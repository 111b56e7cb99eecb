"""Detect accounts that likely have the same owner, based on shared sessions or similar product clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cartwake.functions.actions import is_product_click
from cartwake.jobs import job
from cartwake.operators.graphs import connected_components
from cartwake.operators.similarity import find_similar_sets
from cartwake.operators.skew import find_hot_keys, salted_join, with_group_totals
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize_with_count


def group_linked_accounts(actions: DataFrame) -> DataFrame:
    """Return each user with the minimum user id and the size of their connected component.

    Each session adds edges from its users to its minimum user id only, which gives the same components as adding all
    pairs. Null and empty session ids add no edges.
    """
    session_users, row_count = materialize_with_count(
        actions.select("session_id", "user_id").distinct()
    )
    valid_pairs = session_users.where(col("session_id") != "")
    session_stats = valid_pairs.groupBy("session_id").agg(
        F.min("user_id").alias("first_user"), count("*").alias("users")
    )
    hot_keys = find_hot_keys(valid_pairs, "session_id", row_count=row_count)
    edges = salted_join(
        valid_pairs, session_stats.where(col("users") > 1), hot_keys
    ).select("user_id", "first_user")
    components = with_group_totals(
        connected_components(edges), "component", count("*").alias("size")
    )
    users = session_users.select(col("user_id").alias("node")).distinct()
    return users.join(components, "node", "left").select(
        col("node").alias("user_id"),
        coalesce("component", "node").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def find_similar_user_pairs(
    actions: DataFrame, min_similarity: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find user pairs whose clicked product sets meet a Jaccard similarity threshold, with no false negatives."""
    clicks = (
        actions.where(is_product_click())
        .select("user_id", "click_product_id")
        .toDF("owner", "item")
    )
    return find_similar_sets(clicks, min_similarity, min_products).toDF(
        "user_a", "user_b", "shared_products", "similarity"
    )


@job
def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that are connected through shared sessions, directly or transitively."""
    return group_linked_accounts(read_actions(spark, source))


@job
def approx_similar_users(
    spark: SparkSession, source: str, min_similarity: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find pairs of accounts that click nearly the same products, a sign of scripted click farms."""
    return find_similar_user_pairs(
        read_actions(spark, source), min_similarity, min_products
    )
