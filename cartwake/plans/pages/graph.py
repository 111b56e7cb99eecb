"""Graph analysis of page-to-page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from cartwake.functions.actions import is_order
from cartwake.jobs import job
from cartwake.operators.actions import ordered_sessions, page_transitions
from cartwake.operators.fixed_point import solve_fixed_point
from cartwake.operators.graphs import breadth_first_search
from cartwake.operators.support import to_exact_fraction
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize

HOME_PAGE = 1


def solve_order_probability(actions: DataFrame) -> DataFrame:
    """Compute each page's order probability, modeling sessions up to their first order as a Markov chain."""
    sessions = ordered_sessions(
        actions, ["page_id", is_order().cast("long").alias("orders")]
    )
    weighted_orders = col("orders") * col("weight")
    sequenced = (
        sessions.running_sum("orders_so_far", weighted_orders)
        .lead(next_page=("page_id", 1))
        .weighted()
    )
    is_browsing = col("orders") == 0
    outcomes = (
        sequenced.where(col("orders_so_far") == weighted_orders)
        .groupBy(
            "page_id", "orders", when(is_browsing, col("next_page")).alias("next_page")
        )
        .agg(F.sum(when(is_browsing, col("weight")).otherwise(1)).alias("rows"))
        .withColumn("visits", F.sum("rows").over(Window.partitionBy("page_id")))
    )
    outcomes = materialize(outcomes.withColumn("share", col("rows") / col("visits")))
    edges = outcomes.dropna(subset="next_page").select(
        col("next_page").alias("source"), col("page_id").alias("target"), "share"
    )
    direct_order_rates = outcomes.where(~is_browsing).select(
        col("page_id").alias("node"), col("share").alias("value")
    )
    solution = solve_fixed_point(edges, direct_order_rates).withColumnRenamed(
        "node", "page_id"
    )
    pages = (
        outcomes.select("page_id", "visits")
        .distinct()
        .join(solution, "page_id", "left")
    )
    probability = least(greatest("value", lit(0.0)), lit(1.0))
    return pages.select("page_id", "visits", probability.alias("order_probability"))


def compute_click_depth(
    actions: DataFrame, home_page: int = HOME_PAGE, min_share: float = 0.01
) -> DataFrame:
    """Compute each page's distance from the home page over edges with at least ``min_share`` of outbound traffic."""
    target_page = when(col("next_page") != col("page_id"), col("next_page")).alias(
        "target"
    )
    transitions = page_transitions(actions).weighted()
    edges = transitions.groupBy(col("page_id").alias("source"), target_page).agg(
        F.sum("weight").alias("moves")
    )
    outbound_total = F.sum(when(col("target").isNotNull(), col("moves"))).over(
        Window.partitionBy("source")
    )
    edges = materialize(edges.withColumn("leaving", outbound_total))
    threshold = to_exact_fraction(min_share)
    is_frequent = (
        col("moves") * threshold.denominator >= col("leaving") * threshold.numerator
    )
    pages = edges.select(col("source").alias("node")).distinct()
    reachable = breadth_first_search(
        edges.dropna(subset="target").where(is_frequent),
        pages.where(col("node") == home_page),
    )
    return pages.join(reachable, "node", "left").toDF("page_id", "depth", "via_page")


@job
def page_order_probability(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability that a visitor on each page places an order, after any number of transitions."""
    return solve_order_probability(read_actions(spark, source))


@job
def page_click_depth(
    spark: SparkSession,
    source: str,
    home_page: int = HOME_PAGE,
    min_share: float = 0.01,
) -> DataFrame:
    """Compute click depth from the home page over frequent transitions, to identify deep or unreachable pages."""
    return compute_click_depth(read_actions(spark, source), home_page, min_share)
