"""Order attribution for ads, using last-click and multi-touch models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from cartwake.functions.actions import is_order
from cartwake.functions.columns import sum_if
from cartwake.functions.times import DAY_SECONDS, millis_between
from cartwake.jobs import job
from cartwake.operators.actions import timed_actions
from cartwake.operators.closure import compute_expected_visits
from cartwake.operators.nearest import asof_join_backward
from cartwake.operators.ordered import OrderedGroups
from cartwake.operators.skew import find_hot_keys
from cartwake.plans.ads.log import read_clicks
from cartwake.plans.ads.volume import count_clicks
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize, materialize_with_metrics


def order_events(actions: DataFrame) -> DataFrame:
    """Return timestamped orders in the ad log's schema: ``user_id`` as a string, and ``event_time``."""
    orders = timed_actions(actions.where(is_order()))
    return orders.select(
        col("user_id").cast("string"), col("action_ts").alias("event_time")
    )


def attribute_last_click(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Attribute each order to its user's latest ad click within the lookback window, and aggregate per ad."""
    orders = order_events(actions)
    touchpoints = clicks.select("user_id", "event_time", "ad_id")
    hot_keys = find_hot_keys(
        touchpoints.select("user_id").union(orders.select("user_id")), "user_id"
    )
    matched = asof_join_backward(
        orders,
        touchpoints,
        ["user_id"],
        "event_time",
        (0, lookback_seconds * 1000),
        hot_keys,
    ).weighted()
    total_lag_ms = F.sum(
        millis_between("match.event_time", "event_time") * col("weight")
    )
    orders_by_ad = matched.dropna(subset="match").groupBy(
        col("match.ad_id").alias("ad_id")
    )
    attribution = orders_by_ad.agg(
        F.sum("weight").alias("order_count"),
        count_distinct("user_id").alias("buyers"),
        (total_lag_ms / F.sum("weight") / 1000).alias("avg_lag_seconds"),
    )
    return (
        count_clicks(clicks, "ad_id")
        .join(attribution, "ad_id", "left")
        .fillna(0, ["order_count", "buyers"])
    )


def count_path_transitions(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Count transitions (``steps``) from a click on ``ad_id`` to ``next_ad``, an order (``ordered``) or neither.

    A user's path ends with an order, or is abandoned once they are inactive for longer than the lookback window.
    """
    touchpoints = clicks.select(
        "user_id", "event_time", lit(False).alias("is_order"), "ad_id"
    )
    events = touchpoints.unionByName(
        order_events(actions).withColumn("is_order", lit(True)),
        allowMissingColumns=True,
    )
    paths = OrderedGroups.of(
        events, ["user_id"], ["event_time", "is_order", "ad_id"], lookahead=1
    )
    transitions = (
        paths.lead(next_time=("event_time", 1), next_ad=("ad_id", 1))
        .weighted()
        .where(~col("is_order"))
    )
    within_lookback = coalesce(
        millis_between("event_time", "next_time") <= lookback_seconds * 1000, lit(False)
    )
    outcome_cols = when(within_lookback, col("next_ad")).alias("next_ad"), (
        within_lookback & col("next_ad").isNull()
    ).alias("ordered")
    return transitions.groupBy("ad_id", *outcome_cols).agg(
        F.sum("weight").alias("steps")
    )


def attribute_by_removal_effect(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Attribute the orders that end click paths to ads, in proportion to each ad's removal effect.

    Paths are modelled as a Markov chain over ads. An ad's ``removal_effect`` is the share of conversions that would be
    lost if every path stopped at that ad: the probability of reaching it times the probability of converting from it.
    Both are derived for all ads from a single solve for the expected number of visits from each ad to every other ad.
    """
    transitions = count_path_transitions(clicks, actions, lookback_seconds)
    transitions = materialize(
        transitions.withColumn(
            "click_count", F.sum("steps").over(Window.partitionBy("ad_id"))
        )
    )
    ad_totals = transitions.groupBy("ad_id", "click_count").agg(
        sum_if(col("ordered"), "steps").alias("last_touch_orders")
    )
    edges = transitions.dropna(subset="next_ad").select(
        col("ad_id").alias("source"),
        col("next_ad").alias("target"),
        (col("steps") / col("click_count")).alias("share"),
    )
    expected_visits = compute_expected_visits(ad_totals.select("ad_id"), edges).toDF(
        "origin", "ad_id", "value"
    )
    conversion_stats = (
        expected_visits.join(ad_totals, "ad_id")
        .groupBy("origin")
        .agg(
            F.sum(col("value") * col("last_touch_orders") / col("click_count")).alias(
                "conversion_probability"
            ),
            sum_if(col("ad_id") == col("origin"), "value").alias("clicks_per_path"),
        )
        .withColumn(
            "conversion_probability",
            least(greatest("conversion_probability", lit(0.0)), lit(1.0)),
        )
    )
    lost_conversions = (
        col("click_count") / col("clicks_per_path") * col("conversion_probability")
    )
    removal_effects, totals = materialize_with_metrics(
        ad_totals.join(
            conversion_stats.withColumnRenamed("origin", "ad_id"), "ad_id"
        ).withColumn("lost", lost_conversions),
        orders=F.sum("last_touch_orders"),
        lost=F.sum("lost"),
    )
    credit_share = zeroifnull(try_divide("lost", lit(totals["lost"])))
    return removal_effects.select(
        *ad_totals.columns,
        "conversion_probability",
        least(zeroifnull(try_divide("lost", lit(totals["orders"]))), lit(1.0)).alias(
            "removal_effect"
        ),
        credit_share.alias("credit_share"),
        (credit_share * totals["orders"]).alias("attributed_orders"),
    )


@job
def ad_order_attribution(
    spark: SparkSession, source: str, lookback_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Attribute each order to the last ad its user clicked within the lookback window (one day by default)."""
    return attribute_last_click(
        read_clicks(spark, source), read_actions(spark, source), lookback_seconds
    )


@job
def ad_multi_touch_attribution(
    spark: SparkSession, source: str, lookback_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Attribute orders across all ads on users' click paths, weighted by each ad's removal effect."""
    return attribute_by_removal_effect(
        read_clicks(spark, source), read_actions(spark, source), lookback_seconds
    )
