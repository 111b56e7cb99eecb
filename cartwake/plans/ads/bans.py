"""Offline analysis of the ban rule: threshold violations, billing impact and alternative thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from cartwake.functions.columns import sum_if
from cartwake.functions.times import period_number
from cartwake.jobs import job
from cartwake.operators.clicks import BAN_KEY
from cartwake.operators.ranking import top_rows_per_group
from cartwake.operators.skew import find_hot_keys, hot_keys_from_counts, salted_join
from cartwake.plans.ads.log import read_clicks
from cartwake.plans.ads.volume import count_clicks
from cartwake.settings import BAN_THRESHOLD, BATCH_SECONDS
from cartwake.sources.schemas import BLACKLIST
from cartwake.sources.tables import read_table
from cartwake.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SWEEP_THRESHOLDS = (5, 10, 20, 50, 100, 101, 200)


def with_blacklist_flag(
    df: DataFrame, blacklist: DataFrame, flag_col: str = "listed"
) -> DataFrame:
    """Add a boolean column marking blacklisted users. Expects rows that are already aggregated by user."""
    joined = df.join(
        blacklist.select("user_id", lit(True).alias(flag_col)), "user_id", "left"
    )
    return joined.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def find_threshold_violations(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return each (day, ad, user) with at least ``threshold`` clicks, and the time the threshold was reached."""
    totals = clicks.groupBy(*BAN_KEY).agg(
        count("*").alias("click_count"),
        F.min("event_time").alias("first_click"),
        F.max("event_time").alias("last_click"),
    )
    violations = materialize(totals.where(col("click_count") >= threshold))
    violating_clicks = salted_join(
        clicks,
        violations,
        hot_keys_from_counts(violations, BAN_KEY, "click_count"),
        "left_semi",
    )
    earliest_clicks = top_rows_per_group(
        violating_clicks, BAN_KEY, ["event_time"], threshold
    )
    threshold_times = earliest_clicks.groupBy(*BAN_KEY).agg(
        F.max("event_time").alias("reached_at")
    )
    report = violations.join(threshold_times, list(BAN_KEY))
    return with_blacklist_flag(
        report.select(
            *BAN_KEY, "click_count", "first_click", "reached_at", "last_click"
        ),
        blacklist,
        "already_listed",
    )


def count_clicks_by_user_status(
    clicks: DataFrame,
    blacklist: DataFrame,
    threshold: int = BAN_THRESHOLD,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Count clicks per day, ad and user, and add the user's status as ``standing``.

    The status is ``listed``, ``offender`` or ``clean``, in that order of precedence. An offender is a user who reaches
    the threshold for any ad on any day. The status applies to all of their clicks, including earlier ones.
    """
    counts, row_count = materialize_with_count(count_clicks(clicks, *BAN_KEY, *also_by))
    ban_key_counts = (
        counts.groupBy(*BAN_KEY).agg(F.sum("click_count").alias("click_count"))
        if also_by
        else counts
    )
    offenders = ban_key_counts.where(col("click_count") >= threshold).select(
        "user_id", lit(False).alias("listed")
    )
    flagged_users = offenders.union(blacklist.select("user_id", lit(True))).groupBy(
        "user_id"
    )
    user_statuses = flagged_users.agg(
        when(bool_or("listed"), "listed").otherwise("offender").alias("standing")
    )
    hot_keys = find_hot_keys(counts, "user_id", row_count=row_count)
    return salted_join(counts, user_statuses, hot_keys, "left").fillna(
        {"standing": "clean"}
    )


def pivot_ad_clicks_by_user_status(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return each ad's daily click counts, pivoted by user status."""
    status_aggs = [
        sum_if(col("standing") == status, "click_count").alias(f"{status}_clicks")
        for status in ("listed", "offender", "clean")
    ]
    return (
        count_clicks_by_user_status(clicks, blacklist, threshold)
        .groupBy("event_day", "ad_id")
        .agg(F.sum("click_count").alias("click_count"), *status_aggs)
        .withColumn(
            "suspect_share",
            (col("listed_clicks") + col("offender_clicks")) / col("click_count"),
        )
    )


def simulate_ban_thresholds(
    clicks: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Simulate the streaming ban rule for each threshold without replaying individual micro-batches.

    All of a user's clicks count until they are banned, so the ban occurs in the first arrival interval in which one of
    their unfiltered running counts reaches the threshold. Clicks are pre-aggregated per interval, so windows and joins
    process at most one row per ban key and interval.
    """
    interval = period_number("arrived_at", BATCH_SECONDS).alias("interval")
    interval_counts, row_count = materialize_with_count(
        count_clicks(clicks, *BAN_KEY, interval)
    )
    running_counts = interval_counts.withColumn(
        "running",
        F.sum("click_count").over(Window.partitionBy(*BAN_KEY).orderBy("interval")),
    )
    ban_cols = {threshold: f"banned_at_{threshold}" for threshold in thresholds}
    ban_interval_aggs = [
        F.min(when(col("running") >= threshold, col("interval"))).alias(name)
        for threshold, name in ban_cols.items()
    ]
    bans, banned_user_counts = materialize_with_metrics(
        running_counts.where(col("running") >= min(thresholds))
        .groupBy("user_id")
        .agg(*ban_interval_aggs),
        **{name: count(name) for name in ban_cols.values()},
    )
    counts_with_bans = salted_join(
        interval_counts,
        bans,
        find_hot_keys(interval_counts, "user_id", row_count=row_count),
        "left",
    )
    threshold_aggs = [
        struct(
            lit(threshold).alias("threshold"),
            lit(banned_user_counts[name]).cast("long").alias("banned_users"),
            sum_if(col("interval") > col(name), "click_count").alias("dropped_clicks"),
        )
        for threshold, name in ban_cols.items()
    ]
    totals = counts_with_bans.agg(
        array(*threshold_aggs).alias("outcomes"),
        zeroifnull(F.sum("click_count")).alias("clicks"),
    )
    results = totals.select(inline("outcomes"), "clicks")
    return results.withColumn(
        "accepted_clicks", col("clicks") - col("dropped_clicks")
    ).drop("clicks")


@job
def threshold_offenders(
    spark: SparkSession, source: str, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """List the users who reached the daily click limit, with the ad and the time they reached it."""
    return find_threshold_violations(
        read_clicks(spark, source), read_table(spark, source, BLACKLIST), threshold
    )


@job
def blacklist_impact(
    spark: SparkSession, source: str, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Break down each ad's daily clicks by blacklisted users, new offenders and all other users, for billing."""
    return pivot_ad_clicks_by_user_status(
        read_clicks(spark, source), read_table(spark, source, BLACKLIST), threshold
    )


@job
def ban_threshold_sweep(
    spark: SparkSession, source: str, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Show how many users and clicks the ban rule would block under each of several thresholds."""
    return simulate_ban_thresholds(read_clicks(spark, source), thresholds)
