"""Active user counts, cohort retention and per-user activity profiles.

Rows are pre-aggregated to one per user and day or week, so each user's window partition is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lit,
    nullif,
    struct,
    unix_date,
    weekday,
    when,
)

from cartwake.functions.actions import NO_ID, funnel_action_kind, action_count_aggs
from cartwake.functions.columns import sum_if
from cartwake.jobs import job
from cartwake.operators.actions import timed_actions
from cartwake.sources.schemas import USERS
from cartwake.sources.tables import read_actions, read_table
from cartwake.workspace import materialize_with_metrics


def summarize_daily_traffic(actions: DataFrame) -> DataFrame:
    """Aggregate traffic metrics per day. A session that crosses midnight counts on both days."""
    partial_aggs = (
        timed_actions(actions)
        .withColumn("kind", funnel_action_kind())
        .groupingSets(
            [("action_day", "user_id"), ("action_day", "session_id")],
            "action_day",
            "user_id",
            "session_id",
        )
        .agg(count("*").alias("actions"), *action_count_aggs())
        .withColumn(
            "first_day",
            F.min("action_day").over(Window.partitionBy("user_id", "session_id")),
        )
    )
    is_user = col("user_id").isNotNull()
    return partial_aggs.groupBy("action_day").agg(
        sum_if(is_user, "actions").alias("actions"),
        count("session_id").alias("sessions"),
        count("user_id").alias("users"),
        count_if(is_user & (col("first_day") == col("action_day"))).alias("new_users"),
        sum_if(is_user, "order_count").alias("order_count"),
        sum_if(is_user, "pay_count").alias("pay_count"),
        count_if(is_user & (col("pay_count") > 0)).alias("paying_users"),
    )


def compute_cohort_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly active users and retention per cohort. A user's cohort is the Monday of their first active week."""
    week_start = date_sub("action_day", weekday("action_day"))
    user_weeks = (
        timed_actions(actions).select("user_id", week_start.alias("week")).distinct()
    )
    active_counts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    retention = (col("active_users") / cohort_size).alias("retention")
    return active_counts.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_users"),
        "active_users",
        retention,
    )


def build_user_profiles(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute recency, frequency, payments and favourite category for every user in ``actions`` or ``users``."""
    partial_aggs = (
        timed_actions(actions)
        .withColumns(
            {
                "kind": funnel_action_kind(),
                "category": nullif("click_category_id", lit(NO_ID)),
            }
        )
        .groupingSets(
            [("user_id", "action_day"), ("user_id", "category")],
            "user_id",
            "action_day",
            "category",
        )
        .agg(*action_count_aggs())
    )
    is_day = col("action_day").isNotNull()
    category_sort_key = when(
        col("category").isNotNull(), struct(-col("click_count"), "category")
    )
    activity = partial_aggs.groupBy("user_id").agg(
        count("action_day").alias("active_days"),
        sum_if(is_day, "click_count").alias("click_count"),
        sum_if(is_day, "pay_count").alias("pay_count"),
        F.max("action_day").alias("last_day"),
        F.min(category_sort_key)["category"].alias("favourite_category"),
    )
    all_users = users.select("user_id", lit(True).alias("listed")).join(
        activity, "user_id", "full"
    )
    all_users, metrics = materialize_with_metrics(
        all_users.fillna(
            {"listed": False, "active_days": 0, "click_count": 0, "pay_count": 0}
        ),
        users=count("*"),
        last_day=F.max(unix_date("last_day")),
    )
    # One row per distinct active_days value, so the date range bounds both the unpartitioned window and the broadcast.
    less_active_count = F.sum("count").over(Window.orderBy("active_days")) - col(
        "count"
    )
    histogram = (
        all_users.groupBy("active_days")
        .count()
        .select("active_days", less_active_count.alias("less_active"))
    )
    return all_users.join(broadcast(histogram), "active_days").select(
        "user_id",
        "listed",
        "active_days",
        "click_count",
        "pay_count",
        (lit(metrics["last_day"]) - unix_date("last_day")).alias("recency_days"),
        "favourite_category",
        (col("less_active") / metrics["users"]).alias("frequency_percentile"),
    )


@job
def daily_traffic_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report daily counts of actions, sessions, orders, payments, and active, new and paying users."""
    return summarize_daily_traffic(read_actions(spark, source))


@job
def weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Group users into cohorts by the week of their first action and compute retention for each later week."""
    return compute_cohort_retention(read_actions(spark, source))


@job
def user_activity_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every user by recency, frequency, payments and favourite category."""
    return build_user_profiles(
        read_actions(spark, source), read_table(spark, source, USERS)
    )
