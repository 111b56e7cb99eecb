"""Sessionize user activity into visits by inactivity gap, independently of client-supplied session ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from cartwake.functions.times import period_number
from cartwake.jobs import job
from cartwake.operators.actions import timed_actions
from cartwake.operators.skew import find_hot_keys, salted_join
from cartwake.operators.spans import sessionize_spans, overall_span
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize_with_count


def sessionize_visits(actions: DataFrame, pause_seconds: int = 1_800) -> DataFrame:
    """Return one row per visit. A visit ends only after a gap over ``pause_seconds``, not at midnight or a new session."""
    partial_aggs = (
        timed_actions(actions)
        .groupBy(
            "user_id",
            period_number("action_ts", pause_seconds).alias("period"),
            "session_id",
        )
        .agg(
            F.min("action_ts").alias("started_at"),
            F.max("action_ts").alias("ended_at"),
            count("*").alias("actions"),
        )
    )
    partial_aggs, row_count = materialize_with_count(partial_aggs)
    periods = partial_aggs.groupBy("user_id", "period").agg(*overall_span())
    visit_numbers = sessionize_spans(
        periods, ["user_id"], pause_seconds, "visit_number"
    ).drop("started_at", "ended_at")
    return (
        salted_join(
            partial_aggs,
            visit_numbers,
            find_hot_keys(partial_aggs, "user_id", "period", row_count=row_count),
        )
        .groupBy("user_id", "visit_number")
        .agg(
            *overall_span(),
            F.sum("actions").alias("actions"),
            count_distinct("session_id").alias("session_ids"),
        )
    )


@job
def inactivity_visits(
    spark: SparkSession, source: str, pause_seconds: int = 1_800
) -> DataFrame:
    """Sessionize each user's actions into visits using an inactivity timeout."""
    return sessionize_visits(read_actions(spark, source), pause_seconds)
