"""Per-session summaries and session length histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cartwake.functions.actions import funnel_action_kind, action_count_aggs
from cartwake.functions.columns import sum_if
from cartwake.functions.times import seconds_between
from cartwake.jobs import job
from cartwake.operators.actions import session_actions
from cartwake.sinks.targets import open_target
from cartwake.sources.tables import read_actions

SESSION_TABLE = "sessions"

# Inclusive lower bounds of the histogram bins for each measure.
HISTOGRAM_BINS = {
    "steps": (1, 2, 4, 7, 10, 30, 60),
    "seconds": (0, 1, 10, 30, 60, 180, 600, 1800),
}


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Compute each session's time span, entry and exit pages and counts, in two aggregations with no session sort."""
    partial_aggs = (
        session_actions(actions)
        .withColumn("kind", funnel_action_kind())
        .groupingSets(
            [("session_id", "page_id"), ("session_id", "user_id")],
            "session_id",
            "page_id",
            "user_id",
        )
        .agg(
            F.min("action_ts").alias("first_ts"),
            F.max("action_ts").alias("last_ts"),
            count("*").alias("actions"),
            *action_count_aggs(),
        )
    )
    is_page = col("page_id").isNotNull()
    return partial_aggs.groupBy("session_id").agg(
        F.min("first_ts").alias("started_at"),
        F.max("last_ts").alias("ended_at"),
        seconds_between(F.min("first_ts"), F.max("last_ts")).alias("duration_seconds"),
        F.min(when(is_page, struct("first_ts", "page_id")))["page_id"].alias(
            "entry_page"
        ),
        F.max(when(is_page, struct("last_ts", "page_id")))["page_id"].alias(
            "exit_page"
        ),
        sum_if(is_page, "actions").alias("actions"),
        count("user_id").alias("users"),
        count("page_id").alias("distinct_pages"),
        *(
            sum_if(is_page, name).alias(name)
            for name in ("click_count", "order_count", "pay_count")
        ),
    )


def compute_session_histograms(actions: DataFrame) -> DataFrame:
    """Compute the count and share of sessions in each bin of ``HISTOGRAM_BINS``, including empty bins."""
    sessions = session_actions(actions).groupBy("session_id")
    measures = sessions.agg(
        count("*").alias("steps"),
        seconds_between(F.min("action_ts"), F.max("action_ts")).alias("seconds"),
    )
    bins = []
    for measure, bounds in HISTOGRAM_BINS.items():
        for lower, upper in zip(bounds, (*bounds[1:], None)):
            in_bin = (
                col(measure) >= lower
                if upper is None
                else col(measure).between(lower, upper - 1)
            )
            label_cols = lit(measure).alias("measure"), lit(lower).cast("long").alias(
                "lower_bound"
            )
            bins.append(struct(*label_cols, count_if(in_bin).alias("sessions")))
    totals = measures.agg(array(*bins).alias("bands"), count("*").alias("total"))
    histogram = totals.select(inline("bands"), "total")
    return histogram.withColumn("share", try_divide("sessions", "total")).drop("total")


@job
def session_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the session table, overwriting the previous one."""
    return open_target(spark, target).replace(
        SESSION_TABLE, summarize_sessions(read_actions(spark, source))
    )


@job
def session_length_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of sessions by step count and by duration."""
    return compute_session_histograms(read_actions(spark, source))
