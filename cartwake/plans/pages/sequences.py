"""Ordered funnels and sequential pattern mining over session pages, allowing gaps between steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_distinct,
    get,
    lit,
    posexplode,
    size,
    try_divide,
    when,
    zeroifnull,
)

from cartwake.jobs import job
from cartwake.operators.actions import ordered_sessions, session_actions
from cartwake.operators.subsequences import (
    mine_sequential_patterns,
    matched_prefix_length,
    compress_sequence,
)
from cartwake.operators.support import min_support_count
from cartwake.session import get_shuffle_partitions
from cartwake.settings import CHECKOUT_PAGES
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize, materialize_with_metrics

# Above this many pages, compressing a session is cheaper than searching it in full.
_LONG_SESSION_THRESHOLD = 500


def collect_page_sequences(actions: DataFrame, max_length: int) -> DataFrame:
    """Collect each session's ordered pages as ``items``. Compression preserves subsequences up to ``max_length``."""
    sessions = ordered_sessions(actions, lookahead=max_length - 1)
    sequences = sessions.to_lists(
        "page_id", "items", lambda pages: compress_sequence(pages, max_length)
    )
    items = col("items")
    return sequences.withColumn(
        "items",
        when(
            size(items) > _LONG_SESSION_THRESHOLD, compress_sequence(items, max_length)
        ).otherwise(items),
    )


def count_funnel_sessions(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Return one row per funnel step, counting the sessions that visit all pages up to that step in order."""
    if not flow:
        raise ValueError("the page flow is empty")
    flow_actions = actions.where(col("page_id").isin(list(flow)))
    progress = collect_page_sequences(flow_actions, len(flow)).select(
        matched_prefix_length(col("items"), flow).alias("reached")
    )
    step_counts = [
        F.sum(when(col("reached") > step_index, col("count")))
        for step_index in range(len(flow))
    ]
    totals = (
        progress.groupBy("reached")
        .count()
        .agg(array(*map(zeroifnull, step_counts)).alias("totals"))
    )
    steps = totals.select("totals", posexplode("totals").alias("before", "sessions"))
    return steps.select(
        (col("before") + 1).alias("step"),
        get(array(*(lit(page).cast("long") for page in flow)), "before").alias(
            "page_id"
        ),
        "sessions",
        try_divide("sessions", get("totals", col("before") - 1)).alias("step_rate"),
        try_divide("sessions", get("totals", 0)).alias("overall_rate"),
    )


def mine_page_sequences(
    actions: DataFrame,
    max_length: int = 4,
    min_support: float = 0.05,
    min_sessions: int = 3,
) -> DataFrame:
    """Mine frequent sequences of two or more pages. Sessions are not truncated and count once per pattern."""
    # The rollup's grand total row (null page) counts all sessions.
    page_support = (
        session_actions(actions)
        .rollup("page_id")
        .agg(count_distinct("session_id").alias("sessions"))
    )
    page_support, metrics = materialize_with_metrics(
        page_support, sessions=F.max("sessions")
    )
    total_sessions = metrics["sessions"] or 1
    min_count = min_support_count(total_sessions, min_support, min_sessions)
    frequent_page_actions = actions.join(
        page_support.where(col("sessions") >= min_count), "page_id", "left_semi"
    )
    sequences = (
        collect_page_sequences(frequent_page_actions, max_length)
        .where(size("items") > 1)
        .groupBy("items")
        .count()
    )
    # The sequences are small but expensive to mine, so repartition for parallelism regardless of data size.
    sequences = materialize(
        sequences.repartition(get_shuffle_partitions(actions.sparkSession))
    )
    return mine_sequential_patterns(sequences, max_length, min_count).select(
        array_join(col("pattern").cast("array<string>"), "-").alias("page_sequence"),
        size("pattern").alias("sequence_length"),
        col("count").alias("sessions"),
        (col("count") / total_sessions).alias("support"),
    )


@job
def ordered_page_funnel(
    spark: SparkSession, source: str, flow: Sequence[int] = CHECKOUT_PAGES
) -> DataFrame:
    """Count the sessions that reach each step of a page funnel in order, allowing other pages in between."""
    return count_funnel_sessions(read_actions(spark, source), flow)


@job
def frequent_page_sequences(
    spark: SparkSession,
    source: str,
    max_length: int = 4,
    min_support: float = 0.05,
    min_sessions: int = 3,
) -> DataFrame:
    """Find short page sequences that are frequent across sessions, allowing other pages in between."""
    return mine_page_sequences(
        read_actions(spark, source), max_length, min_support, min_sessions
    )
