"""Search keyword reports. Keywords are normalized for case and leading or trailing spaces only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    trim,
    try_divide,
    when,
)

from cartwake.functions.actions import is_click, is_search
from cartwake.functions.columns import sum_if
from cartwake.functions.labels import normalize_text
from cartwake.functions.times import seconds_between
from cartwake.jobs import job
from cartwake.operators.actions import (
    find_hot_sessions,
    ordered_sessions,
    session_actions,
    timed_actions,
)
from cartwake.operators.nearest import asof_join_forward
from cartwake.operators.ranking import top_rows_per_group
from cartwake.sources.tables import read_actions

ATTRIBUTION_WINDOW_SECONDS = 60


def _has_keyword() -> Column:
    return is_search() & (trim("search_keyword") != "")


def searches(actions: DataFrame) -> DataFrame:
    """Filter to searches with a non-blank keyword and add the normalized ``keyword`` column."""
    return actions.where(_has_keyword()).withColumn(
        "keyword", normalize_text("search_keyword")
    )


def rank_keywords(actions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most searched keywords per day, with search and distinct user counts."""
    counts = (
        timed_actions(searches(actions))
        .groupBy("action_day", "keyword")
        .agg(count("*").alias("searches"), count_distinct("user_id").alias("users"))
    )
    return top_rows_per_group(
        counts, ["action_day"], [desc("searches"), "keyword"], limit
    )


def match_searches_to_clicks(
    actions: DataFrame, within_seconds: int = ATTRIBUTION_WINDOW_SECONDS
) -> DataFrame:
    """As-of join weighted searches to the session's first click 1 to ``within_seconds`` seconds later (``match``)."""
    queries = session_actions(searches(actions)).select(
        "session_id", "action_ts", "keyword"
    )
    clicks = session_actions(actions.where(is_click())).select(
        "session_id", "action_ts", "click_category_id"
    )
    within_ms = (1000, within_seconds * 1000)
    return asof_join_forward(
        queries,
        clicks,
        ["session_id"],
        "action_ts",
        within_ms,
        find_hot_sessions(actions),
    ).weighted()


def compute_click_through(
    actions: DataFrame, within_seconds: int = ATTRIBUTION_WINDOW_SECONDS
) -> DataFrame:
    """Compute each keyword's click-through rate and mean time to click within the attribution window."""
    matched_count = sum_if(col("match").isNotNull(), "weight")
    total_wait_seconds = F.sum(
        seconds_between("action_ts", "match.action_ts") * col("weight")
    )
    return (
        match_searches_to_clicks(actions, within_seconds)
        .groupBy("keyword")
        .agg(
            F.sum("weight").alias("searches"),
            matched_count.alias("answered"),
            (matched_count / F.sum("weight")).alias("click_through"),
            try_divide(total_wait_seconds, matched_count).alias("avg_wait_seconds"),
        )
    )


def rank_refinements(
    actions: DataFrame, limit: int = 3, within_seconds: int = ATTRIBUTION_WINDOW_SECONDS
) -> DataFrame:
    """Rank each keyword's refinements: different keywords searched next in the same session.

    A refinement must follow within ``within_seconds``, with no click in between. Events in the same second are ordered
    with clicks first, then searches by keyword.
    """
    keyword = when(is_search(), normalize_text("search_keyword")).alias("keyword")
    sessions = ordered_sessions(actions.where(is_click() | _has_keyword()), [keyword])
    transitions = sessions.lead(
        next_keyword=("keyword", 1), next_ts=("action_ts", 1)
    ).weighted()
    in_window = seconds_between("action_ts", "next_ts") <= within_seconds
    pairs = transitions.where(
        (col("keyword") != col("next_keyword")) & in_window
    ).groupBy("keyword", "next_keyword")
    counts = pairs.agg(F.sum("weight").alias("refinements"))
    return top_rows_per_group(
        counts, ["keyword"], [desc("refinements"), "next_keyword"], limit
    )


@job
def top_search_keywords(
    spark: SparkSession, source: str, keywords: int = 10
) -> DataFrame:
    """Rank each day's most searched keywords."""
    return rank_keywords(read_actions(spark, source), keywords)


@job
def search_click_through(
    spark: SparkSession, source: str, within_seconds: int = ATTRIBUTION_WINDOW_SECONDS
) -> DataFrame:
    """Compute the same-session click-through rate and mean time to click for each keyword."""
    return compute_click_through(read_actions(spark, source), within_seconds)


@job
def search_refinements(
    spark: SparkSession,
    source: str,
    keywords: int = 3,
    within_seconds: int = ATTRIBUTION_WINDOW_SECONDS,
) -> DataFrame:
    """Find the top follow-up queries for searches with no click, as candidates for synonyms and suggestions."""
    return rank_refinements(read_actions(spark, source), keywords, within_seconds)
