"""Page traffic metrics: transitions, entries, exits, bounces and top paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    row_number,
    struct,
    try_divide,
)

from cartwake.jobs import job
from cartwake.operators.actions import (
    ordered_sessions,
    page_transitions,
    session_actions,
)
from cartwake.operators.ranking import top_rows
from cartwake.sources.tables import read_actions


def compute_transition_stats(actions: DataFrame) -> DataFrame:
    """Compute each page transition's count, session count, rate and rank within its source page."""
    # A session's last row has a null next page. It counts towards the visits and is then dropped.
    pairs = (
        page_transitions(actions)
        .summed_by("page_id", "next_page")
        .groupBy(col("page_id").alias("from_page"), col("next_page").alias("to_page"))
        .agg(F.sum("weight").alias("transitions"), count("*").alias("sessions"))
    )
    page_window = Window.partitionBy("from_page")
    return (
        pairs.withColumn("visits", F.sum("transitions").over(page_window))
        .dropna(subset="to_page")
        .withColumn("rate", col("transitions") / col("visits"))
        .withColumn(
            "rank",
            row_number().over(page_window.orderBy(desc("transitions"), "to_page")),
        )
    )


def count_entries_and_exits(actions: DataFrame) -> DataFrame:
    """Count entries, exits and bounces (single-action sessions) per page.

    Actions are pre-aggregated by session and page, so each window partition is bounded by the number of pages.
    """
    session_pages = (
        session_actions(actions)
        .groupBy("session_id", "page_id")
        .agg(
            count("*").alias("visits"),
            F.min("action_ts").alias("first_ts"),
            F.max("action_ts").alias("last_ts"),
        )
    )
    session_window = Window.partitionBy("session_id")
    entry_key = struct("first_ts", "page_id")
    exit_key = struct("last_ts", "page_id")
    flags = {
        "entries": entry_key == F.min(entry_key).over(session_window),
        "exits": exit_key == F.max(exit_key).over(session_window),
        "bounces": F.sum("visits").over(session_window) == 1,
    }
    return (
        session_pages.withColumns(flags)
        .groupBy("page_id")
        .agg(
            F.sum("visits").alias("visits"),
            count("*").alias("sessions"),
            *(count_if(flag).alias(flag) for flag in flags),
        )
        .withColumns(
            {
                "exit_rate": col("exits") / col("visits"),
                "bounce_rate": try_divide("bounces", "entries"),
            }
        )
    )


def rank_paths(actions: DataFrame, length: int = 4, paths: int = 100) -> DataFrame:
    """Return the most frequent paths of ``length`` consecutive pages. Occurrences may overlap."""
    if length < 2:
        raise ValueError("a path has at least two pages")
    lead_cols = {f"page_{offset}": ("page_id", offset) for offset in range(1, length)}
    counts = (
        ordered_sessions(actions, lookahead=length - 1)
        .lead(**lead_cols)
        .summed_by("page_id", *lead_cols)
        .dropna()
        .groupBy("page_id", *lead_cols)
        .agg(F.sum("weight").alias("occurrences"), count("*").alias("sessions"))
    )
    path_counts = counts.select(
        concat_ws("-", "page_id", *lead_cols).alias("path"), "occurrences", "sessions"
    )
    return top_rows(path_counts, [desc("occurrences"), "path"], paths)


@job
def page_transition_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Count every page-to-page transition within sessions, with its conversion rate."""
    return compute_transition_stats(read_actions(spark, source))


@job
def page_entry_exit(spark: SparkSession, source: str) -> DataFrame:
    """Report how often sessions start, end or bounce on each page."""
    return count_entries_and_exits(read_actions(spark, source))


@job
def top_page_paths(
    spark: SparkSession, source: str, length: int = 4, paths: int = 100
) -> DataFrame:
    """Find the most frequent navigation paths, as candidate flows to track."""
    return rank_paths(read_actions(spark, source), length, paths)
