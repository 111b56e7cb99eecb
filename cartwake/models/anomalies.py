"""Anomaly detection for sessions that deviate from normal human browsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    log2,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    zeroifnull,
)

from cartwake.functions.columns import sum_if
from cartwake.functions.times import seconds_between
from cartwake.jobs import job
from cartwake.operators.actions import page_transitions
from cartwake.operators.skew import find_hot_keys, salted_join
from cartwake.sources.tables import read_actions
from cartwake.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

ANOMALY_FEATURES = ("pace", "length", "moves")

# Smoothing pseudo-count of average transitions per session, so that one outlier does not dominate a short session.
PRIOR_TRANSITIONS = 3


def build_session_features(actions: DataFrame) -> DataFrame:
    """Compute each session's action count, duration, sum of log time gaps and total transition surprisal in bits.

    Surprisal (``surprise``) is measured against a Markov chain of page transitions. Each distinct transition counts
    once per session, so a bot cannot make its own behavior look normal by repeating it.
    """
    gap = seconds_between("action_ts", "next_ts")
    transitions = page_transitions(actions).summed_by(
        "page_id", "next_page", seconds=gap, log_gaps=log1p(gap)
    )
    transitions, row_count = materialize_with_count(
        transitions.withColumnRenamed("weight", "actions")
    )
    transition_counts = (
        transitions.dropna(subset="next_page").groupBy("page_id", "next_page").count()
    )
    page_window = Window.partitionBy("page_id")
    # Witten-Bell smoothing: reserve one count per observed successor for unseen ones, so that transitions from rarely
    # visited pages stay uncertain.
    probability = col("count") / (
        F.sum("count").over(page_window) + count("*").over(page_window)
    )
    surprisals = materialize(
        transition_counts.select(
            "page_id", "next_page", (-log2(probability)).alias("bits")
        )
    )
    hot_keys = find_hot_keys(transitions, "page_id", "next_page", row_count=row_count)
    return (
        salted_join(transitions, surprisals, hot_keys, "left")
        .groupBy("session_id")
        .agg(
            F.sum("actions").alias("actions"),
            zeroifnull(F.sum("seconds")).alias("duration_seconds"),
            zeroifnull(F.sum("log_gaps")).alias("log_gaps"),
            sum_if(col("bits").isNotNull(), col("bits") * col("actions")).alias(
                "surprise"
            ),
        )
    )


def score_sessions(actions: DataFrame) -> DataFrame:
    """Compute z-scores for each session's pace, length and transitions (``moves``), and a combined anomaly score.

    ``pace_z`` is negative for fast sessions. Pace and transitions are scored two-sided, since bots can be too
    predictable as well as too erratic. Length only contributes when it is above average.
    """
    num_transitions = col("actions") - 1
    sessions, prior_means = materialize_with_metrics(
        build_session_features(actions),
        **{
            name: zeroifnull(avg(try_divide(name, num_transitions)))
            for name in ("log_gaps", "surprise")
        },
    )
    smoothed_means = {
        name: (col(name) + PRIOR_TRANSITIONS * value)
        / (num_transitions + PRIOR_TRANSITIONS)
        for name, value in prior_means.items()
    }
    features = {
        "pace": smoothed_means["log_gaps"],
        "length": log("actions"),
        "moves": smoothed_means["surprise"],
    }
    feature_stats = sessions.agg(
        *(
            array(avg(value), stddev_pop(value)).alias(name)
            for name, value in features.items()
        )
    )
    z_scores = {
        f"{name}_z": (
            (features[name] - mean) / stddev if stddev and stddev > 1e-9 else lit(0.0)
        )
        for name, (mean, stddev) in feature_stats.first().asDict().items()
    }
    feature_scores = {name: F.abs(f"{name}_z") for name in ANOMALY_FEATURES} | {
        "length": greatest("length_z", lit(0.0))
    }
    top_feature = greatest(
        *(
            struct(z.alias("z"), lit(name).alias("aspect"))
            for name, z in feature_scores.items()
        )
    )
    return sessions.withColumns(z_scores).select(
        "session_id",
        "actions",
        "duration_seconds",
        *z_scores,
        sqrt(sum(value * value for value in feature_scores.values())).alias(
            "anomaly_score"
        ),
        top_feature["aspect"].alias("main_reason"),
    )


@job
def abnormal_session_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each session by how far its pace, length and page transitions deviate from a learned baseline."""
    return score_sessions(read_actions(spark, source))
