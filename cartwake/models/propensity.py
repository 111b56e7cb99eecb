"""Order propensity model based on early session activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log1p, when

from cartwake.functions.actions import is_click, is_order, is_search
from cartwake.functions.columns import sum_if
from cartwake.functions.times import seconds_between, start_of_day
from cartwake.jobs import job
from cartwake.models.logistic import fit_logistic_regression
from cartwake.operators.actions import find_hot_sessions, session_actions
from cartwake.operators.skew import (
    collapse_hot_duplicates,
    salted_join,
    with_group_totals,
)
from cartwake.settings import CHECKOUT_PAGES, HOLDOUT_START
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize, materialize_with_count

OBSERVATION_WINDOW_SECONDS = 60


def build_early_session_features(actions: DataFrame, pages: Sequence[int]) -> DataFrame:
    """Return each session's start, first order time and observation-window features, including views of ``pages``."""
    events = session_actions(actions)
    sessions = events.groupBy("session_id").agg(
        F.min("action_ts").alias("started_at"),
        F.min(when(is_order(), col("action_ts"))).alias("first_order"),
    )
    flags = is_click().alias("is_click"), is_search().alias("is_search")
    hot_keys = find_hot_sessions(actions)
    collapsed = collapse_hot_duplicates(
        events.select("session_id", "user_id", "action_ts", "page_id", *flags),
        hot_keys,
        "count",
    )
    elapsed = seconds_between("started_at", "action_ts")
    return (
        salted_join(collapsed, sessions, hot_keys)
        .where(elapsed < OBSERVATION_WINDOW_SECONDS)
        .groupBy(*sessions.columns)
        .agg(
            F.min("user_id").alias("user_id"),
            F.max(elapsed).alias("active_seconds"),
            sum_if(col("is_click"), "count").alias("clicks"),
            sum_if(col("is_search"), "count").alias("searches"),
            *(
                sum_if(col("page_id") == page, "count").alias(f"views_{page}")
                for page in pages
            ),
        )
    )


def predict_orders(
    actions: DataFrame,
    holdout_start: str = HOLDOUT_START,
    pages: Sequence[int] = CHECKOUT_PAGES,
) -> DataFrame:
    """Predict the probability of a later order for each holdout session with no order in its observation window.

    Features come from the observation window and the outcomes of the user's pre-holdout sessions. Each training
    session is excluded from its own user's totals (leave-one-out) to prevent label leakage.
    """
    cutoff = start_of_day(holdout_start)
    is_train = seconds_between("started_at", cutoff) >= OBSERVATION_WINDOW_SECONDS
    is_positive = is_train & coalesce(col("first_order") < cutoff, lit(False))
    is_negative = is_train & ~is_positive
    features_df, row_count = materialize_with_count(
        build_early_session_features(actions, pages)
    )
    user_totals = count_if(is_positive).alias("user_orders"), count_if(
        is_negative
    ).alias("user_leaves")
    no_early_order = coalesce(
        seconds_between("started_at", "first_order") >= OBSERVATION_WINDOW_SECONDS,
        lit(True),
    )
    sessions = materialize(
        with_group_totals(
            features_df, "user_id", *user_totals, row_count=row_count
        ).where(no_early_order)
    )
    features = [
        log1p(col("user_orders") - is_positive.cast("int")),
        log1p(col("user_leaves") - is_negative.cast("int")),
        col("active_seconds"),
        *(
            log1p(name)
            for name in ("clicks", "searches", *(f"views_{page}" for page in pages))
        ),
    ]
    probability = fit_logistic_regression(
        sessions.where(is_train), is_positive, features
    )
    return sessions.where(col("started_at") >= cutoff).select(
        "session_id",
        col("first_order").isNotNull().alias("ordered"),
        probability.alias("probability"),
    )


@job
def session_order_propensity(
    spark: SparkSession, source: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Predict from a session's first minute how likely it is to place an order later."""
    return predict_orders(read_actions(spark, source), holdout_start)
