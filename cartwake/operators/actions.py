"""Views of the action table shared across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from cartwake.functions.actions import (
    funnel_action_kind,
    is_product_click,
    referenced_ids,
)
from cartwake.functions.columns import pushdown_barrier
from cartwake.functions.times import parse_time, utc_day
from cartwake.operators.ordered import OrderedGroups
from cartwake.operators.skew import HotKeys, find_hot_keys


def timed_actions(actions: DataFrame) -> DataFrame:
    """Return the actions with a valid timestamp, adding the parsed ``action_ts`` and its ``action_day``."""
    parsed = actions.withColumn(
        "action_ts", pushdown_barrier(parse_time("action_time"))
    )
    return parsed.where(col("action_ts").isNotNull()).withColumn(
        "action_day", utc_day("action_ts")
    )


def session_actions(actions: DataFrame) -> DataFrame:
    """Return the actions with a valid timestamp and a non-null session ID."""
    return timed_actions(actions.where(col("session_id").isNotNull()))


def find_hot_sessions(actions: DataFrame) -> HotKeys:
    """Find sessions too large for one task, such as the session shared by all clients without cookies."""
    return find_hot_keys(actions.where(col("session_id").isNotNull()), "session_id")


def explode_ids(actions: DataFrame, entity: str) -> DataFrame:
    """Explode each action into one row per referenced category or product, adding ``kind`` and ``<entity>_id``."""
    return actions.withColumn("kind", funnel_action_kind()).withColumn(
        f"{entity}_id", explode(referenced_ids(entity))
    )


def ordered_sessions(
    actions: DataFrame,
    then_by: Sequence[Column | str] = ("page_id",),
    lookahead: int = 1,
) -> OrderedGroups:
    """Order each session by ``action_ts`` and ``then_by``, keeping only those columns and ``session_id``."""
    events = session_actions(actions).select("session_id", "action_ts", *then_by)
    sessions = OrderedGroups.of(
        events,
        ["session_id"],
        events.columns[1:],
        lookahead,
        find_hot_sessions(actions),
    )
    return sessions.spread(actions.count())


def page_transitions(actions: DataFrame) -> OrderedGroups:
    """Return session rows with ``next_page`` and ``next_ts``, which are null on a session's last row."""
    return ordered_sessions(actions).lead(
        next_page=("page_id", 1), next_ts=("action_ts", 1)
    )


def count_product_transitions(actions: DataFrame) -> DataFrame:
    """Count click transitions (``moves``) from ``product_id`` to ``next_product`` (null for a session's last click)."""
    clicks = ordered_sessions(
        actions.where(is_product_click()), [col("click_product_id").alias("product_id")]
    )
    transitions = clicks.lead(next_product=("product_id", 1)).weighted()
    return transitions.groupBy("product_id", "next_product").agg(
        F.sum("weight").alias("moves")
    )
