"""Sessionization of ad clicks with support for late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    greatest,
    sequence,
    when,
)

from cartwake.functions.times import (
    DAY_SECONDS,
    millis_between,
    period_number,
    add_seconds,
    seconds_between,
    utc_day,
)
from cartwake.jobs import job
from cartwake.operators.spans import overall_span, expand_to_session_bounds
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.streaming.base import ClickBatchJob
from cartwake.workspace import materialize

SESSION_KEY = ("user_id", "started_at", "ended_at")

# Sessions are partitioned by start date. The few that last a day or more go in this sentinel partition.
_LONG_SESSION_SENTINEL_DAY = date.max


class ClickSessions(ClickBatchJob):
    """Maintains each user's sessions, including open ones. A late click may extend a session or merge two.

    ``session_window`` would require a watermark and therefore drop late clicks. Instead, the state is one row per
    session and ad. Each batch looks up stored sessions by user and day, and merges its clicks with those within the
    inactivity gap.
    """

    name = "click_sessions"

    def __init__(
        self, spark: SparkSession, store: str | None = None, pause_seconds: int = 1_800
    ) -> None:
        super().__init__(spark, store)
        self.pause_seconds = pause_seconds
        session_key_schema = "user_id string, started_at timestamp, ended_at timestamp"
        self.session_ads = self.keyed_table(
            "session_ads",
            f"filed_day date, {session_key_schema}, ad_id string, click_count long",
            ["filed_day", *SESSION_KEY, "ad_id"],
            day="filed_day",
            index=["user_id"],
        )
        self.sessions = self.keyed_table(
            "sessions",
            f"{session_key_schema}, click_count long, distinct_ads long",
            ["user_id", "started_at"],
        )

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        click_spans = clicks.withColumns(
            {"started_at": col("event_time"), "ended_at": col("event_time")}
        )
        partial_sessions = (
            click_spans.groupBy(
                "user_id", "ad_id", period_number("event_time", self.pause_seconds)
            )
            .agg(*overall_span(), count("*").alias("click_count"))
            .select(*SESSION_KEY, "ad_id", "click_count")
        )
        affected_sessions = None
        if self.session_ads.has_history(batch_id):
            affected_sessions = materialize(self._within_reach(clicks, batch_id))
            partial_sessions = partial_sessions.unionByName(
                affected_sessions.drop("filed_day")
            )
        self.session_ads.upsert(
            self._merge(partial_sessions), batch_id, replacing=affected_sessions
        )
        by_session = self.session_ads.changes(batch_id).groupBy(*SESSION_KEY)
        summaries = by_session.agg(
            F.sum("click_count").alias("click_count"), count("*").alias("distinct_ads")
        )
        self.sessions.upsert(summaries, batch_id, replacing=affected_sessions)

    def _within_reach(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored rows of sessions that may be within the inactivity gap of a new click by the same user."""
        earliest_start = add_seconds("event_time", -self.pause_seconds - DAY_SECONDS)
        days = sequence(
            utc_day(earliest_start),
            utc_day(add_seconds("event_time", self.pause_seconds)),
        )
        lookup_keys = clicks.withColumn(
            "filed_day", explode(array_append(days, _LONG_SESSION_SENTINEL_DAY))
        )
        stored_sessions = self.session_ads.matching(
            lookup_keys, on=["filed_day", "user_id"], before=batch_id
        )
        click_bounds = clicks.groupBy("user_id").agg(
            F.min("event_time").alias("first"), F.max("event_time").alias("last")
        )
        gap_ms = greatest(
            millis_between("ended_at", "first"), millis_between("last", "started_at")
        )
        return (
            stored_sessions.join(click_bounds, "user_id")
            .where(gap_ms <= self.pause_seconds * 1000)
            .drop("first", "last")
        )

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions. Regardless of click volume, a user has at most one per ad and time bucket."""
        is_short = seconds_between("started_at", "ended_at") < DAY_SECONDS
        return (
            expand_to_session_bounds(partial_sessions, ["user_id"], self.pause_seconds)
            .groupBy(*SESSION_KEY, "ad_id")
            .agg(F.sum("click_count").alias("click_count"))
            .withColumn(
                "filed_day",
                when(is_short, utc_day("started_at")).otherwise(
                    _LONG_SESSION_SENTINEL_DAY
                ),
            )
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


@job
def stream_click_sessions(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pause_seconds: int = 1_800,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Sessionize each user's ad clicks using an inactivity gap of ``pause_seconds``."""
    return ClickSessions(spark, store, pause_seconds).run(
        feed.open(spark, source), feed
    )
