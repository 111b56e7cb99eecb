"""Ad click counts over sliding windows.

Late records are always accepted, so a streaming aggregation could never evict window state. The state is stored in
tables instead, and each batch reads only the range of days from its earliest to its latest window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from cartwake.functions.times import floor_time, format_time, utc_day
from cartwake.jobs import job
from cartwake.plans.ads.volume import count_clicks
from cartwake.settings import BUCKET_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS
from cartwake.sinks.console import print_lines
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.streaming.base import ClickBatchJob

_WINDOW_KEY = ("window_day", "window_start", "window_end")


def count_in_sliding_windows(
    clicks: DataFrame, time_col: str, window: int, slide: int, key_col: str
) -> DataFrame:
    """Compute ``click_count`` per key and sliding window over ``time_col``.

    Windows start at multiples of ``slide`` seconds. Clicks are pre-aggregated into non-overlapping *panes* aligned with
    the window boundaries, so only the partial counts are replicated across overlapping windows.
    """
    pane_counts = count_clicks(
        clicks, floor_time(time_col, math.gcd(window, slide)).alias("pane"), key_col
    )
    grouped = pane_counts.groupBy(
        F.window("pane", f"{window} seconds", f"{slide} seconds"), key_col
    )
    start = col("window.start")
    end = col("window.end")
    window_cols = (
        utc_day(start).alias("window_day"),
        start.alias("window_start"),
        end.alias("window_end"),
    )
    return (
        grouped.agg(F.sum("click_count").alias("click_count"))
        .select(*window_cols, "*")
        .drop("window")
    )


def format_trend_lines(counts: DataFrame) -> DataFrame:
    """Add a ``line`` column containing the window end, bucket and click count."""
    line = concat(
        format_time("window_end"),
        lit(" | "),
        format_time("bucket"),
        lit(" | "),
        "click_count",
    )
    return counts.withColumn("line", line)


class ClickTrend(ClickBatchJob):
    """Counts clicks per *arrival-time* window, grouped into *event-time* buckets.

    Each batch appends all rows of the windows it updated to the ``report`` table, in time order. If ``echo`` is set,
    the same lines are also printed to the console.
    """

    name = "click_trend"

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        window: int = WINDOW_SECONDS,
        slide: int = SLIDE_SECONDS,
        bucket: int = BUCKET_SECONDS,
        echo: bool = False,
    ) -> None:
        super().__init__(spark, store)
        self.window = window
        self.slide = slide
        self.bucket = bucket
        self.echo = echo
        schema = "window_day date, window_start timestamp, window_end timestamp, bucket timestamp, click_count long"
        self.totals = self.keyed_table(
            "windows",
            schema,
            [*_WINDOW_KEY, "bucket"],
            day="window_day",
            clock="window_start",
        )
        self.report = self.append_table("report", "line string")

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        bucketed = clicks.withColumn("bucket", floor_time("event_time", self.bucket))
        self.totals.add(
            count_in_sliding_windows(
                bucketed, "arrived_at", self.window, self.slide, "bucket"
            ),
            batch_id,
        )
        updated_windows = self.totals.changed_groups(_WINDOW_KEY, batch_id)
        sort_cols = ["window_start", "bucket"]
        self.report.append(
            format_trend_lines(updated_windows.orderBy(*sort_cols)), batch_id
        )
        if self.echo:
            print_lines(format_trend_lines(updated_windows), *sort_cols)

    def result(self) -> DataFrame:
        return self.totals.read().drop("window_day")


class SlidingAdClicks(ClickBatchJob):
    """Counts clicks per ad in sliding windows, using event time so that a replay produces the same series."""

    name = "sliding_ad_clicks"

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        window: int = WINDOW_SECONDS,
        slide: int = SLIDE_SECONDS,
    ) -> None:
        super().__init__(spark, store)
        self.window, self.slide = window, slide
        schema = "window_day date, window_start timestamp, window_end timestamp, ad_id string, click_count long"
        self.totals = self.keyed_table(
            "windows",
            schema,
            [*_WINDOW_KEY, "ad_id"],
            day="window_day",
            clock="window_start",
        )

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        self.totals.add(
            count_in_sliding_windows(
                clicks, "event_time", self.window, self.slide, "ad_id"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("window_day")


@job
def stream_click_trend(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    window: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    bucket: int = BUCKET_SECONDS,
    echo: bool = False,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Every ten seconds, report the ad clicks that arrived in the last minute, bucketed by event time."""
    return ClickTrend(spark, store, window, slide, bucket, echo).run(
        feed.open(spark, source), feed
    )


@job
def stream_sliding_window(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    window: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Count clicks per ad over a one-minute sliding event-time window. Late clicks are never dropped."""
    return SlidingAdClicks(spark, store, window, slide).run(
        feed.open(spark, source), feed
    )
