"""Click-to-order conversions, computed by joining the ad-click and action streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, timestamp_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from cartwake.functions.columns import sum_if
from cartwake.functions.times import millis_between, period_number, utc_day
from cartwake.jobs import job
from cartwake.operators.clicks import parse_clicks
from cartwake.operators.skew import find_hot_keys, salted_join
from cartwake.plans.ads.attribution import order_events
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.sources.schemas import ACTIONS
from cartwake.streaming.base import StreamJob, cached
from cartwake.workspace import materialize

_TIME_BUCKET_KEY = ("slot_day", "user_id", "period")


def union_clicks_and_orders(ad_log: DataFrame, actions: DataFrame) -> DataFrame:
    """Union clicks and orders into one stream. Order rows have a null ``ad_id``."""
    clicks = parse_clicks(ad_log).select("user_id", "event_time", "ad_id")
    return clicks.unionByName(order_events(actions), allowMissingColumns=True)


class AdConversions(StreamJob):
    """Counts clicks followed by an order from the same user within the attribution window.

    Clicks and orders may arrive in any order and arbitrarily late.

    A stream-stream join would pair every click of a high-volume user with every order. Instead, time is split into
    buckets the size of the window. A click converts if and only if the last order in its bucket is at or after the
    click, or the first order in the next bucket is within the window. The state consists of those two timestamps per
    user and bucket, plus the unconverted clicks.
    """

    name = "ad_conversions"

    def __init__(
        self, spark: SparkSession, store: str | None = None, within_seconds: int = 1_800
    ) -> None:
        super().__init__(spark, store)
        self.within_seconds = within_seconds
        bucket_schema = "slot_day date, user_id string, period long"
        self.orders = self.keyed_table(
            "orders",
            f"{bucket_schema}, last_order timestamp, next_order timestamp",
            _TIME_BUCKET_KEY,
            day="slot_day",
            index=_TIME_BUCKET_KEY,
        )
        self.waiting = self.keyed_table(
            "waiting_clicks",
            f"{bucket_schema}, event_time timestamp, ad_id string, clicks long",
            [*_TIME_BUCKET_KEY, "event_time", "ad_id"],
            day="slot_day",
            index=_TIME_BUCKET_KEY,
        )
        self.totals = self.keyed_table(
            "conversions",
            "event_day date, ad_id string, click_count long, converted_clicks long",
            ["event_day", "ad_id"],
            day="event_day",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"events": self.each_batch(stream, self.process)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as events:
            self._note_orders(events.where(col("ad_id").isNull()), batch_id)
            flagged_clicks = materialize(
                self._judge_clicks(events.where(col("ad_id").isNotNull()), batch_id)
            )
        converted_pending = flagged_clicks.where(
            col("converted") & (col("clicks") > col("new_clicks"))
        )
        self.waiting.upsert(
            flagged_clicks.where(~col("converted") & (col("new_clicks") > 0)),
            batch_id,
            converted_pending,
        )
        deltas = flagged_clicks.groupBy(
            utc_day("event_time").alias("event_day"), "ad_id"
        ).agg(
            F.sum("new_clicks").alias("click_count"),
            sum_if(col("converted"), "clicks").alias("converted_clicks"),
        )
        self.totals.add(deltas, batch_id)

    def _in_slots(self, events: DataFrame, periods_back: Column | int = 0) -> DataFrame:
        period = period_number("event_time", self.within_seconds) - periods_back
        period_start = timestamp_seconds(period * self.within_seconds)
        return events.withColumns({"period": period, "slot_day": utc_day(period_start)})

    def _note_orders(self, orders: DataFrame, batch_id: int) -> None:
        """Update ``last_order`` in each order's time bucket and ``next_order`` in the preceding bucket."""
        periods_back = col("periods_back")
        event_time = col("event_time")
        bucketed_orders = self._in_slots(
            orders.withColumn("periods_back", explode(lit([0, 1]))), periods_back
        ).select(
            *_TIME_BUCKET_KEY,
            when(periods_back == 0, event_time).alias("last_order"),
            when(periods_back == 1, event_time).alias("next_order"),
        )
        grouped = bucketed_orders.union(
            self.orders.matching(bucketed_orders, before=batch_id)
        ).groupBy(*_TIME_BUCKET_KEY)
        order_times = grouped.agg(
            F.max("last_order").alias("last_order"),
            F.min("next_order").alias("next_order"),
        )
        self.orders.upsert(order_times, batch_id)

    def _judge_clicks(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Return the new and pending clicks in the time buckets affected by this batch, with a ``converted`` flag."""
        new_clicks = self._in_slots(clicks).withColumns(
            {"clicks": lit(1), "new_clicks": lit(1)}
        )
        affected_buckets = new_clicks.select(*_TIME_BUCKET_KEY).union(
            self.orders.changes(batch_id).select(*_TIME_BUCKET_KEY)
        )
        pending_clicks = self.waiting.matching(
            affected_buckets, on=_TIME_BUCKET_KEY, before=batch_id
        ).withColumn("new_clicks", lit(0))
        candidates = new_clicks.unionByName(pending_clicks).groupBy(*self.waiting.key)
        candidates = candidates.agg(
            F.sum("clicks").alias("clicks"), F.sum("new_clicks").alias("new_clicks")
        )
        converts_in_same_bucket = col("last_order") >= col("event_time")
        converts_in_next_bucket = (
            millis_between("event_time", "next_order") <= self.within_seconds * 1000
        )
        joined = salted_join(
            candidates,
            self.orders.matching(affected_buckets),
            find_hot_keys(new_clicks, *_TIME_BUCKET_KEY),
            "left",
        )
        is_converted = coalesce(
            converts_in_same_bucket | converts_in_next_bucket, lit(False)
        )
        return joined.select(*candidates.columns, is_converted.alias("converted"))

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "conversion_rate", col("converted_clicks") / col("click_count")
        )


@job
def stream_ad_conversions(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    within_seconds: int = 1_800,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Join the ad-click and action streams to count clicks that lead to an order within the attribution window."""
    events = union_clicks_and_orders(
        feed.open(spark, source), feed.open(spark, source, ACTIONS)
    )
    return AdConversions(spark, store, within_seconds).run(events, feed)
