"""Streaming jobs for ad audience demographics and reach."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from cartwake.functions.labels import UNKNOWN
from cartwake.jobs import job
from cartwake.operators.clicks import BAN_KEY
from cartwake.plans.ads.volume import count_clicks
from cartwake.plans.categories.audience import (
    SKETCH_SIZE_LOG2,
    normalize_user_attributes,
)
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.sources.schemas import USERS
from cartwake.sources.tables import refresh_and_read_table
from cartwake.streaming.base import ClickAggregateJob, ClickBatchJob


class AdAudience(ClickBatchJob):
    """Aggregates clicks by user gender and age band. ``read_users`` loads the latest profiles for each batch.

    Clicks are pre-aggregated per user, so the join has no hot keys and needs no broadcast.
    """

    name = "ad_audience"

    def __init__(
        self,
        spark: SparkSession,
        read_users: Callable[[], DataFrame],
        store: str | None = None,
    ) -> None:
        super().__init__(spark, store)
        self.read_users = read_users
        self.totals = self.keyed_table(
            "audience",
            "event_day date, ad_id string, gender string, age_band string, click_count long",
            ["event_day", "ad_id", "gender", "age_band"],
            day="event_day",
        )

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        profiles = normalize_user_attributes(self.read_users()).withColumn(
            "user_id", col("user_id").cast("string")
        )
        enriched = (
            count_clicks(clicks, *BAN_KEY)
            .join(profiles, "user_id", "left")
            .fillna(UNKNOWN)
        )
        self.totals.add(
            enriched.groupBy(*self.totals.key).agg(
                F.sum("click_count").alias("click_count")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class AdReach(ClickAggregateJob):
    """Estimates distinct users with one HyperLogLog sketch of at most 16 KB per ad and day."""

    name = "ad_reach"

    def __init__(self, spark: SparkSession, store: str | None = None) -> None:
        super().__init__(spark, store)
        schema = "event_day date, ad_id string, click_count long, approx_users long"
        self.totals = self.keyed_table(
            "reach", schema, ["event_day", "ad_id"], day="event_day"
        )

    def aggregate(self, clicks: DataFrame) -> DataFrame:
        # Hash the user id first: the sketch ignores empty strings, which are valid user ids.
        approx_users = hll_sketch_estimate(
            hll_sketch_agg(xxhash64("user_id"), SKETCH_SIZE_LOG2)
        )
        return clicks.groupBy(*self.totals.key).agg(
            count("*").alias("click_count"), approx_users.alias("approx_users")
        )

    def result(self) -> DataFrame:
        return self.totals.read()


@job
def stream_ad_audience(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Enrich ad clicks with user profiles and maintain daily totals per ad, gender and age band."""
    return AdAudience(
        spark, lambda: refresh_and_read_table(spark, source, USERS), store
    ).run(feed.open(spark, source), feed)


@job
def stream_approx_ad_reach(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Maintain an approximate count of distinct daily users per ad, with bounded state per ad and day."""
    return AdReach(spark, store).run(feed.open(spark, source), feed)
