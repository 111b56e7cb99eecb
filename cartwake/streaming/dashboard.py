"""Blacklisting, city totals, top ads and the click trend in a single streaming query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cartwake.functions.times import floor_time
from cartwake.jobs import job
from cartwake.operators.skew import HotKeys
from cartwake.parallel import run_concurrently
from cartwake.plans.ads.volume import AREA_DAY_KEY, CITY_AD_KEY, rank_ads
from cartwake.settings import BAN_THRESHOLD, BUCKET_SECONDS
from cartwake.sinks.batch_tables import KeyedTable
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.streaming.blacklist import BlacklistFilter


def _increment_totals(totals: KeyedTable, deltas: DataFrame, batch_id: int) -> None:
    totals.add(
        deltas.groupBy(*totals.key).agg(F.sum("click_count").alias("click_count")),
        batch_id,
        drop_zeros=True,
    )


class CleanAdDashboard(BlacklistFilter):
    """Maintains city counts, top ads and the click trend from accepted clicks.

    A single query writes all three tables under the same batch ID, which keeps them consistent.
    """

    name = "clean_ad_dashboard"

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        threshold: int = BAN_THRESHOLD,
        ads: int = 3,
    ) -> None:
        super().__init__(spark, store, threshold)
        self.ads = ads
        self.city_counts = self.keyed_table(
            "city_counts",
            "event_day date, area string, city string, ad_id string, click_count long",
            CITY_AD_KEY,
            day="event_day",
        )
        self.top_ads = self.keyed_table(
            "top_ads",
            "event_day date, area string, ad_id string, click_count long, cities long, rank int",
            [*AREA_DAY_KEY, "rank"],
            day="event_day",
        )
        self.trend = self.keyed_table(
            "trend",
            "event_day date, bucket timestamp, click_count long",
            ["event_day", "bucket"],
            day="event_day",
        )

    def pass_on(self, clicks: DataFrame, hot_users: HotKeys, batch_id: int) -> None:
        super().pass_on(clicks, hot_users, batch_id)
        increments = self.accepted.changes(batch_id).withColumn("click_count", lit(1))
        deltas = increments.union(
            self.revoked.changes(batch_id).withColumn("click_count", lit(-1))
        )
        deltas = deltas.withColumn("bucket", floor_time("event_time", BUCKET_SECONDS))
        run_concurrently(
            self.spark,
            lambda: self._update_ads(deltas, batch_id),
            lambda: _increment_totals(self.trend, deltas, batch_id),
        )

    def _update_ads(self, deltas: DataFrame, batch_id: int) -> None:
        _increment_totals(self.city_counts, deltas, batch_id)
        ad_totals = (
            self.city_counts.matching(deltas, on=AREA_DAY_KEY)
            .groupBy(*AREA_DAY_KEY, "ad_id")
            .agg(F.sum("click_count").alias("click_count"), count("*").alias("cities"))
        )
        previous_top_ads = self.top_ads.matching(
            deltas, on=AREA_DAY_KEY, before=batch_id
        )
        self.top_ads.upsert(
            rank_ads(ad_totals, self.ads), batch_id, replacing=previous_top_ads
        )

    def result(self) -> DataFrame:
        return self.top_ads.read()


@job
def stream_clean_ad_dashboard(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    ads: int = 3,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Ban abusive users and maintain city totals, top ads per area and the click trend from the accepted clicks."""
    stream_job = CleanAdDashboard(spark, store, threshold, ads)
    stream_job.follow_list(source)
    return stream_job.run(feed.open(spark, source), feed)
