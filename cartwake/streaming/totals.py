"""Running totals of all ad clicks, without blacklist filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartwake.functions.serving import (
    CITY_COUNTS_HASH,
    CITY_KEY_PARTS,
    parse_counter_day,
    counter_key,
)
from cartwake.jobs import job
from cartwake.operators.clicks import BAN_KEY
from cartwake.plans.ads.volume import (
    AREA_DAY_KEY,
    CITY_AD_KEY,
    count_clicks,
    build_top_ads_entries,
)
from cartwake.plans.serving.backup import (
    build_counter_entries,
    build_top_ads_hash_entries,
)
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.sources.schemas import STORED_CITY_COUNTS, STORED_TOP_ADS
from cartwake.sources.tables import read_table
from cartwake.streaming.base import ClickAggregateJob, ClickBatchJob


class CityAdClicks(ClickBatchJob):
    """Increments click counters keyed by ``<day>_<area>_<city>_<ad>``. ``added`` is the increase since seeding."""

    name = "city_ad_clicks"

    def __init__(self, spark: SparkSession, store: str | None = None) -> None:
        super().__init__(spark, store)
        schema = "event_day date, counter_key string, click_count long, added long"
        self.counters = self.keyed_table(
            "city_counts", schema, ["event_day", "counter_key"], day="event_day"
        )

    def seed(self, counters: DataFrame) -> None:
        """Seed the table with stored counters, unless it is already initialized."""
        initial_counters = counters.withColumns(
            {"event_day": parse_counter_day("counter_key"), "added": lit(0)}
        )
        self.seed_table(
            self.counters,
            initial_counters,
            build_counter_entries(counters, CITY_COUNTS_HASH),
        )

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        # Build keys per location and ad rather than per click, then regroup, since two locations can share a key.
        grouped = count_clicks(clicks, *CITY_AD_KEY).groupBy(
            "event_day", counter_key(*CITY_KEY_PARTS).alias("counter_key")
        )
        increments = grouped.agg(
            F.sum("click_count").alias("click_count"),
            F.sum("click_count").alias("added"),
        )
        self.counters.add(increments, batch_id)
        if self.mirror:
            self.mirror.put(
                build_counter_entries(self.counters.changes(batch_id), CITY_COUNTS_HASH)
            )

    def result(self) -> DataFrame:
        return self.counters.read().drop("event_day")


class AreaTopAds(ClickBatchJob):
    """Counts clicks per day, area and ad, and upserts the serving entries for the affected days and areas."""

    name = "area_top_ads"

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        ads: int = 3,
        as_list: bool = False,
    ) -> None:
        super().__init__(spark, store)
        self.ads, self.as_list = ads, as_list
        schema = "event_day date, area string, ad_id string, click_count long"
        self.totals = self.keyed_table(
            "ad_counts", schema, [*AREA_DAY_KEY, "ad_id"], day="event_day"
        )
        self.entries = self.keyed_table(
            "top_ads",
            "store_key string, area string, top_ads_json string",
            ["store_key", "area"],
        )

    def seed(self, entries: DataFrame) -> None:
        """Seed the table with stored entries. A click for an entry's day and area overwrites it instead of merging."""
        self.seed_table(self.entries, entries, build_top_ads_hash_entries(entries))

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        self.totals.add(count_clicks(clicks, *self.totals.key), batch_id)
        affected_totals = self.totals.changed_groups(AREA_DAY_KEY, batch_id)
        self.entries.upsert(
            build_top_ads_entries(affected_totals, self.ads, self.as_list), batch_id
        )
        if self.mirror:
            self.mirror.put(build_top_ads_hash_entries(self.entries.changes(batch_id)))

    def result(self) -> DataFrame:
        return self.entries.read()


class RunningUserCounts(ClickAggregateJob):
    """Counts every user's clicks per day and ad, whether or not they are banned."""

    name = "running_user_counts"

    def __init__(self, spark: SparkSession, store: str | None = None) -> None:
        super().__init__(spark, store)
        schema = "event_day date, ad_id string, user_id string, click_count long"
        self.totals = self.keyed_table("user_counts", schema, BAN_KEY, day="event_day")

    def aggregate(self, clicks: DataFrame) -> DataFrame:
        return count_clicks(clicks, *BAN_KEY)

    def result(self) -> DataFrame:
        return self.totals.read()


@job
def stream_city_ad_clicks(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Maintain running ad-click totals per day, area, city and ad, seeded from the stored counters."""
    stream_job = CityAdClicks(spark, store)
    stream_job.seed(read_table(spark, source, STORED_CITY_COUNTS))
    return stream_job.run(feed.open(spark, source), feed)


@job
def stream_area_top_ads(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    ads: int = 3,
    as_list: bool = False,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Maintain each day's most clicked ads per area in the serving table, as a JSON object or list."""
    stream_job = AreaTopAds(spark, store, ads, as_list)
    stream_job.seed(read_table(spark, source, STORED_TOP_ADS))
    return stream_job.run(feed.open(spark, source), feed)


@job
def stream_running_count(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Maintain unfiltered click counts per day, ad and user, which show continued activity by banned users."""
    return RunningUserCounts(spark, store).run(feed.open(spark, source), feed)
