"""Streaming jobs that ban users who reach the daily click threshold on a single ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartwake.functions.serving import (
    USER_COUNTS_HASH,
    USER_KEY_PARTS,
    parse_counter_day,
    counter_key,
)
from cartwake.functions.times import utc_day
from cartwake.jobs import job
from cartwake.operators.clicks import BAN_KEY, CLICK_SCHEMA
from cartwake.operators.skew import HotKeys, find_hot_keys
from cartwake.parallel import run_concurrently
from cartwake.plans.serving.backup import build_ban_entries, build_counter_entries
from cartwake.settings import BAN_THRESHOLD
from cartwake.sinks.batch_tables import SEED_BATCH_ID
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.sources.schemas import BLACKLIST, STORED_USER_COUNTS
from cartwake.sources.tables import (
    read_table,
    refresh_and_read_table,
    get_table_fingerprint,
)
from cartwake.streaming.ban_rule import BLACKLIST_SCHEMA, BanRule, to_blacklist_rows
from cartwake.streaming.base import ClickBatchJob

_USER_AD_KEY_SCHEMA = "event_day date, ad_id string, user_id string"


class AdBlacklist(ClickBatchJob):
    """Maintains the blacklist and the underlying click counts per day, ad and user. Bans never expire."""

    name = "ad_blacklist"
    checkpoint = "ticks"
    counted_by = BAN_KEY
    counter_columns = tick_columns = _USER_AD_KEY_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        threshold: int = BAN_THRESHOLD,
    ) -> None:
        super().__init__(spark, store)
        tick_schema = (
            f"arrival_day date, arrived_at timestamp, {self.tick_columns}, clicks long"
        )
        counter_schema = f"{self.counter_columns}, click_count long, seed long"
        self.rule = BanRule(
            self.append_table("ticks", tick_schema, day="arrival_day"),
            self.keyed_table(
                "user_counts",
                counter_schema,
                self.counted_by,
                day="event_day",
                index=self.counted_by,
            ),
            self.keyed_table(
                "blacklist", BLACKLIST_SCHEMA, ["user_id"], index=["user_id"]
            ),
            threshold,
        )
        self._list_source: str | None = None
        self._list_version: frozenset | None = None

    def follow_list(self, source: str) -> None:
        """Seed from the blacklist table in ``source``, and import newly added users whenever its files change."""
        external_blacklist = read_table(self.spark, source, BLACKLIST)
        self._list_source = source
        self._list_version = (
            None
            if self.rule.blacklist.has(SEED_BATCH_ID)
            else get_table_fingerprint(external_blacklist)
        )
        self.seed_table(
            self.rule.blacklist,
            to_blacklist_rows(external_blacklist),
            build_ban_entries(external_blacklist),
        )

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        external_blacklist, fingerprint = self._changed_list(batch_id)
        hot_users = find_hot_keys(clicks, "user_id")
        self.rule.apply(clicks, hot_users, batch_id, external_blacklist)
        self._list_version = fingerprint
        if self.mirror:
            self.mirror.put(build_ban_entries(self.rule.blacklist.changes(batch_id)))
            self.mirror.remove(
                build_ban_entries(self.rule.blacklist.removals(batch_id))
            )
        self.pass_on(clicks, hot_users, batch_id)

    def pass_on(self, clicks: DataFrame, hot_users: HotKeys, batch_id: int) -> None:
        """Hook for subclasses to process a batch's clicks after the blacklist has been updated."""

    def _changed_list(self, batch_id: int) -> tuple[DataFrame | None, frozenset | None]:
        """Return the external blacklist, or ``None`` if this batch need not import it, along with its fingerprint.

        A table without files has an empty fingerprint and is always treated as changed.
        """
        if not self._list_source or batch_id == 0 or self.rule.blacklist.has(batch_id):
            return None, self._list_version
        external_blacklist = refresh_and_read_table(
            self.spark, self._list_source, BLACKLIST
        )
        fingerprint = get_table_fingerprint(external_blacklist)
        return (
            None
            if fingerprint and fingerprint == self._list_version
            else external_blacklist
        ), fingerprint

    def result(self) -> DataFrame:
        return self.rule.blacklist.read().select(
            "user_id", col("banned_at").isNotNull().alias("newly_banned")
        )


class CounterBlacklist(AdBlacklist):
    """Bans users based on the serving store's counters, keyed by ``<day>_<ad>_<user>``.

    A seeded count never triggers a ban without a new click.
    """

    name = "counter_blacklist"
    counted_by = ("event_day", "counter_key")
    counter_columns = "event_day date, counter_key string"
    tick_columns = f"{_USER_AD_KEY_SCHEMA}, counter_key string"

    def seed_counters(self, counters: DataFrame) -> None:
        """Seed the counter table from stored counters, unless it is already seeded."""
        seed_rows = counters.withColumns(
            {"event_day": parse_counter_day("counter_key"), "seed": col("click_count")}
        )
        self.seed_table(
            self.rule.counters,
            seed_rows,
            build_counter_entries(counters, USER_COUNTS_HASH),
        )

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        super().apply(
            clicks.withColumn("counter_key", counter_key(*USER_KEY_PARTS)), batch_id
        )
        if self.mirror:
            deleted_counters = self.rule.counters.removals(batch_id).withColumn(
                "click_count", lit(0)
            )
            self.mirror.put(
                build_counter_entries(
                    self.rule.counters.changes(batch_id), USER_COUNTS_HASH
                )
            )
            self.mirror.remove(
                build_counter_entries(deleted_counters, USER_COUNTS_HASH)
            )

    def result(self) -> DataFrame:
        return self.rule.counters.read().select("counter_key", "click_count")


class BlacklistFilter(AdBlacklist):
    """Appends clicks from users who are not yet banned to the ``accepted`` table.

    Out-of-order records can move a ban earlier. Previously accepted clicks that this invalidates are appended to
    ``revoked``, which stays empty as long as records are processed in arrival order.
    """

    name = "blacklist_filter"

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        threshold: int = BAN_THRESHOLD,
    ) -> None:
        super().__init__(spark, store, threshold)
        self.accepted = self.append_table(
            "accepted_clicks", f"{CLICK_SCHEMA}, arrival_day date", day="arrival_day"
        )
        self.revoked = self.append_table(
            "revoked_clicks", f"{CLICK_SCHEMA}, arrival_day date"
        )

    def pass_on(self, clicks: DataFrame, hot_users: HotKeys, batch_id: int) -> None:
        clicks_with_day = clicks.withColumn("arrival_day", utc_day("arrived_at"))
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(
                self.rule.accepted(clicks_with_day, hot_users), batch_id
            ),
            lambda: self.revoked.append(
                self.rule.revoked(self.accepted, hot_users, batch_id), batch_id
            ),
        )

    def result(self) -> DataFrame:
        valid_clicks = self.accepted.read().join(
            self.revoked.read(), ["log_partition", "log_offset"], "left_anti"
        )
        return valid_clicks.select(
            "log_partition", "log_offset", "event_time", "user_id", "ad_id"
        )


@job
def stream_ad_blacklist(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Monitor ad clicks and permanently ban users who reach the threshold on one ad in one day."""
    stream_job = AdBlacklist(spark, store, threshold)
    stream_job.follow_list(source)
    return stream_job.run(feed.open(spark, source), feed)


@job
def stream_counter_blacklist(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Add ad clicks to the stored per-user counters, banning users at the threshold and ignoring their later clicks."""
    stream_job = CounterBlacklist(spark, store, threshold)
    stream_job.follow_list(source)
    stream_job.seed_counters(read_table(spark, source, STORED_USER_COUNTS))
    return stream_job.run(feed.open(spark, source), feed)


@job
def stream_blacklist_filter(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Filter out ad clicks from banned users, applying new bans to the stream as they occur."""
    stream_job = BlacklistFilter(spark, store, threshold)
    stream_job.follow_list(source)
    return stream_job.run(feed.open(spark, source), feed)
