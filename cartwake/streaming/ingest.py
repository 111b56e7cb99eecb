"""Streaming ingestion of the raw ad log into click tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct, when
from pyspark.sql.streaming import DataStreamWriter

from cartwake.functions.records import TEXT_FIELDS
from cartwake.functions.times import HOUR_SECONDS, floor_time, seconds_between
from cartwake.jobs import job
from cartwake.operators.clicks import CLICK_SCHEMA, parse_records
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.sources.schemas import AD_LOG
from cartwake.sources.tables import get_table_path
from cartwake.streaming.base import AdLogJob, ClickBatchJob, StreamJob
from cartwake.workspace import new_scratch_path


class LogArchive(StreamJob):
    """Archives a topic's raw records beyond its retention period, in a table that batch jobs can use as a source."""

    name = "log_archive"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "records": stream.writeStream.format("parquet").option(
                "path", get_table_path(self.folder, AD_LOG)
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(AD_LOG.schema).parquet(
            get_table_path(self.folder, AD_LOG)
        )


class ClickIngest(ClickBatchJob):
    """Writes every record exactly once to either the typed ``clicks`` table or the quarantine table."""

    name = "click_ingest"

    def __init__(self, spark: SparkSession, store: str | None = None) -> None:
        super().__init__(spark, store)
        self.clicks = self.append_table("clicks", CLICK_SCHEMA, day="event_day")

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        self.clicks.append(clicks, batch_id)

    def result(self) -> DataFrame:
        return self.clicks.read()


class ClickDeduplication(AdLogJob):
    """Deduplicates clicks by keeping the first arrival, no matter how late a duplicate arrives.

    ``dropDuplicates`` would keep an arbitrary row within a batch. Instead, Spark's state store holds the earliest
    arrival time and log position of each click, so a batch of any size costs one keyed lookup per click and never
    reads the table. Writes are insert-only when records are delivered in arrival order; a stored click is replaced
    only if an earlier duplicate is delivered after it.
    """

    name = "click_deduplication"

    def __init__(self, spark: SparkSession, store: str | None = None) -> None:
        super().__init__(spark, store)
        self.kept = self.keyed_table(
            "clicks",
            CLICK_SCHEMA,
            ["event_day", "event_time", *TEXT_FIELDS],
            day="event_day",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # In a stream this is the batch timestamp, which is stable on replay. It separates new first arrivals from
        # those already in state.
        batch_time = current_timestamp()
        # Each invalid record forms its own group, so a single pass over the log also populates the quarantine table.
        rejected = when(
            col("reason").isNotNull(), struct(*self.quarantine.schema.names)
        ).alias("rejected")
        first_arrivals = (
            parse_records(stream)
            .withColumn("read_at", batch_time)
            .groupBy(*self.kept.key, rejected)
            .agg(
                F.min(
                    struct("arrived_at", "log_partition", "log_offset", "read_at")
                ).alias("first")
            )
        )
        new_first_arrivals = first_arrivals.where(col("first.read_at") == batch_time)
        return {
            "first_arrivals": self.each_stored_batch(new_first_arrivals, self.process)
        }

    def process(self, first_arrivals: DataFrame, batch_id: int) -> None:
        self.kept.upsert(
            first_arrivals.where("rejected IS NULL").select(*self.kept.key, "first.*"),
            batch_id,
        )
        self.quarantine.append(
            first_arrivals.where("rejected IS NOT NULL").select("rejected.*"), batch_id
        )

    def result(self) -> DataFrame:
        return self.kept.read().drop("arrived_at", "event_day")


class LateClickRouting(ClickBatchJob):
    """Finalizes hourly totals ``grace_seconds`` after the hour ends, and routes late clicks to ``corrections``.

    Lateness is based on each record's arrival time. A watermark would make it depend on batch boundaries.
    """

    name = "late_click_routing"

    def __init__(
        self, spark: SparkSession, store: str | None = None, grace_seconds: int = 600
    ) -> None:
        super().__init__(spark, store)
        self.grace_seconds = grace_seconds
        self.on_time = self.keyed_table(
            "hourly_totals",
            "event_day date, hour_start timestamp, ad_id string, on_time_clicks long",
            ["event_day", "hour_start", "ad_id"],
            day="event_day",
        )
        self.corrections = self.append_table(
            "corrections", f"{CLICK_SCHEMA}, hour_start timestamp", day="event_day"
        )

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        hourly_clicks = clicks.withColumn(
            "hour_start", floor_time("event_time", HOUR_SECONDS)
        )
        is_late = (
            seconds_between("hour_start", "arrived_at")
            >= HOUR_SECONDS + self.grace_seconds
        )
        on_time_counts = (
            hourly_clicks.where(~is_late)
            .groupBy(*self.on_time.key)
            .agg(count("*").alias("on_time_clicks"))
        )
        self.on_time.add(on_time_counts, batch_id)
        self.corrections.append(hourly_clicks.where(is_late), batch_id)

    def result(self) -> DataFrame:
        late_counts = (
            self.corrections.read()
            .groupBy("hour_start", "ad_id")
            .agg(count("*").alias("late_clicks"))
        )
        return (
            self.on_time.read()
            .drop("event_day")
            .join(late_counts, ["hour_start", "ad_id"], "full")
            .fillna(0)
        )


@job
def stream_log_archive(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Archive the raw records of the ad-click stream exactly once."""
    return LogArchive(spark, store).run(feed.open(spark, source), feed)


@job
def stream_ingest(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Ingest the raw ad-click stream into a typed table exactly once, resuming from the last checkpoint."""
    return ClickIngest(spark, store).run(feed.open(spark, source), feed)


@job
def stream_checkpointed_ingest(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Ingest the ad log while testing checkpoint recovery: stop after one committed file, restart and read the rest.

    The second run relies only on the store to identify new data, so this validates a cluster's shared storage before
    deploying a long-running stream. A single-file log is fully ingested by the first run, and the second must then
    add nothing.
    """
    store = store or new_scratch_path(spark, "store")
    ClickIngest(spark, store).run_one_batch(
        replace(feed, max_per_batch=1).open(spark, source)
    )
    return stream_ingest(spark, source, store, feed)


@job
def stream_dedup_clicks(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Deduplicate the ad-click stream, keeping the first arrival of each click."""
    return ClickDeduplication(spark, store).run(feed.open(spark, source), feed)


@job
def stream_late_click_routing(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    grace_seconds: int = 600,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Finalize hourly ad totals for billing after a grace period, and store late clicks as corrections."""
    return LateClickRouting(spark, store, grace_seconds).run(
        feed.open(spark, source), feed
    )
