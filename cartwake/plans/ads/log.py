"""Ad log ingestion: data quality checks, quarantining malformed records and publishing valid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from cartwake.functions.records import format_click_line
from cartwake.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    floor_time,
    millis_between,
    utc_day,
)
from cartwake.jobs import job
from cartwake.operators.clicks import (
    parse_clicks,
    parse_records,
    filter_rejected_records,
)
from cartwake.sinks.targets import open_target
from cartwake.sources.channels import open_channel
from cartwake.sources.tables import read_ad_log
from cartwake.workspace import new_scratch_path

QUARANTINE_TABLE = "ad_log_quarantine"

LATENESS_THRESHOLDS_SECONDS = (5, 60, 600, HOUR_SECONDS, 6 * HOUR_SECONDS, DAY_SECONDS)


def read_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Read a source's ad log and parse the valid records into typed clicks."""
    return parse_clicks(read_ad_log(spark, source))


def compute_log_quality_metrics(
    ad_log: DataFrame, late_after_seconds: int = 60
) -> DataFrame:
    """Report missing offsets, malformed records and click delays per log partition and arrival hour."""
    delay_ms = millis_between("event_time", "arrived_at")
    return (
        parse_records(ad_log)
        .groupBy(
            "log_partition", floor_time("arrived_at", HOUR_SECONDS).alias("hour_start")
        )
        .agg(
            count("*").alias("records"),
            count("reason").alias("unreadable"),
            (F.max("log_offset") - F.min("log_offset") + 1 - count("*")).alias(
                "missing_offsets"
            ),
            count_if(delay_ms > late_after_seconds * 1000).alias("late_clicks"),
            count_if(delay_ms < 0).alias("early_clicks"),
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )


def count_late_clicks(
    clicks: DataFrame, waits: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count, per arrival day, the clicks whose delay exceeds each lateness threshold in ``waits`` (in seconds)."""
    delay_ms = millis_between("event_time", "arrived_at")
    lateness_aggs = [
        struct(
            lit(wait_seconds).alias("wait_seconds"),
            count_if(delay_ms > wait_seconds * 1000).alias("late_clicks"),
        )
        for wait_seconds in dict.fromkeys(waits)
    ]
    return (
        clicks.groupBy(utc_day("arrived_at").alias("arrival_day"))
        .agg(array(*lateness_aggs).alias("outcomes"), count("*").alias("click_count"))
        .select("arrival_day", inline("outcomes"), "click_count")
        .withColumn("late_share", col("late_clicks") / col("click_count"))
    )


def publish_clicks(clicks: DataFrame, channel: str) -> DataFrame:
    """Write clicks as five-field records to a topic or text directory, and return the ``line`` column as read back."""
    return (
        open_channel(channel)
        .publish(clicks.select(format_click_line().alias("line")))
        .select("line")
    )


@job
def ad_log_health(
    spark: SparkSession, source: str, late_after_seconds: int = 60
) -> DataFrame:
    """Monitor the ad log for offset gaps, malformed records, late clicks and future timestamps from clock skew."""
    return compute_log_quality_metrics(read_ad_log(spark, source), late_after_seconds)


@job
def ad_click_lateness(
    spark: SparkSession, source: str, waits: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Show how many clicks would arrive too late under each lateness threshold, to help choose a grace period."""
    return count_late_clicks(read_clicks(spark, source), waits)


@job
def ad_log_rejects(
    spark: SparkSession, source: str, quarantine: str | None = None
) -> DataFrame:
    """Quarantine and list the records that fail to parse as clicks, with their log position and rejection reason."""
    rejected = filter_rejected_records(parse_records(read_ad_log(spark, source)))
    return open_target(spark, quarantine).replace(QUARANTINE_TABLE, rejected)


@job
def publish_ad_clicks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the log's clicks in canonical form to a topic or text directory that the streaming jobs can consume."""
    return publish_clicks(
        read_clicks(spark, source),
        target or new_scratch_path(spark, "published-clicks"),
    )
