"""Ad click volume by location and time, and spike detection. The blacklist is not applied here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    timestamp_seconds,
    when,
    zeroifnull,
)

from cartwake.functions.serving import ranked_ads_json, top_ads_key
from cartwake.functions.times import (
    HOUR_SECONDS,
    floor_time,
    period_number,
    format_time,
    utc_day,
)
from cartwake.jobs import job
from cartwake.operators.partitions import repartition_by_keys
from cartwake.operators.ranking import top_rows_per_group
from cartwake.plans.ads.log import read_clicks
from cartwake.workspace import materialize_with_count

CITY_AD_KEY = ("event_day", "area", "city", "ad_id")
AREA_DAY_KEY = ("event_day", "area")

BASELINE_HOURS = 24


def count_clicks(clicks: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``click_count`` per key. For a streaming DataFrame this is a running count."""
    return clicks.groupBy(*keys).agg(count("*").alias("click_count"))


def count_clicks_by_time_bucket(clicks: DataFrame, seconds: int) -> DataFrame:
    """Count clicks per event-time ``bucket``. Empty buckets are omitted."""
    return count_clicks(clicks, floor_time("event_time", seconds).alias("bucket"))


def rank_ads(counts: DataFrame, limit: int) -> DataFrame:
    """Return the most clicked ads per day and area, breaking ties by ``ad_id`` in lexicographic order."""
    return top_rows_per_group(
        counts, AREA_DAY_KEY, [desc("click_count"), "ad_id"], limit
    )


def build_top_ads_entries(
    counts: DataFrame, limit: int = 3, as_list: bool = False
) -> DataFrame:
    """Build the serving store entry for each day and area from click counts per day, area and ad."""
    entries = (
        rank_ads(counts, limit)
        .groupBy(*AREA_DAY_KEY)
        .agg(ranked_ads_json(as_list).alias("top_ads_json"))
    )
    return entries.select(
        top_ads_key("event_day").alias("store_key"), "area", "top_ads_json"
    )


def add_running_totals(buckets: DataFrame) -> DataFrame:
    """Add each bucket's ``series_position`` and ``running_count``.

    Both are computed per day in parallel and then offset by the totals of prior days, so the unpartitioned window
    only processes one row per day.
    """
    buckets_with_day = buckets.withColumn("day", utc_day("bucket"))
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily_totals = buckets_with_day.groupBy("day").agg(
        count("*").alias("rows"), F.sum("click_count").alias("clicks")
    )
    offsets = daily_totals.withColumns(
        {
            name: zeroifnull(F.sum(name).over(prior_days_window))
            for name in ("rows", "clicks")
        }
    )
    day_window = Window.partitionBy("day").orderBy("bucket")
    return buckets_with_day.join(broadcast(offsets), "day", "left").select(
        *buckets.columns,
        (col("rows") + row_number().over(day_window)).alias("series_position"),
        (col("clicks") + F.sum("click_count").over(day_window)).alias("running_count"),
    )


def roll_up_clicks(clicks: DataFrame) -> DataFrame:
    """Roll up clicks and exact distinct users by day, area, city and ad. ``depth`` is the number of grouping columns.

    Clicks are pre-aggregated per user at the finest grain, which bounds the rows per user. Repartitioning by user then
    colocates those rows, so users are deduplicated at every level without shuffling one row per level.
    """
    counts, row_count = materialize_with_count(
        count_clicks(clicks, *CITY_AD_KEY, "user_id")
    )
    depths = list(range(len(CITY_AD_KEY) + 1))
    total_clicks = F.sum("click_count").alias("click_count")
    return (
        repartition_by_keys(counts, "user_id", row_count=row_count * len(depths))
        .withColumn("depth", explode(lit(depths)))
        .withColumns(
            {
                name: when(col("depth") > level, col(name))
                for level, name in enumerate(CITY_AD_KEY)
            }
        )
        .groupBy("depth", *CITY_AD_KEY, "user_id")
        .agg(total_clicks)
        .groupBy("depth", *CITY_AD_KEY)
        .agg(total_clicks, count("user_id").alias("users"))
    )


def flag_spikes(clicks: DataFrame, min_clicks: int = 10, factor: int = 5) -> DataFrame:
    """Flag spikes in each ad's hourly clicks against the prior 24-hour mean, counting hours without clicks as zero."""
    hourly_counts = count_clicks(
        clicks, "ad_id", period_number("event_time", HOUR_SECONDS).alias("hour")
    )
    baseline_window = (
        Window.partitionBy("ad_id").orderBy("hour").rangeBetween(-BASELINE_HOURS, -1)
    )
    baseline_total = zeroifnull(F.sum("click_count").over(baseline_window))
    click_count = col("click_count")
    return hourly_counts.select(
        "ad_id",
        timestamp_seconds(col("hour") * HOUR_SECONDS).alias("hour_start"),
        "click_count",
        (baseline_total / BASELINE_HOURS).alias("baseline"),
        (
            (click_count >= min_clicks)
            & (click_count * BASELINE_HOURS >= baseline_total * factor)
        ).alias("is_spike"),
    )


@job
def clicks_per_second(spark: SparkSession, source: str) -> DataFrame:
    """Build the time series of ad clicks per second, with a running total."""
    series = add_running_totals(
        count_clicks_by_time_bucket(read_clicks(spark, source), seconds=1)
    )
    return series.select(
        format_time("bucket").alias("second_label"),
        "click_count",
        "series_position",
        "running_count",
    )


@job
def ad_click_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up ad clicks and distinct users by day, area, city and ad, with subtotals at each level."""
    return roll_up_clicks(read_clicks(spark, source))


@job
def ad_click_spikes(
    spark: SparkSession, source: str, min_clicks: int = 10, factor: int = 5
) -> DataFrame:
    """Flag the hours in which an ad's clicks are at least ``factor`` times its baseline."""
    return flag_spikes(read_clicks(spark, source), min_clicks, factor)
