"""Batch versions of the ad streaming stages, run over an archived log to validate streaming output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartwake.functions.serving import (
    CITY_KEY_PARTS,
    USER_KEY_PARTS,
    counter_key,
    top_ads_key,
)
from cartwake.functions.times import floor_time, format_time
from cartwake.jobs import job
from cartwake.operators.clicks import parse_clicks
from cartwake.operators.skew import find_hot_keys, salted_join
from cartwake.plans.ads.log import read_clicks
from cartwake.plans.ads.volume import (
    AREA_DAY_KEY,
    CITY_AD_KEY,
    count_clicks_by_time_bucket,
    count_clicks,
    add_running_totals,
    build_top_ads_entries,
)
from cartwake.settings import BUCKET_SECONDS
from cartwake.sources.schemas import BLACKLIST
from cartwake.sources.tables import read_ad_log, read_table

_RECORD_KEY = ("log_partition", "log_offset")


@job
def parse_ad_clicks(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Parse the ad log's valid records into typed clicks."""
    return parse_clicks(read_ad_log(spark, source), strict)


@job
def format_event_time(spark: SparkSession, source: str) -> DataFrame:
    """Format each click's event time as the day and second labels used in reports."""
    label_cols = col("event_day").cast("string").alias("day_label"), format_time(
        "event_time"
    ).alias("second_label")
    return read_clicks(spark, source).select(*_RECORD_KEY, *label_cols)


@job
def floor_event_time(
    spark: SparkSession, source: str, bucket: int = BUCKET_SECONDS
) -> DataFrame:
    """Floor each click's event time to the start of its trend bucket."""
    return read_clicks(spark, source).select(
        *_RECORD_KEY, "event_time", floor_time("event_time", bucket).alias("bucket")
    )


@job
def serving_keys(spark: SparkSession, source: str) -> DataFrame:
    """Show the serving store keys that each click affects."""
    return read_clicks(spark, source).select(
        *_RECORD_KEY,
        counter_key(*USER_KEY_PARTS).alias("user_key"),
        counter_key(*CITY_KEY_PARTS).alias("city_key"),
        top_ads_key("event_day").alias("top_ads_key"),
    )


@job
def unlisted_clicks(spark: SparkSession, source: str) -> DataFrame:
    """List the clicks from users who are not on the stored blacklist."""
    clicks = read_clicks(spark, source)
    allowed_clicks = salted_join(
        clicks,
        read_table(spark, source, BLACKLIST),
        find_hot_keys(clicks, "user_id"),
        "left_anti",
    )
    return allowed_clicks.select(*_RECORD_KEY, "event_time", "user_id", "ad_id")


@job
def daily_city_ad_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks per day, area, city and ad."""
    return count_clicks(read_clicks(spark, source), *CITY_AD_KEY)


@job
def top_ads_json(
    spark: SparkSession, source: str, ads: int = 3, as_list: bool = False
) -> DataFrame:
    """Serialize the top ads per day and area in the serving store's JSON format."""
    return build_top_ads_entries(
        count_clicks(read_clicks(spark, source), *AREA_DAY_KEY, "ad_id"), ads, as_list
    )


@job
def bucket_clicks(
    spark: SparkSession, source: str, bucket: int = BUCKET_SECONDS
) -> DataFrame:
    """Count clicks per event-time bucket."""
    return count_clicks_by_time_bucket(read_clicks(spark, source), bucket)


@job
def bucket_series(
    spark: SparkSession, source: str, bucket: int = BUCKET_SECONDS
) -> DataFrame:
    """Number the event-time buckets chronologically and add a running click total."""
    return add_running_totals(bucket_clicks(spark, source, bucket))
