"""Recovery jobs that rebuild the serving store from its last dump and the archived log if a job's store is lost.

Each job replays the full log as a single batch, using the same logic as its stream. The result is a new dump to
seed the stream from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartwake.functions.times import start_of_day
from cartwake.jobs import job
from cartwake.plans.ads.log import read_clicks
from cartwake.settings import BAN_THRESHOLD
from cartwake.sinks.batch_tables import SEED_BATCH_ID
from cartwake.sources.schemas import BLACKLIST, STORED_CITY_COUNTS, STORED_TOP_ADS
from cartwake.sources.tables import read_table
from cartwake.streaming.blacklist import AdBlacklist
from cartwake.streaming.totals import AreaTopAds, CityAdClicks


@job
def rebuild_blacklist(
    spark: SparkSession, source: str, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Add users who reach the threshold in the log to the dumped blacklist, once each, with the ban's start time."""
    stream_job = AdBlacklist(spark, threshold=threshold)
    stream_job.follow_list(source)
    stream_job.apply(read_clicks(spark, source), batch_id=0)
    return stream_job.rule.blacklist.read()


@job
def blacklist_snapshot(
    spark: SparkSession, source: str, store: str | None = None, day: str | None = None
) -> DataFrame:
    """Return the users banned now, or as of the start of ``day``, for resolving billing disputes. Read-only.

    Bans are read from the blacklist stream's ``store`` if given, otherwise from the dump in ``source``.
    """
    if store is None:
        return read_table(spark, source, BLACKLIST)
    blacklist = AdBlacklist(spark, store).rule.blacklist
    if not blacklist.has(SEED_BATCH_ID):
        raise FileNotFoundError(f"{store} holds no blacklist")
    is_active = (
        col("banned_at").isNull() | (col("banned_at") <= start_of_day(day))
        if day
        else lit(True)
    )
    return blacklist.read().where(is_active).select("user_id")


@job
def rebuild_city_counters(spark: SparkSession, source: str) -> DataFrame:
    """Add the log's clicks to the dumped city counters."""
    stream_job = CityAdClicks(spark)
    stream_job.seed(read_table(spark, source, STORED_CITY_COUNTS))
    stream_job.apply(read_clicks(spark, source), batch_id=0)
    return stream_job.result().drop("added")


@job
def rebuild_top_ads(spark: SparkSession, source: str) -> DataFrame:
    """Replace the dumped top ads for every day and area with clicks in the log."""
    stream_job = AreaTopAds(spark)
    stream_job.seed(read_table(spark, source, STORED_TOP_ADS))
    stream_job.apply(read_clicks(spark, source), batch_id=0)
    return stream_job.result()
