"""Restate the served top ads to exclude clicks from users later identified as abusive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartwake.functions.columns import sum_if
from cartwake.functions.serving import ranked_ads_json
from cartwake.jobs import job
from cartwake.plans.ads.bans import count_clicks_by_user_status
from cartwake.plans.ads.log import read_clicks
from cartwake.plans.ads.volume import AREA_DAY_KEY, rank_ads
from cartwake.settings import BAN_THRESHOLD
from cartwake.sinks.batch_tables import KeyedTable
from cartwake.sources.schemas import BLACKLIST
from cartwake.sources.tables import read_table
from cartwake.workspace import get_home_folder, materialize

RESTATED_SCHEMA = "event_day date, area string, top_ads_json string, click_count long"


def count_clean_clicks(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Count clicks per day, area and ad, excluding blacklisted users and offenders. Fully excluded groups get 0."""
    counts = count_clicks_by_user_status(
        clicks, blacklist, threshold, also_by=["area"]
    ).groupBy(*AREA_DAY_KEY, "ad_id")
    return counts.agg(
        sum_if(col("standing") == "clean", "click_count").alias("click_count")
    )


def aggregate_top_ads(counts: DataFrame, ads: int = 3) -> DataFrame:
    """Return the top ads as a JSON list and the total clicks across all ads for each day and area with clicks."""
    nonzero = counts.where(col("click_count") > 0)
    top_ads = (
        rank_ads(nonzero, ads)
        .groupBy(*AREA_DAY_KEY)
        .agg(ranked_ads_json(as_list=True).alias("top_ads_json"))
    )
    return top_ads.join(
        nonzero.groupBy(*AREA_DAY_KEY).agg(F.sum("click_count").alias("click_count")),
        list(AREA_DAY_KEY),
    )


def open_restated_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the serving table for restated top ads. Each run writes one numbered batch."""
    return KeyedTable(spark, path, RESTATED_SCHEMA, AREA_DAY_KEY, day="event_day")


@job
def restate_top_ads(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    ads: int = 3,
) -> DataFrame:
    """Recompute the daily top ads per area, excluding all clicks by banned users, and overwrite those days in a table.

    Every day present in the click log is recomputed, so the row for an area with no remaining clicks is deleted. Other
    days are unchanged. Returns the recomputed rows.
    """
    clicks = read_clicks(spark, source)
    blacklist = read_table(spark, source, BLACKLIST)
    counts = materialize(count_clean_clicks(clicks, blacklist, threshold))
    table = open_restated_table(
        spark, store or get_home_folder(spark, "restated_top_ads")
    )
    batch_id = table.next_batch
    table.upsert(
        aggregate_top_ads(counts, ads),
        batch_id,
        replacing=table.matching(counts, on=["event_day"]),
    )
    return table.changes(batch_id)
