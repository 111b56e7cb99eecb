"""Detection of click fraud that the daily limit misses: bursts, periodic clicks and multi-account fraud rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    zeroifnull,
)

from cartwake.functions.columns import integer_quotient
from cartwake.functions.times import millis_between
from cartwake.jobs import job
from cartwake.operators.ordered import OrderedGroups
from cartwake.operators.pairs import components_sharing_groups
from cartwake.operators.skew import find_hot_keys, with_group_totals
from cartwake.plans.ads.bans import with_blacklist_flag
from cartwake.plans.ads.log import read_clicks
from cartwake.plans.ads.volume import count_clicks
from cartwake.sources.schemas import BLACKLIST
from cartwake.sources.tables import read_table

_SPANS_PER_TIME_BUCKET = 10


def find_click_bursts(clicks: DataFrame, span_seconds: int = 60) -> DataFrame:
    """Return each user's peak click count over any span of ``span_seconds`` that starts at one of their clicks.

    Clicks are split into time buckets several spans long, each padded with the first span of the next bucket. A window
    partition therefore holds at most one row per millisecond of a padded bucket, regardless of the user's click volume.
    """
    span_ms = span_seconds * 1000
    bucket_ms = span_ms * _SPANS_PER_TIME_BUCKET
    primary_bucket = floor(col("ms") / bucket_ms)
    counts_per_ms = count_clicks(
        clicks, "user_id", unix_millis("event_time").alias("ms")
    )
    bucketed = counts_per_ms.withColumn(
        "slice",
        explode(sequence(floor((col("ms") - span_ms) / bucket_ms), primary_bucket)),
    )
    # Subtract two cumulative sums: expanding frames cost O(1) per row, whereas a sliding frame is recomputed per row.
    bucket_window = Window.partitionBy("user_id", "slice").orderBy("ms")
    count_through_span, count_before_span = (
        zeroifnull(
            F.sum("click_count").over(
                bucket_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
        )
        for frame_end in (span_ms - 1, -1)
    )
    return (
        bucketed.withColumn("burst", count_through_span - count_before_span)
        .where(col("slice") == primary_bucket)
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_clicks"),
            timestamp_millis(min_by("ms", struct(-col("burst"), "ms"))).alias(
                "peak_start"
            ),
            F.sum("click_count").alias("click_count"),
        )
    )


def compute_click_regularity(
    clicks: DataFrame, blacklist: DataFrame, min_gaps: int = 20
) -> DataFrame:
    """Return each user's most frequent gap between clicks, to the nearest second, and its share of all their gaps.

    Zero-length gaps, such as those from resent clicks in the same millisecond, are ignored. Ties go to the shortest gap.
    """
    gap_ms = millis_between("event_time", "next_time")

    def with_gap_seconds(df: DataFrame) -> DataFrame:
        return df.where(gap_ms > 0).withColumn(
            "gap", integer_quotient(gap_ms + 500, lit(1000))
        )

    ordered_clicks = OrderedGroups.of(
        clicks.select("user_id", "event_time"), ["user_id"], ["event_time"], lookahead=1
    )
    histogram = (
        ordered_clicks.lead(next_time=("event_time", 1))
        .transform(with_gap_seconds)
        .summed_by("gap")
    )
    user_stats = histogram.groupBy("user_id").agg(
        F.sum("weight").alias("gaps"),
        min_by("gap", struct(-col("weight"), "gap")).alias("usual_gap_seconds"),
        (F.max("weight") / F.sum("weight")).alias("steadiness"),
    )
    return with_blacklist_flag(user_stats.where(col("gaps") >= min_gaps), blacklist)


def find_fraud_rings(
    clicks: DataFrame, blacklist: DataFrame, min_slots: int = 3
) -> DataFrame:
    """Find connected components of users linked by at least ``min_slots`` shared (second, area, city, ad) slots."""
    slot_key = concat_ws(" ", unix_seconds("event_time"), "area", "city", "ad_id")
    memberships = clicks.select(slot_key.alias("group"), col("user_id").alias("member"))
    rings = components_sharing_groups(
        memberships.distinct(), find_hot_keys(memberships, "group"), min_slots
    )
    members = with_blacklist_flag(rings.toDF("user_id", "ring_id"), blacklist)
    ring_aggs = count("*").alias("ring_size"), count_if("listed").alias(
        "listed_members"
    )
    return with_group_totals(members, "ring_id", *ring_aggs).drop("listed")


@job
def ad_click_bursts(
    spark: SparkSession, source: str, span_seconds: int = 60
) -> DataFrame:
    """Find each user's peak ad click count in a sliding window (one minute by default)."""
    return find_click_bursts(read_clicks(spark, source), span_seconds)


@job
def ad_click_steadiness(
    spark: SparkSession, source: str, min_gaps: int = 20
) -> DataFrame:
    """Measure how regularly each frequent clicker's clicks are spaced, to detect bots that click at fixed intervals."""
    return compute_click_regularity(
        read_clicks(spark, source), read_table(spark, source, BLACKLIST), min_gaps
    )


@job
def click_fraud_rings(
    spark: SparkSession, source: str, min_slots: int = 3
) -> DataFrame:
    """Find rings of users who repeatedly click the same ads simultaneously, even if each is under the daily limit."""
    return find_fraud_rings(
        read_clicks(spark, source), read_table(spark, source, BLACKLIST), min_slots
    )
