"""Consistency checks across the serving store's tables, run before bootstrapping streams from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartwake.functions.serving import counter_key
from cartwake.jobs import job
from cartwake.plans.ads.volume import AREA_DAY_KEY
from cartwake.plans.serving.imports import (
    import_stored_counters,
    parse_top_ads,
    rank_stored_ads,
)
from cartwake.settings import BAN_THRESHOLD
from cartwake.sources.schemas import BLACKLIST, STORED_TOP_ADS
from cartwake.sources.tables import read_table


def _finding_columns(name: str, subject: Column) -> list[Column]:
    return [
        lit(name).alias("finding"),
        subject.alias("subject"),
        col("click_count").alias("stored_count"),
    ]


def audit_store(
    counters: DataFrame,
    top_ads: DataFrame,
    blacklist: DataFrame,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Validate the imported counters and top ads, returning one row per ``finding`` with its ``subject``.

    * ``malformed_key``: a counter whose key cannot be parsed into a day and its other components.
    * ``unlisted_offender``: a user missing from the blacklist whose highest counter has reached the threshold.
    * ``top_ad_differs``: a top ad whose count differs from ``counter_total``, the sum of its city counters. Days and
      areas with no remaining city counters are skipped.
    """
    malformed = counters.where(~col("is_valid")).select(
        *_finding_columns("malformed_key", col("counter_key"))
    )

    flagged_counters = counters.dropna(subset="user_id").where(
        col("click_count") >= threshold
    )
    offenders = flagged_counters.groupBy("user_id").agg(
        F.max("click_count").alias("click_count")
    )
    unlisted = offenders.join(blacklist, "user_id", "left_anti")

    totals = (
        counters.dropna(subset="city")
        .groupBy(*AREA_DAY_KEY, "ad_id")
        .agg(F.sum("click_count").alias("counter_total"))
    )
    joined = top_ads.join(totals, list(AREA_DAY_KEY), "left_semi").join(
        totals, [*AREA_DAY_KEY, "ad_id"], "left"
    )
    mismatches = joined.fillna({"counter_total": 0}).where(
        col("click_count") != col("counter_total")
    )

    return malformed.union(
        unlisted.select(*_finding_columns("unlisted_offender", col("user_id")))
    ).unionByName(
        mismatches.select(
            *_finding_columns("top_ad_differs", counter_key("area", "ad_id")),
            "counter_total",
        ),
        allowMissingColumns=True,
    )


@job
def serving_store_audit(
    spark: SparkSession, source: str, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Report inconsistencies in the serving store: malformed counters, unbanned offenders and stale top ads."""
    top_ads = rank_stored_ads(parse_top_ads(read_table(spark, source, STORED_TOP_ADS)))
    return audit_store(
        import_stored_counters(spark, source),
        top_ads,
        read_table(spark, source, BLACKLIST),
        threshold,
    )
