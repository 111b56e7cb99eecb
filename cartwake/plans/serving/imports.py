"""Parse a dump of the key-value serving store into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    col,
    element_at,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cartwake.functions.columns import pushdown_barrier
from cartwake.functions.json_text import parse_json_counts
from cartwake.functions.serving import parse_counter_day, parse_top_ads_day
from cartwake.jobs import job
from cartwake.sinks.targets import open_target
from cartwake.sources.schemas import (
    STORED_CITY_COUNTS,
    STORED_TOP_ADS,
    STORED_USER_COUNTS,
)
from cartwake.sources.tables import read_table

QUARANTINE_TABLE = "top_ads_quarantine"


def _split_keys(
    counters: DataFrame, store: str, field_exprs: dict[str, Column]
) -> DataFrame:
    """Parse keys into columns using ``field_exprs``, expressions over the ``pieces`` array. Invalid keys give nulls."""
    tokenized = counters.withColumns(
        {"pieces": split("counter_key", "_"), "day": parse_counter_day("counter_key")}
    )
    is_valid = col("day").isNotNull() & (size("pieces") > len(field_exprs))
    null_string = lit(None).cast("string")
    return tokenized.select(
        lit(store).alias("store"),
        "counter_key",
        is_valid.alias("is_valid"),
        when(is_valid, col("day")).alias("event_day"),
        *(
            when(is_valid, field_exprs.get(name, null_string)).alias(name)
            for name in ("area", "city", "ad_id", "user_id")
        ),
        "click_count",
    )


def split_counter_keys(user_counts: DataFrame, city_counts: DataFrame) -> DataFrame:
    """Union user and city counters with their keys parsed into columns. Extra underscores go to the user id or area."""

    def join_tokens(start: int, num_other_fields: int) -> Column:
        return array_join(
            F.slice("pieces", start, size("pieces") - num_other_fields), "_"
        )

    user_fields = {
        "ad_id": element_at("pieces", 2),
        "user_id": join_tokens(start=3, num_other_fields=2),
    }
    city_fields = {
        "area": join_tokens(start=2, num_other_fields=3),
        "city": element_at("pieces", -2),
        "ad_id": element_at("pieces", -1),
    }
    return _split_keys(user_counts, "user", user_fields).union(
        _split_keys(city_counts, "city", city_fields)
    )


def parse_top_ads(entries: DataFrame) -> DataFrame:
    """Add ``event_day``, the ``ads`` array and ``reason``: ``bad_key``, ``bad_json``, or null for a valid entry."""
    parsed = entries.select(
        "*",
        parse_top_ads_day("store_key").alias("event_day"),
        pushdown_barrier(parse_json_counts("top_ads_json")).alias("ads"),
    )
    reason = when(col("event_day").isNull(), "bad_key").when(
        col("ads").isNull(), "bad_json"
    )
    return parsed.withColumn("reason", reason)


def rank_stored_ads(parsed: DataFrame) -> DataFrame:
    """Explode valid entries into one row per ad, ranked by descending click count regardless of the stored order."""
    sorted_ads = sort_array(
        transform("ads", lambda ad: struct(bitwise_not(ad["count"]), ad.alias("ad")))
    )
    ads = parsed.where(col("reason").isNull()).select(
        "event_day", "area", posexplode(sorted_ads["ad"])
    )
    return ads.select(
        "event_day",
        "area",
        col("col.name").alias("ad_id"),
        col("col.count").alias("click_count"),
        (col("pos") + 1).alias("rank"),
    )


@job
def import_stored_counters(spark: SparkSession, source: str) -> DataFrame:
    """Parse the serving store's composite counter keys into typed columns."""
    return split_counter_keys(
        read_table(spark, source, STORED_USER_COUNTS),
        read_table(spark, source, STORED_CITY_COUNTS),
    )


@job
def import_stored_top_ads(
    spark: SparkSession, source: str, quarantine: str | None = None
) -> DataFrame:
    """Parse the serving store's top-ad JSON, in either format, into ranked rows and quarantine malformed entries."""
    entries = read_table(spark, source, STORED_TOP_ADS)
    parsed = parse_top_ads(entries)
    malformed = parsed.dropna(subset="reason").select(*entries.columns, "reason")
    open_target(spark, quarantine).replace(QUARANTINE_TABLE, malformed)
    return rank_stored_ads(parsed)
