"""Retargeting audiences built from unconverted product clicks."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode

from cartwake.functions.actions import is_click, is_product_click, split_id_list
from cartwake.jobs import job
from cartwake.operators.actions import timed_actions
from cartwake.operators.skew import find_hot_keys, salted_join
from cartwake.settings import AUDIENCE_CUT_OFF
from cartwake.sinks.targets import open_target
from cartwake.sources.schemas import BLACKLIST, PRODUCTS
from cartwake.sources.tables import read_actions, read_table
from cartwake.workspace import materialize_with_count

AUDIENCE_TABLE = "retargeting_audience"

_TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"


def count_unconverted_clicks(
    actions: DataFrame, cut_off: str, lookback_days: int
) -> DataFrame:
    """Count clicks in the lookback window with no purchase in the same second or later, per user and product.

    Only purchases in the window can convert a click, and valid timestamps sort lexicographically, so the scan skips
    all other days. Clicks are pre-aggregated per second before the join, which bounds the rows per join key.
    """
    cut_off_ts = datetime.strptime(cut_off, _TIMESTAMP_FORMAT).replace(
        tzinfo=timezone.utc
    )
    window_start, window_end = (
        ts.strftime(_TIMESTAMP_FORMAT)
        for ts in (cut_off_ts - timedelta(days=lookback_days), cut_off_ts)
    )
    recent_actions = actions.where(
        (col("action_time") >= window_start) & (col("action_time") < window_end)
    )
    clicks = timed_actions(recent_actions.where(is_product_click()))
    clicks = clicks.groupBy(
        "user_id", col("click_product_id").cast("string").alias("item"), "action_ts"
    ).count()
    purchased_item = explode(
        split_id_list(concat_ws(",", "order_product_ids", "pay_product_ids"))
    )
    purchases = recent_actions.where(~is_click()).dropna(
        how="all", subset=["order_product_ids", "pay_product_ids"]
    )
    purchases = timed_actions(purchases).withColumn("item", purchased_item)
    last_purchases = purchases.groupBy("user_id", "item").agg(
        F.max("action_ts").alias("bought_at")
    )
    return (
        clicks.join(last_purchases, ["user_id", "item"], "left")
        .where("bought_at IS NULL OR bought_at < action_ts")
        .groupBy("user_id", "item")
        .agg(
            F.sum("count").alias("open_clicks"),
            F.max("action_ts").alias("last_clicked_at"),
        )
        .select(
            "user_id",
            col("item").cast("long").alias("product_id"),
            "open_clicks",
            "last_clicked_at",
        )
    )


def select_audience(
    unconverted_clicks: DataFrame, products: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Exclude blacklisted users and unknown products from the unconverted clicks, and add product names."""
    candidates, row_count = materialize_with_count(
        unconverted_clicks.withColumn("user", col("user_id").cast("string"))
    )
    eligible = salted_join(
        candidates,
        blacklist.toDF("user"),
        find_hot_keys(candidates, "user", row_count=row_count),
        "left_anti",
    )
    enriched = salted_join(
        eligible, products, find_hot_keys(candidates, "product_id", row_count=row_count)
    )
    return enriched.select(
        "user_id", "product_id", "product_name", "open_clicks", "last_clicked_at"
    )


@job
def retargeting_audience(
    spark: SparkSession,
    source: str,
    bans: str | None = None,
    cut_off: str = AUDIENCE_CUT_OFF,
    recent_days: int = 7,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the retargeting audience: non-blacklisted users and products they recently clicked but did not buy."""
    audience = select_audience(
        count_unconverted_clicks(read_actions(spark, source), cut_off, recent_days),
        read_table(spark, source, PRODUCTS),
        read_table(spark, bans or source, BLACKLIST),
    )
    return open_target(spark, target).replace(AUDIENCE_TABLE, audience)
