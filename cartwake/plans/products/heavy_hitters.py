"""Approximate heavy hitter detection for product clicks in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

from cartwake.functions.actions import is_product_click
from cartwake.jobs import job
from cartwake.sources.tables import read_actions

# A frequent-items sketch with n counters has a maximum error of _ERROR_FACTOR * total clicks / n.
_ERROR_FACTOR = 3.5
_NUM_MERGE_TASKS = 256


def find_heavy_hitter_products(actions: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all products with at least ``share`` of clicks and none below ``share / 2``, with error ``share / 4``.

    A single pass builds one frequent-items sketch per task. Only the sketches are shuffled, in a two-level merge.
    """
    max_error = share / 4
    num_counters = math.ceil(_ERROR_FACTOR / max_error)
    sketches = (
        actions.where(is_product_click())
        .groupBy(spark_partition_id() % _NUM_MERGE_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate(click_product_id, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("clicks"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail with no sketch to combine.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("clicks").alias("total_clicks"),
    )
    estimates = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    approx_counts = merged.select(inline(estimates), "total_clicks")
    heavy_hitters = approx_counts.where(
        col("count") >= col("total_clicks") * (share - max_error)
    )
    return heavy_hitters.toDF("product_id", "approx_clicks", "total_clicks")


@job
def approx_hot_products(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Find products with a large share of all clicks, without maintaining a count for every product."""
    return find_heavy_hitter_products(read_actions(spark, source), share)
