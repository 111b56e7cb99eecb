"""Click-to-order-to-payment conversion funnel per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cartwake.jobs import job
from cartwake.operators.actions import explode_ids, session_actions
from cartwake.sources.tables import read_actions


def _action_ts_for_kind(kind: str) -> Column:
    return when(col("kind") == kind, col("action_ts"))


def compute_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions that click, order and pay for each category, in that order. Equal timestamps are allowed.

    Only the first click and last payment per session and category matter. Clicks and payments are therefore
    pre-aggregated to one row, and orders to one row per second, before the window function is applied.
    """
    keys = ["session_id", "category_id"]
    grouped_actions = explode_ids(session_actions(actions), "category").groupBy(
        *keys, _action_ts_for_kind("order").alias("ordered_at")
    )
    sessions = (
        grouped_actions.agg(
            F.min(_action_ts_for_kind("click")).alias("clicked_at"),
            F.max(_action_ts_for_kind("pay")).alias("paid_at"),
        )
        .withColumn("first_click", F.min("clicked_at").over(Window.partitionBy(*keys)))
        .where(col("first_click").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min(
                when(col("ordered_at") >= col("first_click"), col("ordered_at"))
            ).alias("first_order"),
            F.max("paid_at").alias("last_payment"),
        )
    )
    stage_counts = sessions.groupBy(
        col("category_id").cast("long").alias("click_category_id")
    ).agg(
        count("*").alias("click_sessions"),
        count("first_order").alias("order_sessions"),
        count_if(col("last_payment") >= col("first_order")).alias("pay_sessions"),
    )
    return stage_counts.withColumns(
        {
            f"{stage}_rate": col(f"{stage}_sessions") / col("click_sessions")
            for stage in ("order", "pay")
        }
    )


@job
def category_purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Show, per category, how many sessions convert from click to order to payment."""
    return compute_purchase_funnel(read_actions(spark, source))
