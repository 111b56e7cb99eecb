"""Market basket analysis and order-to-payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from cartwake.functions.actions import is_order, is_payment
from cartwake.functions.times import seconds_between
from cartwake.jobs import job
from cartwake.operators.actions import timed_actions
from cartwake.operators.nearest import asof_join_forward, asof_join_backward
from cartwake.operators.pairs import Memberships, pairs_sharing_groups
from cartwake.operators.skew import HotKeys, find_hot_keys, salted_join
from cartwake.plans.categories.baskets import build_order_baskets
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize, materialize_with_metrics

_PURCHASE_JOIN_KEY = ("user_id", "product_ids")


def find_frequent_product_pairs(actions: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` baskets, with their lift.

    Identical baskets are deduplicated and weighted, and infrequent products are pruned first. Basket size is uncapped.
    """
    distinct_baskets = (
        build_order_baskets(actions, "product")
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    baskets, metrics = materialize_with_metrics(
        distinct_baskets.withColumn("group", monotonically_increasing_id()),
        orders=zeroifnull(F.sum("weight")),
        items=zeroifnull(F.sum(size("items"))),
    )
    items = baskets.select("group", "weight", explode("items").alias("member"))
    hot_products = find_hot_keys(items, "member", row_count=metrics["items"])
    hot_baskets = find_hot_keys(items, "group", row_count=metrics["items"])
    order_counts = items.groupBy("member").agg(F.sum("weight").alias("orders"))
    frequent_products = materialize(order_counts.where(col("orders") >= min_orders))
    memberships = Memberships.of(
        salted_join(items, frequent_products, hot_products, "left_semi"), hot_baskets
    )
    pairs = pairs_sharing_groups(memberships, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    lift = (
        col("pair_orders")
        * float(metrics["orders"])
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    for side in ("a", "b"):
        counts = frequent_products.toDF(f"product_{side}", f"orders_{side}")
        pairs = salted_join(pairs, counts, hot_products.renamed(f"product_{side}"))
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def _prepare_orders_and_payments(
    actions: DataFrame,
) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Return timestamped orders and payments, each with a ``product_ids`` column, and the hot ``user_id`` keys."""
    orders, payments = (
        timed_actions(actions.where(predicate)).select(
            "user_id", "session_id", col(ids_col).alias("product_ids"), "action_ts"
        )
        for predicate, ids_col in (
            (is_order(), "order_product_ids"),
            (is_payment(), "pay_product_ids"),
        )
    )
    return (
        orders,
        payments,
        find_hot_keys(actions.where(is_order() | is_payment()), "user_id"),
    )


def match_payments(actions: DataFrame, within_seconds: int = 1_800) -> DataFrame:
    """Join each order to the next payment with the same user and product list within ``within_seconds``, if any."""
    orders, payments, hot_users = _prepare_orders_and_payments(actions)
    joined = asof_join_forward(
        orders,
        payments.drop("session_id"),
        _PURCHASE_JOIN_KEY,
        "action_ts",
        (0, within_seconds * 1000),
        hot_users,
    )
    return joined.unfolded().select(
        "user_id",
        "session_id",
        col("product_ids").alias("order_product_ids"),
        col("action_ts").alias("ordered_at"),
        col("match.action_ts").alias("paid_at"),
        seconds_between("action_ts", "match.action_ts").alias("wait_seconds"),
    )


def find_unmatched_payments(
    actions: DataFrame, within_seconds: int = 1_800
) -> DataFrame:
    """Return payments with no order for the same user and product list in the preceding ``within_seconds``."""
    orders, payments, hot_users = _prepare_orders_and_payments(actions)
    within_ms = (0, within_seconds * 1000)
    joined = asof_join_backward(
        payments,
        orders.drop("session_id"),
        _PURCHASE_JOIN_KEY,
        "action_ts",
        within_ms,
        hot_users,
    )
    unmatched = joined.transform(lambda df: df.where(col("match").isNull())).unfolded()
    return unmatched.select(*payments.columns).toDF(
        "user_id", "session_id", "pay_product_ids", "paid_at"
    )


@job
def products_ordered_together(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Find pairs of products that are frequently ordered together, with their lift."""
    return find_frequent_product_pairs(read_actions(spark, source), min_orders)


@job
def order_payment_matching(
    spark: SparkSession, source: str, within_seconds: int = 1_800
) -> DataFrame:
    """Match each order to its payment, identifying orders that remain unpaid after the payment window."""
    return match_payments(read_actions(spark, source), within_seconds)


@job
def payments_without_order(
    spark: SparkSession, source: str, within_seconds: int = 1_800
) -> DataFrame:
    """List payments with no recent matching order, which may indicate lost order events or a bypassed checkout."""
    return find_unmatched_payments(read_actions(spark, source), within_seconds)
