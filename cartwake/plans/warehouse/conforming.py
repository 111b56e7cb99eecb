"""Conform raw actions into typed and flattened tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from cartwake.functions.actions import action_kind, is_order, is_payment
from cartwake.functions.columns import pushdown_barrier
from cartwake.functions.times import parse_time
from cartwake.jobs import job
from cartwake.parallel import run_concurrently
from cartwake.sinks.targets import Target, open_target
from cartwake.sources.tables import read_actions

TYPED_TABLE = "typed_actions"
QUARANTINE_TABLE = "action_quarantine"


def _reject_reason(action_ts: Column) -> Column:
    return when(col("session_id").isNull(), "no_session").when(
        action_ts.isNull(), "bad_time"
    )


def parse_actions(actions: DataFrame) -> DataFrame:
    """Add ``action_ts``, ``kind`` and ``reject_reason``: ``no_session``, ``bad_time``, or null for a valid row."""
    parsed = actions.withColumn(
        "action_ts", pushdown_barrier(parse_time("action_time"))
    )
    return parsed.withColumns(
        {"kind": action_kind(), "reject_reason": _reject_reason(col("action_ts"))}
    )


def get_rejected_actions(actions: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with their ``reject_reason``."""
    validated = actions.withColumn(
        "reject_reason", _reject_reason(parse_time("action_time"))
    )
    return validated.where(col("reject_reason").isNotNull())


def quarantine_actions(actions: DataFrame, target: Target) -> DataFrame:
    """Overwrite the quarantine table with the rejected rows and return the stored table."""
    return target.replace(QUARANTINE_TABLE, get_rejected_actions(actions))


def explode_purchases(actions: DataFrame) -> DataFrame:
    """Explode order and payment id lists into one row per non-empty item. Empty items still count toward positions."""
    id_lists = [
        struct(
            lit(item_type).alias("item_type"),
            when(is_order(), col(f"order_{item_type}_ids"))
            .otherwise(col(f"pay_{item_type}_ids"))
            .alias("ids"),
        )
        for item_type in ("category", "product")
    ]
    purchases = actions.where(is_order() | is_payment()).select(
        "user_id",
        "session_id",
        "action_time",
        action_kind().alias("kind"),
        inline(array(*id_lists)),
    )
    items = purchases.select(
        "*", posexplode(split("ids", ",")).alias("item_position", "item_id")
    ).drop("ids")
    return items.where(col("item_id") != "").withColumn(
        "item_position", col("item_position") + 1
    )


@job
def conform_actions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split raw actions into a typed table, with a parsed timestamp and one kind per row, and a quarantine table.

    Returns each row's validation result, read back from the two tables, which together contain the entire input.
    """
    actions = read_actions(spark, source)
    sink = open_target(spark, target)
    valid_actions = parse_actions(actions).where(col("reject_reason").isNull())
    accepted, rejected = run_concurrently(
        spark,
        lambda: sink.replace(TYPED_TABLE, valid_actions.drop("reject_reason")),
        lambda: quarantine_actions(actions, sink),
    )
    return accepted.unionByName(
        parse_actions(rejected), allowMissingColumns=True
    ).select(
        "user_id",
        "session_id",
        "page_id",
        "city_id",
        "action_ts",
        "kind",
        "reject_reason",
    )


@job
def explode_purchase_items(spark: SparkSession, source: str) -> DataFrame:
    """Explode the comma-separated id lists of orders and payments into one row per category or product."""
    return explode_purchases(read_actions(spark, source))
