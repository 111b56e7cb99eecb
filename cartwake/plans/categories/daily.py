"""Daily category metrics. Rows are assigned to days by event time, not by their ``date`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lag, row_number, when

from cartwake.functions.actions import is_click
from cartwake.jobs import job
from cartwake.operators.actions import timed_actions
from cartwake.plans.categories.ranking import count_categories
from cartwake.sinks.batch_tables import KeyedTable
from cartwake.sources.tables import read_actions
from cartwake.workspace import new_scratch_path

DAILY_SCHEMA = "action_day date, category_id string, click_count long, order_count long, pay_count long"
DAILY_KEY = ("action_day", "category_id")


def count_daily_categories(actions: DataFrame) -> DataFrame:
    """Count clicks, orders and payments per day and category. Also supports streaming DataFrames."""
    return count_categories(timed_actions(actions), "action_day")


class DailyCategoryTable:
    """Daily counts per category, updated incrementally from batches of actions that may contain late-arriving rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, DAILY_SCHEMA, DAILY_KEY, day="action_day")

    def merge(self, actions: DataFrame, delivery: int) -> None:
        """Merge a batch of actions into the counts, rewriting only the affected rows.

        ``delivery`` is a sequential batch ID starting at 0. A batch that was already merged is skipped.
        """
        next_batch_id = self.table.next_batch
        if not 0 <= delivery <= next_batch_id:
            raise ValueError(f"delivery {next_batch_id} is next, not {delivery}")
        self.table.add(count_daily_categories(actions), delivery)

    def read(self) -> DataFrame:
        return self.table.read()


def compare_daily_ranks(actions: DataFrame) -> DataFrame:
    """Return each category's daily click share, its rank, and its rank on the previous calendar day."""
    clicks = timed_actions(actions.where(is_click()))
    counts = clicks.groupBy("action_day", "click_category_id").agg(
        count("*").alias("click_count")
    )
    day_window = Window.partitionBy("action_day")
    category_window = Window.partitionBy("click_category_id").orderBy("action_day")
    is_consecutive_day = (
        datediff("action_day", lag("action_day").over(category_window)) == 1
    )
    return (
        counts.withColumn(
            "click_share", col("click_count") / F.sum("click_count").over(day_window)
        )
        .withColumn(
            "rank",
            row_number().over(
                day_window.orderBy(desc("click_count"), "click_category_id")
            ),
        )
        .withColumn(
            "previous_rank", when(is_consecutive_day, lag("rank").over(category_window))
        )
        .withColumn("rank_gain", col("previous_rank") - col("rank"))
    )


@job
def merge_category_delivery(
    spark: SparkSession, source: str, store: str | None = None, delivery: int = 0
) -> DataFrame:
    """Merge one numbered batch of actions into the daily category table, and return the table."""
    table = DailyCategoryTable(
        spark, store or new_scratch_path(spark, "daily-categories")
    )
    table.merge(read_actions(spark, source), delivery)
    return table.read()


@job
def daily_category_refresh(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    new_from: str = "2025-03-24",
) -> DataFrame:
    """Build the daily category table from rows with a ``date`` before ``new_from``, then merge in the remaining rows.

    Late-arriving rows in the second batch update earlier days. Rows with a null ``date`` go in the first batch.
    """
    actions = read_actions(spark, source)
    table = DailyCategoryTable(
        spark, store or new_scratch_path(spark, "daily-categories")
    )
    table.merge(
        actions.where(col("date").isNull() | (col("date") < new_from)), delivery=0
    )
    table.merge(actions.where(col("date") >= new_from), delivery=1)
    return table.read()


@job
def category_rank_changes(spark: SparkSession, source: str) -> DataFrame:
    """Rank categories by daily clicks and show each one's day-over-day rank change."""
    return compare_daily_ranks(read_actions(spark, source))
