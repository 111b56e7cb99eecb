"""The daily category leaderboard, kept up to date from a stream of actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cartwake.jobs import job
from cartwake.operators.ranking import top_rows_per_group
from cartwake.plans.categories.daily import (
    DAILY_KEY,
    DAILY_SCHEMA,
    count_daily_categories,
)
from cartwake.plans.categories.ranking import most_popular_first
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.sources.schemas import ACTIONS
from cartwake.streaming.base import StreamJob


class DailyTopCategories(StreamJob):
    """Re-ranks the days changed by each batch. Rows are keyed by rank, so displaced categories leave no stale rows."""

    name = "daily_top_categories"

    def __init__(
        self, spark: SparkSession, store: str | None = None, categories: int = 10
    ) -> None:
        super().__init__(spark, store)
        self.categories = categories
        self.counts = self.keyed_table(
            "category_counts", DAILY_SCHEMA, DAILY_KEY, day="action_day"
        )
        self.leaderboard = self.keyed_table(
            "leaderboard", f"{DAILY_SCHEMA}, rank int", ["action_day", "rank"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "counts": self.each_update(
                count_daily_categories(stream), self.counts, self.rank_days
            )
        }

    def rank_days(self, updated_counts: DataFrame, batch_id: int) -> None:
        daily_counts = self.counts.matching(updated_counts, on=["action_day"])
        ranked = top_rows_per_group(
            daily_counts, ["action_day"], most_popular_first(), self.categories
        )
        self.leaderboard.upsert(ranked, batch_id)

    def result(self) -> DataFrame:
        return self.leaderboard.read()


@job
def stream_daily_top_categories(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    categories: int = 10,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Keep each day's most popular categories up to date from a stream of user actions."""
    return DailyTopCategories(spark, store, categories).run(
        feed.open(spark, source, ACTIONS), feed
    )
