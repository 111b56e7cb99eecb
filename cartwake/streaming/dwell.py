"""Mean page dwell times from a stream of actions that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, collect_set, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from cartwake.functions.times import floor_time, millis_between
from cartwake.jobs import job
from cartwake.operators.actions import session_actions
from cartwake.operators.ordered import OrderedGroups
from cartwake.plans.pages.dwell import with_mean_dwell
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.sources.schemas import ACTIONS
from cartwake.streaming.base import StreamJob
from cartwake.workspace import materialize

_PAGE_VIEW_COLUMNS = ("session_id", "action_ts", "page_id")


def _find_adjacent_periods(
    new_views: DataFrame, stored_periods: DataFrame
) -> DataFrame:
    """Return the periods that contain new page views, plus the adjacent stored periods.

    ``is_new`` flags periods missing from ``stored_periods``, whose columns are the session ID followed by time periods
    from coarsest to finest. The number of rows per session is bounded by the time span it covers.
    """
    key_columns = stored_periods.columns
    periods = (
        stored_periods.withColumn("is_new", lit(False))
        .union(new_views.select(*key_columns, lit(True)))
        .groupBy(*key_columns)
    )
    periods = periods.agg(
        bool_or("is_new").alias("touched"), bool_and("is_new").alias("is_new")
    )
    neighbor_window = (
        Window.partitionBy("session_id").orderBy(key_columns[-1]).rowsBetween(-1, 1)
    )
    return materialize(
        periods.withColumn("is_near", bool_or("touched").over(neighbor_window)).where(
            "is_near"
        )
    )


class PageDwell(StreamJob):
    """Maintains exact dwell totals per page, even when a late page view splits an existing dwell interval in two.

    New page views only affect adjacent intervals. Each batch therefore loads the neighboring stored views, computes
    dwell times with and without the new ones, and adds the delta to the totals, without re-sorting whole sessions.
    Spark's state store tracks the days of each session, so a batch of any size reads only its own and adjacent days.
    Within those days, a table of each session's active minutes limits the lookup to at most three minutes of stored
    views per new view.
    """

    name = "page_dwell"

    def __init__(self, spark: SparkSession, store: str | None = None) -> None:
        super().__init__(spark, store)
        index_columns = ["session_id", "action_day", "minute"]
        minute_schema = "session_id string, action_day date, minute timestamp"
        self.minutes = self.append_table(
            "session_minutes", minute_schema, "action_day", index=index_columns[:2]
        )
        self.steps = self.append_table(
            "steps",
            f"{minute_schema}, action_ts timestamp, page_id long",
            "action_day",
            index_columns,
        )
        self.totals = self.keyed_table(
            "page_totals",
            "page_id long, samples long, total_dwell_ms long",
            ["page_id"],
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        page_views = session_actions(stream).withColumn(
            "minute", floor_time("action_ts", 60)
        )
        session_days = page_views.groupBy("session_id").agg(
            collect_set("action_day").alias("days")
        )
        views_and_days = page_views.select(*self.steps.schema.names).unionByName(
            session_days, allowMissingColumns=True
        )
        return {"steps_and_days": self.each_stored_batch(views_and_days, self.process)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_views = batch.where("days IS NULL")
        self.steps.append(new_views, batch_id)
        days = _find_adjacent_periods(
            new_views, batch.select("session_id", explode("days").alias("action_day"))
        )
        minutes = _find_adjacent_periods(
            new_views, self.minutes.matching(days, before=batch_id)
        )
        self.minutes.append(minutes.where("is_new"), batch_id)
        stored_views = self.steps.matching(minutes.where("NOT is_new"), before=batch_id)
        self.totals.add(
            self._difference(
                new_views,
                materialize(stored_views.select(*_PAGE_VIEW_COLUMNS).distinct()),
            ),
            batch_id,
        )

    @staticmethod
    def _difference(new_views: DataFrame, stored_views: DataFrame) -> DataFrame:
        signed_views = stored_views.withColumn("sign", explode(lit([1, -1]))).union(
            new_views.select(*_PAGE_VIEW_COLUMNS, lit(1))
        )
        ordered_views = OrderedGroups.of(
            signed_views, ["session_id", "sign"], ["action_ts", "page_id"], lookahead=1
        )
        samples = (
            ordered_views.lead(next_ts=("action_ts", 1))
            .weighted()
            .dropna(subset="next_ts")
        )
        signed_weight = col("sign") * col("weight")
        return samples.groupBy("page_id").agg(
            F.sum(signed_weight).alias("samples"),
            F.sum(signed_weight * millis_between("action_ts", "next_ts")).alias(
                "total_dwell_ms"
            ),
        )

    def result(self) -> DataFrame:
        return with_mean_dwell(self.totals.read())


@job
def stream_page_dwell(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Keep mean page dwell times up to date from actions whose sessions span batches and arrive out of order."""
    return PageDwell(spark, store).run(feed.open(spark, source, ACTIONS), feed)
