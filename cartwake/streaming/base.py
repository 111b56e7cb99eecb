"""Base classes for streaming jobs: storage, query lifecycle and quarantining of malformed records."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwake.folders import exists
from cartwake.operators.clicks import (
    REJECT_SCHEMA,
    parse_clicks,
    parse_records,
    filter_valid_records,
    filter_rejected_records,
)
from cartwake.parallel import run_concurrently
from cartwake.sinks.batch_tables import SEED_BATCH_ID, AppendTable, KeyedTable
from cartwake.sinks.keyvalue import RedisStore
from cartwake.sources.feeds import CONTINUOUS_CONFIG, StreamConfig
from cartwake.workspace import materialize, new_scratch_path, scratch_scope

BatchHandler = Callable[[DataFrame, int], None]

logger = logging.getLogger(__name__)

_POLL_SECONDS = 1
# A query runs its first micro-batch immediately, and this trigger interval is too long for a second one to run.
_SINGLE_BATCH_CONFIG = StreamConfig(batch_seconds=10**10)

# Applied to the stream's cloned session. A micro-batch is cached for only seconds, so compression costs more than it
# saves, and a small batch should be coalesced into few partitions.
_BATCH_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to multiple tables, so that its source is read only once."""
    for setting, value in _BATCH_CACHE_SETTINGS.items():
        rows.sparkSession.conf.set(setting, value)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """A streaming job whose tables are stored in ``<store>/<name>``. ``store`` defaults to a new scratch directory."""

    name: ClassVar[str]

    def __init__(self, spark: SparkSession, store: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            f"{(store or new_scratch_path(spark, 'store')).rstrip('/')}/{self.name}"
        )
        self.mirror = RedisStore.from_session(spark)
        self._tables: list[AppendTable] = []

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream: DataFrame, config: StreamConfig = CONTINUOUS_CONFIG
    ) -> list[StreamingQuery]:
        """Start the queries in the background, resuming from any checkpoints in the store."""
        checkpoint_dir = f"{self.folder}/checkpoints"
        writers = self.writers(stream)
        can_resume = all(
            exists(self.spark, f"{checkpoint_dir}/{name}") for name in writers
        )
        if any(table.has(0) for table in self._tables) and not can_resume:
            raise RuntimeError(
                f"{self.folder} has tables but no checkpoints, so new batches would pass for old ones"
            )
        logger.info("tables and checkpoints are in %s", self.folder)
        queries: list[StreamingQuery] = []
        try:
            for name, writer in writers.items():
                queries.append(
                    config.schedule(writer)
                    .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                    .start()
                )
        except BaseException:
            _stop_queries(queries)
            raise
        return queries

    def run(
        self, stream: DataFrame, config: StreamConfig = CONTINUOUS_CONFIG
    ) -> DataFrame:
        """Run until all queries terminate and return :meth:`result`. If one query fails, the others are stopped."""
        queries = self.start(stream, config)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            _stop_queries(queries)
        return self.result()

    def run_one_batch(self, stream: DataFrame) -> None:
        """Process the next micro-batch, if there is one, and stop as soon as it is committed."""
        queries = self.start(stream, _SINGLE_BATCH_CONFIG)
        try:
            for query in queries:
                while query.status[
                    "message"
                ] != "Waiting for next trigger" and not query.awaitTermination(0.05):
                    pass
        finally:
            _stop_queries(queries)

    def each_batch(self, stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
        """Call ``handler`` with each micro-batch's new or updated rows. The latest batch may be replayed."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        return stream.writeStream.outputMode("update").foreachBatch(handle_batch)

    def each_stored_batch(
        self, stream: DataFrame, handler: BatchHandler
    ) -> DataStreamWriter:
        """Like :meth:`each_batch` for stateful streams, but materialize each batch so ``handler`` can reuse or skip it.

        Spark commits state when the batch is evaluated, so it must be evaluated exactly once, even on replay. The
        materialized rows use the job's session, because a stateful stream's session disables adaptive query execution.
        """
        return self.each_batch(
            stream,
            lambda batch_df, batch_id: handler(
                materialize(batch_df, self.spark), batch_id
            ),
        )

    def each_update(
        self,
        totals: DataFrame,
        table: KeyedTable,
        after_upsert: BatchHandler | None = None,
    ) -> DataStreamWriter:
        """Upsert a streaming aggregate's updates into ``table``, then call ``after_upsert`` with the stored rows."""

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # Spark commits aggregation state when the batch is evaluated, so evaluate a replayed batch too.
                updates.write.format("noop").mode("append").save()
            else:
                table.upsert(updates, batch_id)
            if after_upsert:
                after_upsert(table.changes(batch_id), batch_id)

        return self.each_batch(totals, upsert_batch)

    def append_table(
        self, name: str, schema: str, day: str | None = None, index: Sequence[str] = ()
    ) -> AppendTable:
        """Open an append-only table and register it with the job."""
        self._tables.append(
            table := AppendTable(
                self.spark, f"{self.folder}/{name}", schema, day, index
            )
        )
        return table

    def keyed_table(
        self,
        name: str,
        schema: str,
        key_columns: Sequence[str],
        day: str | None = None,
        index: Sequence[str] = (),
        clock: str | None = None,
    ) -> KeyedTable:
        """Open a table that supports upserts by key and register it with the job."""
        self._tables.append(
            table := KeyedTable(
                self.spark,
                f"{self.folder}/{name}",
                schema,
                key_columns,
                day,
                index,
                clock,
            )
        )
        return table

    def seed_table(
        self, table: KeyedTable, rows: DataFrame, redis_entries: DataFrame
    ) -> None:
        """Seed ``table`` with ``rows`` and the Redis mirror with ``redis_entries``, unless already seeded."""
        if self.mirror and not table.has(SEED_BATCH_ID):
            self.mirror.put(redis_entries)
        table.upsert(rows, SEED_BATCH_ID)


def _stop_queries(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


class AdLogJob(StreamJob):
    """A job that consumes the ad log. Lines that are not valid clicks are written to its ``quarantine`` table."""

    def __init__(self, spark: SparkSession, store: str | None = None) -> None:
        super().__init__(spark, store)
        self.quarantine = self.append_table("quarantine", REJECT_SCHEMA)


class ClickBatchJob(AdLogJob):
    """A job that keeps its state in tables, because it needs to query that state or seed it from existing data."""

    # Change this name when a job's table layout changes, so that the job rejects stores with the old layout.
    checkpoint: ClassVar[str] = "log"

    @abstractmethod
    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of clicks."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {self.checkpoint: self.each_batch(stream, self.process)}

    def process(self, ad_log: DataFrame, batch_id: int) -> None:
        if (
            ad_log.rdd.getNumPartitions() * 2
            < self.spark.sparkContext.defaultParallelism
        ):
            # A topic with few partitions or a single file would leave most cores idle in every pass over the batch.
            ad_log = ad_log.hint("rebalance", "log_offset")
        line_if_rejected = when(col("reason").isNotNull(), col("line"))
        with cached(
            parse_records(ad_log).withColumn("line", line_if_rejected)
        ) as records:
            run_concurrently(
                self.spark,
                lambda: self.apply(filter_valid_records(records), batch_id),
                lambda: self.quarantine.append(
                    filter_rejected_records(records), batch_id
                ),
            )


class ClickAggregateJob(AdLogJob):
    """A streaming aggregation job. Spark's state store holds the totals, and updates are upserted into ``totals``."""

    totals: KeyedTable

    @abstractmethod
    def aggregate(self, clicks: DataFrame) -> DataFrame:
        """Return the running aggregate of a click stream, with the schema of ``totals``."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": self.each_update(
                self.aggregate(parse_clicks(stream)), self.totals
            ),
            "quarantine": self.each_batch(
                filter_rejected_records(parse_records(stream)), self.quarantine.append
            ),
        }
