"""Source and trigger configuration for streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cartwake.settings import BATCH_SECONDS
from cartwake.sources.channels import open_channel
from cartwake.sources.schemas import AD_LOG, TableSpec
from cartwake.sources.tables import (
    resolve_catalog_name,
    read_table,
    require_schema,
    get_table_path,
)

_BATCH_BYTES_PER_CORE = 128 * 2**20


def _validate_source_files(spark: SparkSession, source: str, table: TableSpec) -> None:
    """Fail fast on a bad path or schema, which a stream would read as no rows or nulls. Allow an empty directory."""
    try:
        read_table(spark, source, table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


@dataclass(frozen=True)
class StreamConfig:
    """Source and trigger settings for a stream.

    ``channel`` is a Kafka topic or text directory to read the ad log from instead of the source table. If ``follow``
    is true, a micro-batch runs every ``batch_seconds`` until the job is stopped; otherwise the job exits after
    processing the available data. ``max_per_batch`` caps the number of files, or Kafka records, per micro-batch.
    """

    channel: str | None = None
    follow: bool = True
    batch_seconds: int = BATCH_SECONDS
    max_per_batch: int | None = None

    def open(
        self, spark: SparkSession, source: str, table: TableSpec = AD_LOG
    ) -> DataFrame:
        """Read a table from ``source`` as a stream with its declared schema, picking up new files as they are added.

        A backlog is processed in micro-batches sized to the cluster. Files may be read out of arrival order, so jobs
        must not depend on batch order.
        """
        if self.channel and table == AD_LOG:
            return open_channel(self.channel).follow(spark, self.max_per_batch)
        reader = spark.readStream
        if self.max_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger",
                _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        if name := resolve_catalog_name(spark, source, table):
            return require_schema(reader.table(name), table)
        _validate_source_files(spark, source, table)
        # Use a glob pattern so that the path can be either a single file or a directory.
        parent_dir, separator, name = get_table_path(source, table).rpartition("/")
        return reader.schema(table.schema).parquet(f"{parent_dir}{separator}{{{name}}}")

    def schedule(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.follow:
            return writer.trigger(processingTime=f"{self.batch_seconds} seconds")
        return writer.trigger(availableNow=True)


CONTINUOUS_CONFIG = StreamConfig()
AVAILABLE_NOW_CONFIG = StreamConfig(follow=False)
