"""Transports for ad-click records: a Kafka topic and a directory of text files.

Both support batch writes, batch reads and streaming reads, and both expose records with the ad log schema.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    regexp_replace,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from cartwake.session import get_settings_by_prefix
from cartwake.sources.schemas import AD_LOG

KAFKA_SETTING_PREFIX = "spark.cartwake.kafka."

# Output partition column and its values. Records with line breaks don't fit on one line, so they are written as JSON.
_FORM = "record_form"
_VERBATIM = "text"
_AS_JSON = "json"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of unkeyed UTF-8 records. Requires Spark's Kafka connector on the classpath.

    ``client_settings`` such as ``group.id`` are passed to the Kafka client, along with the session's
    ``spark.cartwake.kafka.<name>`` settings. Prefer the session settings for secrets.
    """

    brokers: str
    topic: str = AD_LOG.name
    starting_offsets: str = "latest"
    client_settings: Mapping[str, str] = field(default_factory=dict)

    def follow(
        self, spark: SparkSession, max_per_batch: int | None = None
    ) -> DataFrame:
        """Read the topic as a stream. Checkpointed offsets take precedence over ``starting_offsets``."""
        options = self.client_options(spark) | {
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
        }
        if max_per_batch:
            options["maxOffsetsPerTrigger"] = str(max_per_batch)
        return parse_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, lines: DataFrame) -> DataFrame:
        """Publish the ``line`` column with at-least-once delivery, then return all records in the topic."""
        spark = lines.sparkSession
        options = self.client_options(lines.sparkSession)
        lines.select(col("line").alias("value")).write.format("kafka").options(
            topic=self.topic, **options
        ).save()
        return parse_kafka_records(
            spark.read.format("kafka").options(subscribe=self.topic, **options).load()
        )

    def client_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the client settings as ``kafka.``-prefixed connector options."""
        settings = {
            **get_settings_by_prefix(spark, KAFKA_SETTING_PREFIX),
            **self.client_settings,
        }
        return {
            f"kafka.{name}": value
            for name, value in (settings | {"bootstrap.servers": self.brokers}).items()
        }


@dataclass(frozen=True)
class TextFolder:
    """A directory of UTF-8 files with one record per line.

    Each file is a log partition, and its modification time is the arrival time of its records.
    """

    path: str

    def follow(
        self, spark: SparkSession, max_per_batch: int | None = None
    ) -> DataFrame:
        """Read the directory as a stream.

        A large file is split across several tasks. Each task numbers its lines from the starting byte of its split,
        so offsets are unique and increasing, but have gaps between splits.
        """

        def assign_offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            line_counts: Counter = Counter()
            for pdf in batches:
                offsets = pdf["log_offset"].to_numpy(copy=True)
                for split, row_indices in pdf.groupby(
                    ["log_partition", "log_offset"]
                ).indices.items():
                    offsets[row_indices] += range(
                        line_counts[split], line_counts[split] + len(row_indices)
                    )
                    line_counts[split] += len(row_indices)
                yield pdf.assign(log_offset=offsets)

        reader = (
            spark.readStream.option("maxFilesPerTrigger", max_per_batch)
            if max_per_batch
            else spark.readStream
        )
        # A line that starts exactly on a split boundary belongs to the previous split.
        split_start = col("_metadata.file_block_start")
        records = reader.text(self.path, lineSep="\n", recursiveFileLookup=True).select(
            xxhash64("_metadata.file_path").alias("log_partition"),
            (split_start + (split_start > 0).cast("long")).alias("log_offset"),
            unix_micros("_metadata.file_modification_time").alias("arrived_at"),
            _decode_line(),
        )
        records = records.mapInPandas(assign_offsets, records.schema)
        return records.withColumn("arrived_at", timestamp_micros("arrived_at"))

    def publish(self, lines: DataFrame) -> DataFrame:
        """Write the ``line`` column to a new subdirectory and return the records read back from it."""
        has_line_break = col("line").rlike("[\r\n]")
        records = lines.select(
            when(has_line_break, to_json(struct("line"))).otherwise(col("line")),
            when(has_line_break, _AS_JSON).otherwise(_VERBATIM).alias(_FORM),
        )
        output_path = f"{self.path}/delivery-{uuid.uuid4().hex}"
        records.write.partitionBy(_FORM).text(output_path)
        return lines.sparkSession.read.text(
            output_path, recursiveFileLookup=True
        ).select(_decode_line())


def _decode_line() -> Column:
    is_json = col("_metadata.file_path").contains(f"/{_FORM}={_AS_JSON}/")
    decoded = from_json("value", "line string")["line"]
    return (
        when(is_json, decoded)
        .otherwise(regexp_replace("value", r"\r\z", ""))
        .alias("line")
    )


def parse_kafka_records(messages: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the ad log schema."""
    return messages.select(
        col("partition").cast("long").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("line"),
    )


def open_channel(uri: str) -> KafkaTopic | TextFolder:
    """Return the channel for a URI.

    ``kafka://<brokers>[/<topic>][?from=earliest&group.id=...]`` is a Kafka topic; anything else is a text directory.
    """
    if not uri.startswith("kafka://"):
        return TextFolder(uri.rstrip("/"))
    location, _, query = uri.removeprefix("kafka://").partition("?")
    brokers, _, topic = location.partition("/")
    settings = dict(parse_qsl(query))
    return KafkaTopic(
        brokers,
        topic or KafkaTopic.topic,
        settings.pop("from", KafkaTopic.starting_offsets),
        settings,
    )
