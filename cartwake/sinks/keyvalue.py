"""Key-value serving store for point lookups, backed by Redis or a Parquet folder.

An *entry* consists of a ``store_key`` identifying a set or hash, its ``kind``, a set member or hash ``field``, and the
hash ``value``. Writes send absolute values, never increments, so task retries and batch replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import exists, explode, lit, startswith

from cartwake.functions.columns import ColumnOrName, as_column
from cartwake.sinks.batch_tables import KeyedTable

REDIS_URL_SETTING = "spark.cartwake.redis.url"
ENTRY_SCHEMA = "store_key string, kind string, field string, value string"


def to_set_entries(df: DataFrame, key: ColumnOrName, member: ColumnOrName) -> DataFrame:
    """Convert each row to a set member entry."""
    return _to_entries(df, key, lit("set"), member, lit(None))


def to_hash_entries(
    df: DataFrame, key: ColumnOrName, field: ColumnOrName, value: ColumnOrName
) -> DataFrame:
    """Convert each row to a hash field entry."""
    return _to_entries(df, key, lit("hash"), field, value)


def _to_entries(df: DataFrame, *cols: ColumnOrName) -> DataFrame:
    return df.select(*(as_column(col).cast("string") for col in cols)).toDF(
        "store_key", "kind", "field", "value"
    )


@dataclass(frozen=True)
class RedisStore:
    """A Redis-backed store. ``connect`` runs once per task and returns a response-decoding ``redis.Redis``-like client."""

    spark: SparkSession
    connect: Callable[[], Any]
    commands_per_trip: int = 1_000

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> RedisStore:
        """Create a store from a Redis URL. Requires the ``redis`` package on the executors."""

        def connect() -> Any:
            import redis

            return redis.Redis.from_url(url, decode_responses=True)

        return cls(spark, connect)

    @classmethod
    def from_session(cls, spark: SparkSession) -> RedisStore | None:
        """Create a store from the Redis URL in the session config, or return ``None`` if it is not set."""
        url = spark.conf.get(REDIS_URL_SETTING, None)
        return cls.at(spark, url) if url else None

    def put(self, entries: DataFrame) -> None:
        """Upsert set members and hash fields."""
        self._send(entries, {"set": "sadd", "hash": "hset"})

    def remove(self, entries: DataFrame) -> None:
        """Delete set members and hash fields."""
        self._send(
            entries.withColumn("value", lit(None).cast("string")),
            {"set": "srem", "hash": "hdel"},
        )

    def entries(self, prefixes: Sequence[str]) -> DataFrame:
        """Read entries whose ``store_key`` starts with any of ``prefixes``. Tasks paginate over each set or hash."""
        connect = self.connect
        page_size = self.commands_per_trip

        def scan_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with connect() as client:
                for prefix in (
                    prefix for batch in batches for prefix in batch["prefix"]
                ):
                    yield pd.DataFrame(
                        {
                            "store_key": list(
                                client.scan_iter(f"{prefix}*", count=page_size)
                            )
                        },
                        dtype=object,
                    )

        def fetch_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with connect() as client:
                for key in (key for batch in batches for key in batch["store_key"]):
                    kind, items = client.type(key), iter(())
                    if kind == "set":
                        items = (
                            (member, None)
                            for member in client.sscan_iter(key, count=page_size)
                        )
                    elif kind == "hash":
                        items = client.hscan_iter(key, count=page_size)
                    while rows := [
                        (key, kind, *item) for item in islice(items, page_size)
                    ]:
                        yield pd.DataFrame(
                            rows, columns=["store_key", "kind", "field", "value"]
                        )

        prefixes_df = self.spark.range(1).select(
            explode(lit(list(prefixes))).alias("prefix")
        )
        keys_df = prefixes_df.mapInPandas(scan_keys, "store_key string").distinct()
        # Redis scans may return an entry more than once, so deduplicate the result.
        repartitioned_keys = keys_df.repartition(
            self.spark.sparkContext.defaultParallelism, "store_key"
        )
        return repartitioned_keys.mapInPandas(
            fetch_entries, ENTRY_SCHEMA
        ).dropDuplicates(["store_key", "field"])

    def _send(self, entries: DataFrame, commands: dict[str, str]) -> None:
        connect = self.connect
        pipeline_size = self.commands_per_trip

        def send_partition(rows: Iterable[Row]) -> None:
            with connect() as client:
                pipeline = client.pipeline(transaction=False)
                for count, (key, kind, field, value) in enumerate(rows, start=1):
                    getattr(pipeline, commands[kind])(
                        key, field, *([] if value is None else [value])
                    )
                    if count % pipeline_size == 0:
                        pipeline.execute()
                pipeline.execute()

        entries.foreachPartition(send_partition)


class FolderStore:
    """A store backed by a keyed Parquet table, which needs no server. Writes are atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ENTRY_SCHEMA, ["store_key", "field"])

    def put(self, entries: DataFrame) -> None:
        """Upsert set members and hash fields."""
        self._table.upsert(entries, self._table.next_batch)

    def entries(self, prefixes: Sequence[str]) -> DataFrame:
        """Read entries whose ``store_key`` starts with any of ``prefixes``."""
        matches_prefix = exists(
            lit(list(prefixes)), lambda prefix: startswith("store_key", prefix)
        )
        return self._table.read().where(matches_prefix)


def open_store(spark: SparkSession, uri: str) -> RedisStore | FolderStore:
    """Open a Redis store for a ``redis://`` or ``rediss://`` URL, or a folder store for anything else."""
    is_redis = uri.startswith(("redis://", "rediss://"))
    return (
        RedisStore.at(spark, uri) if is_redis else FolderStore(spark, uri.rstrip("/"))
    )
