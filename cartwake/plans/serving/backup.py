"""Restore the key-value serving store from a dump, or dump it to the tables used to bootstrap the streams."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartwake.folders import exists, resolve_hadoop_path
from cartwake.functions.serving import (
    BLACKLIST_SET,
    CITY_COUNTS_HASH,
    TOP_ADS_PREFIX,
    USER_COUNTS_HASH,
)
from cartwake.jobs import job
from cartwake.sinks.keyvalue import (
    FolderStore,
    RedisStore,
    to_hash_entries,
    open_store,
    to_set_entries,
)
from cartwake.sinks.targets import open_target
from cartwake.sources.schemas import (
    BLACKLIST,
    STORED_CITY_COUNTS,
    STORED_TOP_ADS,
    STORED_USER_COUNTS,
)
from cartwake.sources.tables import read_table, get_table_path
from cartwake.workspace import materialize, new_scratch_path

QUARANTINE_TABLE = "serving_store_quarantine"

_KEY_PREFIXES = (BLACKLIST_SET, USER_COUNTS_HASH, CITY_COUNTS_HASH, TOP_ADS_PREFIX)


def build_ban_entries(users: DataFrame) -> DataFrame:
    """Convert banned users to entries of the store's blacklist set."""
    return to_set_entries(users, lit(BLACKLIST_SET), "user_id")


def read_bans(store: RedisStore | FolderStore) -> DataFrame:
    """Read the ``user_id`` of each member of the store's blacklist set."""
    return (
        store.entries([BLACKLIST_SET])
        .where(col("store_key") == BLACKLIST_SET)
        .select("field")
        .toDF("user_id")
    )


def build_counter_entries(counters: DataFrame, store_key: str) -> DataFrame:
    """Convert counters to hash entries under ``store_key``."""
    return to_hash_entries(counters, lit(store_key), "counter_key", "click_count")


def build_top_ads_hash_entries(top_ads: DataFrame) -> DataFrame:
    """Convert top ads to hash entries, skipping rows whose key lacks the top-ads prefix."""
    valid_top_ads = top_ads.where(col("store_key").startswith(TOP_ADS_PREFIX))
    return to_hash_entries(valid_top_ads, "store_key", "area", "top_ads_json")


def _write_idempotent(df: DataFrame, path: str) -> None:
    """Write a table atomically. If it already exists, skip the write when it is identical and raise otherwise."""
    spark = df.sparkSession
    if exists(spark, path):
        existing_df = spark.read.parquet(path)
        if (
            existing_df.dtypes != df.dtypes
            or not existing_df.exceptAll(df).union(df.exceptAll(existing_df)).isEmpty()
        ):
            raise FileExistsError(f"{path} holds other rows; dump into a new folder")
        return
    staging_path = f"{path.rpartition('/')[0]}/draft-{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not rename {staging_path} to {path}")


@job
def restore_serving_store(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Restore bans, counters and top ads from a dump into a serving store, and return the entries read back from it.

    ``store`` is a Redis URL or a folder, and defaults to a new folder. Values are written as is, even if malformed, and
    are set rather than incremented, so the restore is idempotent. Top ads with an invalid key prefix are quarantined.
    """
    tables = BLACKLIST, STORED_USER_COUNTS, STORED_CITY_COUNTS, STORED_TOP_ADS
    blacklist, user_counts, city_counts, top_ads = (
        read_table(spark, source, table) for table in tables
    )
    invalid_top_ads = top_ads.where(~col("store_key").startswith(TOP_ADS_PREFIX))
    open_target(spark, quarantine).replace(QUARANTINE_TABLE, invalid_top_ads)
    entries = [
        build_ban_entries(blacklist),
        build_counter_entries(user_counts, USER_COUNTS_HASH),
        build_counter_entries(city_counts, CITY_COUNTS_HASH),
        build_top_ads_hash_entries(top_ads),
    ]
    serving_store = open_store(spark, store or new_scratch_path(spark, "serving-store"))
    serving_store.put(reduce(DataFrame.union, entries))
    return serving_store.entries(_KEY_PREFIXES)


@job
def dump_serving_store(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Dump the serving store at ``source`` into a folder of four tables, and return the entries that were read.

    The store is not modified and no file is overwritten: an interrupted dump is resumed, and a folder that contains a
    different dump raises an error.
    """
    entries = materialize(open_store(spark, source).entries(_KEY_PREFIXES))
    key = col("store_key")
    count = col("value").cast("long")
    tables = [
        (BLACKLIST, entries.where(key == BLACKLIST_SET).select("field")),
        (
            STORED_USER_COUNTS,
            entries.where(key == USER_COUNTS_HASH).select("field", count),
        ),
        (
            STORED_CITY_COUNTS,
            entries.where(key == CITY_COUNTS_HASH).select("field", count),
        ),
        (STORED_TOP_ADS, entries.where(key.startswith(TOP_ADS_PREFIX)).drop("kind")),
    ]
    output_dir = target or new_scratch_path(spark, "serving-dump")
    for table, df in tables:
        _write_idempotent(
            df.toDF(*table.schema.names), get_table_path(output_dir, table)
        )
    print(f"dumped into {output_dir}")
    return entries
