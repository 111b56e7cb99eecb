"""Catalog databases that persist across Spark applications, with or without a metastore.

A database's location is derived from its name, and each table is a Parquet directory under it. Without a metastore,
a new application starts with an empty catalog and registers the tables it finds at that location.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession

from cartwake.folders import list_entry_names, exists, is_complete
from cartwake.workspace import get_home_folder

_ATTACH_LOCK = Lock()


def attach_database(
    spark: SparkSession, name: str, location: str | None = None, create: bool = True
) -> None:
    """Register a database in the catalog, along with any fully written tables from earlier applications.

    If ``create`` is false and the directory does not exist, nothing is registered. A database with a custom
    ``location`` can only be resolved by name alone through a metastore.
    """
    with _ATTACH_LOCK:
        if spark.catalog.databaseExists(name):
            return
        location = location or get_home_folder(spark, f"{name.lower()}.db")
        if not create and not exists(spark, location):
            return
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{escaped_location}'",
            args={"name": name},
        )
        for table in list_entry_names(spark, location):
            path = f"{location}/{table}"
            data_entries = [
                entry
                for entry in list_entry_names(spark, path)
                if not entry.startswith(("_", "."))
            ]
            if data_entries and is_complete(spark, path):
                spark.catalog.createTable(f"{name}.{table}", path, "parquet")
                if "=" in data_entries[0]:
                    spark.catalog.recoverPartitions(f"{name}.{table}")
