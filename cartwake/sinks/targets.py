"""Output targets for the tables written by batch jobs.

A *target* is one of:

* ``jdbc:<url>``, a relational database. Session settings ``spark.cartwake.jdbc.<option>``, such as ``user`` and
  ``password``, are passed as options to Spark's JDBC data source;
* ``database:<name>``, a database in the Spark catalog;
* ``<folder>``, where every write creates a new Parquet folder ``<table>/run-<number>-<id>`` and nothing is deleted.
"""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cartwake.catalog import attach_database
from cartwake.folders import list_entry_names, is_complete, with_success_marker
from cartwake.session import get_settings_by_prefix
from cartwake.workspace import get_home_folder

JDBC_SETTING_PREFIX = "spark.cartwake.jdbc."

logger = logging.getLogger(__name__)


class Target(ABC):
    """A storage backend for named tables."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""

    @abstractmethod
    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        dealt: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows. Only file-based targets support partitioning.

        Set ``dealt`` to skip the shuffle if ``df`` is already balanced across tasks, each writing few table partitions.
        """

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the current contents of a table."""


class JdbcTarget(Target):
    """A relational database. Appends to an existing table match columns by position, not by name."""

    def __init__(self, spark: SparkSession, url: str) -> None:
        self.spark = spark
        self.options = get_settings_by_prefix(spark, JDBC_SETTING_PREFIX) | {"url": url}

    def append(self, table: str, df: DataFrame) -> None:
        self._writer(table, df.limit(0)).mode("ignore").save()
        self._writer(table, df.toDF(*self.read(table).columns)).mode("append").save()

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        dealt: bool = False,
    ) -> DataFrame:
        self._writer(table, df).mode("overwrite").save()
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(dbtable=table, **self.options).load()
        )

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(dbtable=table, **self.options)


def _build_file_writer(
    df: DataFrame, partition_by: Sequence[str], dealt: bool = False
) -> DataFrameWriter:
    """Build a Parquet writer, rebalancing so a small partition is one file and a large one is split across tasks."""
    df = df.hint("rebalance", *partition_by) if partition_by and not dealt else df
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    return with_success_marker(writer.format("parquet"))


class CatalogTarget(Target):
    """A catalog database. If missing, it is created at ``location``, or else at a path derived from its name."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        attach_database(spark, database, location)
        self.location = spark.catalog.getDatabase(database).locationUri

    def append(self, table: str, df: DataFrame) -> None:
        qualified_name = f"{self.database}.{table}"
        if not self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.createTable(
                qualified_name, f"{self.location}/{table}", "parquet", df.schema
            )
        with_success_marker(
            df.select(*self.spark.table(qualified_name).columns).write
        ).insertInto(qualified_name)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        dealt: bool = False,
    ) -> DataFrame:
        # An explicit path lets the write overwrite files left behind by an interrupted run.
        writer = _build_file_writer(df, partition_by, dealt).option(
            "path", f"{self.location}/{table}"
        )
        writer.mode("overwrite").saveAsTable(f"{self.database}.{table}")
        return self.read(table).select(*df.columns)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")


class FolderTarget(Target):
    """A folder of Parquet tables. Reads cover the latest overwrite and later appends, ignoring incomplete runs."""

    _REPLACES = "-whole"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def append(self, table: str, df: DataFrame) -> None:
        self._write(table, _build_file_writer(df, ()), "")

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        dealt: bool = False,
    ) -> DataFrame:
        path = self._write(
            table, _build_file_writer(df, partition_by, dealt), self._REPLACES
        )
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def read(self, table: str) -> DataFrame:
        active_paths = []
        for run in reversed(self._runs(table)):
            path = f"{self.folder}/{table}/{run}"
            if is_complete(self.spark, path):
                active_paths.append(path)
                if run.endswith(self._REPLACES):
                    break
        if not active_paths:
            raise FileNotFoundError(f"{self.folder} holds no table {table}")
        return self.spark.read.parquet(*active_paths)

    def _runs(self, table: str) -> list[str]:
        return [
            name
            for name in list_entry_names(self.spark, f"{self.folder}/{table}")
            if name.startswith("run-")
        ]

    def _write(self, table: str, writer: DataFrameWriter, suffix: str) -> str:
        run_number = 1 + max(
            (int(run.split("-")[1]) for run in self._runs(table)), default=0
        )
        path = (
            f"{self.folder}/{table}/run-{run_number:08d}-{uuid.uuid4().hex[:8]}{suffix}"
        )
        writer.save(path)
        logger.info("wrote %s", path)
        return path


def open_target(spark: SparkSession, target: Target | str | None) -> Target:
    """Resolve a target string to a :class:`Target`. ``None`` defaults to ``output`` under the home folder."""
    if isinstance(target, Target):
        return target
    if target is None:
        return FolderTarget(spark, get_home_folder(spark, "output"))
    if target.startswith("jdbc:"):
        return JdbcTarget(spark, target)
    if target.startswith("database:"):
        return CatalogTarget(spark, target.removeprefix("database:"))
    return FolderTarget(spark, target)
