"""Batch table readers that fail fast on a schema mismatch.

A *source* specifies where tables are stored:

* ``<folder>`` contains one Parquet file or directory per table, named ``<table>.parquet``;
* ``database:<name>`` is a catalog database that contains the tables under their declared names;
* ``<path>.parquet`` and ``table:<name>`` point directly to a table, for jobs that read only one.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from cartwake.catalog import attach_database
from cartwake.folders import list_entry_names, resolve_hadoop_path
from cartwake.sources.schemas import ACTIONS, AD_LOG, TableSpec


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def resolve_catalog_name(
    spark: SparkSession, source: str, table: TableSpec
) -> str | None:
    """Return the table's catalog name, or ``None`` for a path source. Attaches its database if one is persisted."""
    scheme, _, identifier = source.partition(":")
    name = (
        {"database": f"{identifier}.{table.name}", "table": identifier}.get(scheme)
        if identifier
        else None
    )
    if name and name.count(".") == 1:
        attach_database(spark, name.partition(".")[0], create=False)
    return name


def get_table_path(source: str, table: TableSpec) -> str:
    """Return the table's location within a path source."""
    source = source.rstrip("/")
    return source if source.endswith(".parquet") else f"{source}/{table.name}.parquet"


def require_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Validate ``df`` and select the declared columns in order. Never casts, because a cast could hide bad data."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in table.schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")
    return df.select(*table.schema.names)


def _read_parquet(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read Parquet files with their stored types, using the declared types where schema inference is ambiguous.

    This applies to partition columns, such as ``date=2025-03-04``, and to timestamps without a time zone.
    """
    df = spark.read.parquet(path)
    read_schema = StructType.fromJson(df.schema.jsonValue())
    for field in read_schema:
        if field.name in table.schema.names and field.dataType != (
            declared_type := table.schema[field.name].dataType
        ):
            lacks_timezone = (field.dataType, declared_type) == (
                TimestampNTZType(),
                TimestampType(),
            )
            if lacks_timezone or any(
                name.startswith(f"{field.name}=")
                for name in list_entry_names(spark, path)
            ):
                field.dataType = declared_type
    return (
        df if read_schema == df.schema else spark.read.schema(read_schema).parquet(path)
    )


def read_table(spark: SparkSession, source: str, table: TableSpec) -> DataFrame:
    """Read a table's declared columns. Raises :class:`SchemaError` if one is missing or has the wrong type."""
    name = resolve_catalog_name(spark, source, table)
    return require_schema(
        (
            spark.table(name)
            if name
            else _read_parquet(spark, get_table_path(source, table), table)
        ),
        table,
    )


def refresh_and_read_table(
    spark: SparkSession, source: str, table: TableSpec
) -> DataFrame:
    """Invalidate the catalog's cached file listing and read a table that may change while a stream is running."""
    if name := resolve_catalog_name(spark, source, table):
        spark.catalog.refreshTable(name)
    return read_table(spark, source, table)


def get_table_fingerprint(df: DataFrame) -> frozenset[tuple[str, int, int]]:
    """Return the path, size and modification time of each input file, to detect changes without a table scan."""
    hadoop_paths = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    statuses = (file_system.getFileStatus(path) for file_system, path in hadoop_paths)
    return frozenset(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def read_actions(spark: SparkSession, source: str) -> DataFrame:
    """Read the user actions table from ``source``."""
    return read_table(spark, source, ACTIONS)


def read_ad_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw ad log records from ``source``."""
    return read_table(spark, source, AD_LOG)
