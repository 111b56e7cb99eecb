"""Directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Enable the ``_SUCCESS`` marker that :func:`is_complete` checks for, regardless of the cluster default."""
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, meaning its write completed."""
    return exists(spark, f"{path}/_SUCCESS")
