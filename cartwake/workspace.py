"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that computed it, ends the lineage of iterative jobs, and has a measured
size, so the planner broadcasts it only if it really is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cartwake.folders import resolve_hadoop_path
from cartwake.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
HOME_SETTING = "spark.cartwake.home"

_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwake-"))
    return sc.getCheckpointDir()


def get_home_folder(spark: SparkSession, name: str) -> str:
    """Return the default location for tables that have no explicit path.

    The path is derived from the configuration, so later applications can find it. It is under ``spark.cartwake.home``
    if set, otherwise the shared directory. A local session with neither setting uses the Spark warehouse directory.
    """
    home = spark.conf.get(HOME_SETTING, None)
    if not home and is_local(spark) and not spark.conf.get(SHARED_FOLDER_SETTING, None):
        home = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/cartwake"
    return (
        f"{home.rstrip('/')}/{name}"
        if home
        else f"{get_shared_folder(spark)}/cartwake/{name}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/cartwake/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back in ``target_session`` (by default, the session of ``rows``).

    The table is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    spark = target_session or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    scratch_paths = _scratch_scope.get()
    if scratch_paths is None:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    else:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, rows=count("*"))
    return materialized, metrics["rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so they do not accumulate in a streaming job."""
    scratch_paths: list[str] = []
    token = _scratch_scope.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
