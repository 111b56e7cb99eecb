"""Shared helpers for date-range reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartwake.functions.actions import in_date_range
from cartwake.parallel import run_concurrently
from cartwake.settings import ReportSettings
from cartwake.sinks.targets import Target, open_target
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize

DEFAULT_REPORT_TARGET = "database:cartwake_reports"


def read_actions_in_range(
    spark: SparkSession, source: str, settings: ReportSettings | str
) -> DataFrame:
    """Read the actions in the configured date range. The filter is pushed down to the scan for file skipping."""
    settings = ReportSettings.of(settings)
    return read_actions(spark, source).where(
        in_date_range(settings.start_date, settings.end_date)
    )


def print_range_row_count(row_count: int) -> None:
    """Print the report's input row count, so an incorrect date range is easy to spot."""
    print(f"{row_count} actions in range")


def run_report(
    actions: DataFrame, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize a report and concurrently print its input row count. The count scans only the date column."""
    result, _ = run_concurrently(
        actions.sparkSession,
        lambda: materialize(build_report(actions)),
        lambda: print_range_row_count(actions.count()),
    )
    return result


def with_task_id(df: DataFrame, task_id: str | None = None) -> DataFrame:
    """Prepend a constant ``task_id`` column that identifies this run, defaulting to a new UUID."""
    return df.select(lit(task_id or str(uuid.uuid4())).alias("task_id"), "*")


def append_report(
    ranked_df: DataFrame, target: Target | str, table: str, task_id: str | None = None
) -> DataFrame:
    """Append a computed ranking to a report table, with a task id and without ``rank``, and return this run's rows."""
    report = with_task_id(ranked_df, task_id)
    # Rankings are small. A single partition is written in one transaction, which makes a database append atomic.
    open_target(ranked_df.sparkSession, target).append(
        table, report.drop("rank").coalesce(1)
    )
    return report
