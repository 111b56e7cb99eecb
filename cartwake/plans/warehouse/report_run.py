"""Nightly pipeline that loads the warehouse, then writes the four main reports under one task id."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from cartwake.jobs import job
from cartwake.parallel import run_concurrently
from cartwake.plans.categories.ranking import rank_categories, rank_top_sessions
from cartwake.plans.pages.dwell import total_dwell, with_mean_dwell
from cartwake.plans.pages.flow import count_target_transitions, with_conversion_rates
from cartwake.plans.reporting import (
    DEFAULT_REPORT_TARGET,
    read_actions_in_range,
    with_task_id,
)
from cartwake.plans.warehouse.conforming import get_rejected_actions
from cartwake.plans.warehouse.loading import replace_warehouse_tables
from cartwake.settings import DEFAULT_SETTINGS, ReportSettings
from cartwake.sinks.targets import Target, open_target
from cartwake.workspace import materialize

RUN_DATABASE = "cartwake_shop"
RUNS_TABLE = "report_runs"
QUARANTINE_TABLE = "report_quarantine"

# SQL expressions for each report's summary: (primary dimension, secondary dimension, main metric).
_REPORT_SUMMARY_COLUMNS = {
    "categories": ("category_id", "''", "click_count"),
    "sessions": ("category_id", "session_id", "click_count"),
    "flow": ("from_page", "to_page", "rate"),
    "dwell": ("page_id", "''", "avg_dwell_ms"),
}


def write_reports(
    spark: SparkSession, database: str, settings: str, target: Target
) -> str:
    """Build the reports from a database's actions, append them to ``report_<name>``, and return the run's task id.

    The run is recorded in ``report_runs`` last, so readers that join on that table never see a partial run.
    """
    actions = read_actions_in_range(spark, f"database:{database}", settings)
    task_id = str(uuid.uuid4())
    report_builders = {
        "categories": lambda: rank_categories(actions),
        "sessions": lambda: rank_top_sessions(actions),
        "flow": lambda: with_conversion_rates(
            count_target_transitions(actions, ReportSettings.of(settings).hops)
        ),
        "dwell": lambda: with_mean_dwell(total_dwell(actions)),
    }

    def write_report(name: str, build_report: Callable[[], DataFrame]) -> None:
        target.append(
            f"report_{name}", with_task_id(materialize(build_report()), task_id)
        )

    run_concurrently(
        spark,
        lambda: target.append(
            QUARANTINE_TABLE, with_task_id(get_rejected_actions(actions), task_id)
        ),
        *(
            partial(write_report, name, build_report)
            for name, build_report in report_builders.items()
        ),
    )
    metadata = {
        "database": lit(database),
        "settings": lit(settings),
        "completed_at": current_timestamp(),
    }
    target.append(
        RUNS_TABLE,
        with_task_id(spark.range(0, 1, 1, 1).withColumns(metadata).drop("id"), task_id),
    )
    return task_id


def read_run_summary(target: Target, task_id: str) -> DataFrame:
    """Return the main metrics of one run's reports as ``report``, ``item``, ``detail`` and ``value`` columns."""
    summaries = (
        target.read(f"report_{name}")
        .where(col("task_id") == task_id)
        .selectExpr(
            "task_id",
            f"'{name}'",
            f"string({item})",
            f"string({detail})",
            f"double({value})",
        )
        for name, (item, detail, value) in _REPORT_SUMMARY_COLUMNS.items()
    )
    return reduce(DataFrame.union, summaries).toDF(
        "task_id", "report", "item", "detail", "value"
    )


@job
def warehouse_report_run(
    spark: SparkSession,
    source: str,
    database: str = RUN_DATABASE,
    settings: str = DEFAULT_SETTINGS,
    target: str = DEFAULT_REPORT_TARGET,
) -> DataFrame:
    """Load a persistent database and write the category, session, flow and dwell reports from it.

    Earlier runs are retained. Returns this run's main metrics, read back from the report tables.
    """
    replace_warehouse_tables(spark, source, database)
    report_target = open_target(spark, target)
    return read_run_summary(
        report_target, write_reports(spark, database, settings, report_target)
    )
