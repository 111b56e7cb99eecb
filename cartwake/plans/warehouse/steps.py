"""Early stages of the action reports as standalone jobs, for tracing an unexpected metric back to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, unix_millis

from cartwake.functions.actions import action_kind
from cartwake.functions.columns import assert_condition
from cartwake.functions.times import parse_time
from cartwake.jobs import job
from cartwake.plans.reporting import read_actions_in_range
from cartwake.plans.warehouse.loading import DEFAULT_DATABASE
from cartwake.settings import DEFAULT_SETTINGS
from cartwake.sinks.targets import CatalogTarget
from cartwake.sources.tables import read_actions


@job
def scan_actions(spark: SparkSession, source: str) -> DataFrame:
    """Read the action table from a folder or the catalog, validating its columns against the declared schema."""
    return read_actions(spark, source)


@job
def filter_date_range(
    spark: SparkSession, source: str, settings: str = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actions within the date range of the report settings."""
    return read_actions_in_range(spark, source, settings)


@job
def replace_table(
    spark: SparkSession,
    source: str,
    settings: str = DEFAULT_SETTINGS,
    database: str = DEFAULT_DATABASE,
    table: str = "actions_in_range",
) -> DataFrame:
    """Overwrite a catalog table with the actions in a date range, as an extract for further analysis."""
    return CatalogTarget(spark, database).replace(
        table, read_actions_in_range(spark, source, settings)
    )


@job
def classify_actions(spark: SparkSession, source: str) -> DataFrame:
    """Add a ``kind`` column with the single action type that the reports assign to each action."""
    return read_actions(spark, source).withColumn("kind", action_kind())


@job
def parse_action_time(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Return each raw ``action_time`` with its parsed epoch milliseconds, or null if the timestamp is invalid."""
    action_ms = unix_millis(parse_time("action_time")).alias("action_ms")
    parsed = read_actions(spark, source).select(
        "session_id", "page_id", "action_time", action_ms
    )
    error_message = format_string(
        "'%s' in session %s is no real time", "action_time", "session_id"
    )
    return (
        parsed.where(assert_condition(col("action_ms").isNotNull(), error_message))
        if strict
        else parsed
    )
