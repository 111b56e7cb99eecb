"""Page dwell time: the time until the session's next action. Zero durations are included and long ones are uncapped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from cartwake.functions.columns import integer_quotient
from cartwake.functions.times import millis_between
from cartwake.jobs import job
from cartwake.operators.actions import ordered_sessions, page_transitions
from cartwake.parallel import run_concurrently
from cartwake.plans.reporting import read_actions_in_range
from cartwake.plans.warehouse.conforming import quarantine_actions
from cartwake.settings import DEFAULT_SETTINGS
from cartwake.sinks.console import print_lines
from cartwake.sinks.targets import open_target
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize

PERCENTILES = (50, 90, 99)


def compute_dwell_samples(actions: DataFrame) -> DataFrame:
    """Return weighted ``dwell_ms`` samples with their page, excluding the last action of each session."""
    transitions = page_transitions(actions).weighted().dropna(subset="next_ts")
    return transitions.select(
        "page_id", millis_between("action_ts", "next_ts").alias("dwell_ms"), "weight"
    )


def total_dwell(actions: DataFrame) -> DataFrame:
    """Aggregate the sample count (``samples``) and total dwell time (``total_dwell_ms``) per page."""
    return (
        compute_dwell_samples(actions)
        .groupBy("page_id")
        .agg(
            F.sum("weight").alias("samples"),
            F.sum(col("dwell_ms") * col("weight")).alias("total_dwell_ms"),
        )
    )


def with_mean_dwell(totals: DataFrame) -> DataFrame:
    """Add ``avg_dwell_ms``, truncated to whole milliseconds."""
    return totals.withColumn(
        "avg_dwell_ms", integer_quotient("total_dwell_ms", "samples")
    )


def format_dwell_lines(mean_dwell: DataFrame) -> DataFrame:
    """Add a ``line`` column formatted as ``<page>=<milliseconds>``."""
    return mean_dwell.withColumn("line", concat_ws("=", "page_id", "avg_dwell_ms"))


def sequence_actions(actions: DataFrame) -> DataFrame:
    """Return each session action with its ``step`` number, next page and dwell time."""
    sessions = ordered_sessions(actions).running_sum("steps_so_far", "weight")
    sequenced = sessions.lead(
        next_page_id=("page_id", 1), next_ts=("action_ts", 1)
    ).unfolded()
    return sequenced.select(
        "session_id",
        (col("steps_so_far") - col("weight") + col("copy")).alias("step"),
        "action_ts",
        "page_id",
        "next_page_id",
        millis_between("action_ts", "next_ts").alias("dwell_ms"),
    )


def compute_dwell_percentiles(actions: DataFrame) -> DataFrame:
    """Compute nearest-rank dwell time percentiles per page.

    Timestamps have one-second resolution, so a page's histogram stays small regardless of sample count. It replaces
    a quantile sketch and gives exact results.
    """
    histogram = (
        compute_dwell_samples(actions)
        .groupBy("page_id", "dwell_ms")
        .agg(F.sum("weight").alias("weight"))
    )
    page_window = Window.partitionBy("page_id")
    cumulative = histogram.withColumns(
        {
            "samples": F.sum("weight").over(page_window),
            "up_to_here": F.sum("weight").over(page_window.orderBy("dwell_ms")),
        }
    )
    rank_conditions = {
        percentile: col("up_to_here") * 100 >= col("samples") * percentile
        for percentile in PERCENTILES
    }
    return cumulative.groupBy("page_id", "samples").agg(
        *(
            F.min(when(condition, col("dwell_ms"))).alias(f"p{percentile}_ms")
            for percentile, condition in rank_conditions.items()
        )
    )


@job
def page_avg_dwell(
    spark: SparkSession,
    source: str,
    settings: str = DEFAULT_SETTINGS,
    quarantine: str | None = None,
) -> DataFrame:
    """Compute and print mean dwell time per page in a date range, quarantining rows without a session or timestamp."""
    actions = read_actions_in_range(spark, source, settings)
    mean_dwell, _ = run_concurrently(
        spark,
        lambda: materialize(
            with_mean_dwell(total_dwell(actions)).drop("total_dwell_ms")
        ),
        lambda: quarantine_actions(actions, open_target(spark, quarantine)),
    )
    print_lines(format_dwell_lines(mean_dwell), "page_id")
    return mean_dwell


@job
def action_dwell(spark: SparkSession, source: str) -> DataFrame:
    """List each action with its step number in the session, next page and dwell time."""
    return sequence_actions(read_actions(spark, source))


@job
def approx_dwell_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Report median and tail dwell times per page, which are less sensitive to abandoned tabs than the mean."""
    return compute_dwell_percentiles(read_actions(spark, source))
