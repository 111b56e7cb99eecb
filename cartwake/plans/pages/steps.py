"""Intermediate steps of the page reports as standalone jobs, for tracing an unexpected metric to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartwake.jobs import job
from cartwake.plans.conditions import explode_condition_transitions, read_conditions
from cartwake.plans.pages.dwell import format_dwell_lines, total_dwell, with_mean_dwell
from cartwake.plans.pages.flow import (
    TRANSITION_KEY,
    format_conversion_lines,
    count_target_transitions,
    count_transitions,
    count_visits,
    is_target_transition,
    pair_consecutive_pages,
    with_conversion_rates,
)
from cartwake.plans.reporting import read_actions_in_range
from cartwake.settings import ALL_DATES_SETTINGS, DEFAULT_SETTINGS, ReportSettings
from cartwake.sources.tables import read_actions


@job
def flow_edges(spark: SparkSession, source: str) -> DataFrame:
    """List each saved flow's transitions with all-time visit counts for both pages, to catch mistyped page IDs."""
    transitions = explode_condition_transitions(read_conditions(spark, source))
    visits = count_visits(read_actions(spark, source))
    for side in ("from", "to"):
        transitions = transitions.join(
            visits.toDF(f"{side}_page", f"{side}_visits"), f"{side}_page", "left"
        )
    return transitions.select(
        "condition_name", *TRANSITION_KEY, "from_visits", "to_visits"
    ).fillna(0)


@job
def filter_flow_pages(
    spark: SparkSession, source: str, settings: str = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the actions in the date range to the pages of the target flow."""
    pages = [page for page in ReportSettings.of(settings).pages if page is not None]
    return read_actions_in_range(spark, source, settings).where(
        col("page_id").isin(pages)
    )


@job
def page_visits(
    spark: SparkSession, source: str, settings: str = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the actions per page, the denominator of the conversion rates."""
    return count_visits(read_actions_in_range(spark, source, settings))


@job
def session_transitions(
    spark: SparkSession, source: str, settings: str = ALL_DATES_SETTINGS
) -> DataFrame:
    """List every pair of consecutive pages in each session."""
    return (
        pair_consecutive_pages(read_actions_in_range(spark, source, settings))
        .unfolded()
        .select("session_id", *TRANSITION_KEY)
    )


@job
def filter_flow_edges(
    spark: SparkSession, source: str, settings: str = ALL_DATES_SETTINGS
) -> DataFrame:
    """Filter session transitions to those in the target flow, with one row per occurrence."""
    return session_transitions(spark, source, settings).where(
        is_target_transition(ReportSettings.of(settings).hops)
    )


@job
def transition_counts(
    spark: SparkSession, source: str, settings: str = ALL_DATES_SETTINGS
) -> DataFrame:
    """Count all page transitions, including those outside the target flow."""
    return count_transitions(
        pair_consecutive_pages(
            read_actions_in_range(spark, source, settings)
        ).weighted()
    )


@job
def flow_hop_counts(
    spark: SparkSession, source: str, settings: str = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the numerator and denominator of each target transition's conversion rate."""
    return count_target_transitions(
        read_actions_in_range(spark, source, settings), ReportSettings.of(settings).hops
    )


@job
def conversion_rate(
    spark: SparkSession, source: str, settings: str = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the conversion rate of every page transition in the date range, regardless of the target flow."""
    visits = page_visits(spark, source, settings).withColumnRenamed(
        "page_id", "from_page"
    )
    return with_conversion_rates(
        transition_counts(spark, source, settings).join(visits, "from_page")
    )


@job
def page_dwell_totals(
    spark: SparkSession, source: str, settings: str = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sample count, total dwell time and mean dwell time per page."""
    return with_mean_dwell(total_dwell(read_actions_in_range(spark, source, settings)))


@job
def page_report_lines(
    spark: SparkSession, source: str, settings: str = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the formatted lines of the conversion and dwell reports for downstream use."""
    conversion = format_conversion_lines(
        with_conversion_rates(flow_hop_counts(spark, source, settings))
    )
    dwell = format_dwell_lines(page_dwell_totals(spark, source, settings))
    return conversion.select(lit("conversion").alias("report"), "line").union(
        dwell.select(lit("dwell"), "line")
    )
