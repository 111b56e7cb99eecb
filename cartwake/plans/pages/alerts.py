"""Daily page flow conversion alerts, to detect a broken step before it affects the monthly report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from cartwake.functions.columns import sum_if
from cartwake.functions.times import utc_day
from cartwake.jobs import job
from cartwake.operators.actions import page_transitions
from cartwake.plans.pages.flow import TRANSITION_KEY
from cartwake.plans.reporting import read_actions_in_range
from cartwake.settings import ALL_DATES_SETTINGS, ReportSettings


def count_daily_transitions(
    actions: DataFrame, target_transitions: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count the daily ``transitions`` of each target page pair and the in-session ``visits`` to its source page.

    A transition is attributed to the day it starts. If the source page is visited but the transition never occurs,
    the row is kept with zero ``transitions``.
    """
    from_page = col("page_id").alias("from_page")
    page_views = (
        page_transitions(actions)
        .weighted()
        .where(col("page_id").isin([page for page, _ in target_transitions]))
    )
    daily_groups = page_views.groupBy(
        utc_day("action_ts").alias("action_day"), from_page, "next_page"
    )
    to_pages = array(
        *(
            when(col("from_page") == page, to_page)
            for page, to_page in target_transitions
        )
    ).cast("array<long>")
    return (
        daily_groups.agg(F.sum("weight").alias("moves"))
        .withColumn("to_page", explode(array_compact(to_pages)))
        .groupBy("action_day", *TRANSITION_KEY)
        .agg(
            sum_if(col("next_page") == col("to_page"), "moves").alias("transitions"),
            F.sum("moves").alias("visits"),
        )
    )


def flag_conversion_drops(
    daily_counts: DataFrame, history_days: int = 7, deviations: float = 3.0
) -> DataFrame:
    """Flag drops in each transition's daily ``rate`` against its trailing baseline, using a two-proportion z-test.

    ``z_score`` is null when the baseline window has no visits, or when the pooled rate is 0 or 1.
    """
    baseline_window = (
        Window.partitionBy(*TRANSITION_KEY)
        .orderBy(unix_date("action_day"))
        .rangeBetween(-history_days, -1)
    )
    transitions = col("transitions")
    visits = col("visits")
    past_transitions = F.sum(transitions).over(baseline_window)
    past_visits = F.sum(visits).over(baseline_window)
    rate = transitions / visits
    baseline = past_transitions / past_visits
    pooled = (transitions + past_transitions) / (visits + past_visits)
    z_score = try_divide(
        rate - baseline, sqrt(pooled * (1 - pooled) * (1 / visits + 1 / past_visits))
    )
    scored = daily_counts.withColumns(
        {"rate": rate, "baseline_rate": baseline, "z_score": z_score}
    )
    return scored.withColumn(
        "is_drop", coalesce(col("z_score") <= -deviations, lit(False))
    )


@job
def flow_conversion_alerts(
    spark: SparkSession,
    source: str,
    settings: str = ALL_DATES_SETTINGS,
    history_days: int = 7,
    deviations: float = 3.0,
) -> DataFrame:
    """Flag the days on which a page flow transition has a statistically significant drop in conversion rate."""
    daily_counts = count_daily_transitions(
        read_actions_in_range(spark, source, settings), ReportSettings.of(settings).hops
    )
    return flag_conversion_drops(daily_counts, history_days, deviations)
