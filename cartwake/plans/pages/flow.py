"""Conversion rates along a target page flow.

Sessions are sorted by the ``action_time`` string and then by page. A transition is a pair of consecutive rows, so any
intermediate page breaks it. The rate's denominator is all rows on the source page, even those that cannot be sequenced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    format_string,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from cartwake.jobs import job
from cartwake.operators.actions import find_hot_sessions
from cartwake.operators.ordered import OrderedGroups
from cartwake.operators.skew import HotKeys, find_hot_keys, salted_join
from cartwake.plans.conditions import (
    DATE_RANGE_COLUMNS,
    booking,
    explode_condition_transitions,
    join_dates_to_ranges,
    read_conditions,
)
from cartwake.plans.reporting import print_range_row_count, read_actions_in_range
from cartwake.settings import DEFAULT_SETTINGS, ReportSettings
from cartwake.sinks.console import print_lines
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize, materialize_with_metrics

TRANSITION_KEY = ("from_page", "to_page")


def _select_page_views(actions: DataFrame, *extra_cols: Column) -> DataFrame:
    valid_actions = actions.where(
        col("session_id").isNotNull() & col("action_time").isNotNull()
    )
    return valid_actions.select(
        "session_id", "action_time", col("page_id").alias("from_page"), *extra_cols
    )


def pair_consecutive_pages(actions: DataFrame) -> OrderedGroups:
    """Return each session's consecutive (``from_page``, ``to_page``) pairs; n rows yield n - 1 pairs."""
    sessions = OrderedGroups.of(
        _select_page_views(actions),
        ["session_id"],
        ["action_time", "from_page"],
        1,
        find_hot_sessions(actions),
    )
    return sessions.lead(to_page=("from_page", 1)).transform(
        lambda pairs: pairs.dropna(subset="to_page")
    )


def is_target_transition(target_transitions: Sequence[tuple[int, int]]) -> Column:
    """Return a predicate matching rows whose page pair is in ``target_transitions``."""
    return array(*TRANSITION_KEY).isin(
        [
            array(*(lit(page).cast("long") for page in pair))
            for pair in target_transitions
        ]
    )


def count_transitions(pairs: DataFrame, *keys: str) -> DataFrame:
    """Sum weighted page pairs into ``transitions``, grouped by ``keys`` and page pair."""
    return pairs.groupBy(*keys, *TRANSITION_KEY).agg(
        F.sum("weight").alias("transitions")
    )


def count_visits(actions: DataFrame, *keys: Column) -> DataFrame:
    """Count actions of any type as ``visits``, grouped by ``keys`` and page."""
    return actions.groupBy(*keys, "page_id").agg(count("*").alias("visits"))


def count_page_outflows(
    actions: DataFrame, target_transitions: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count all ``rows`` by page (null unless it starts a target transition) and next page (null unless it ends it).

    Rows that cannot be sequenced are grouped under a null session, so counting visits needs no separate scan.
    """
    is_valid = col("session_id").isNotNull() & col("action_time").isNotNull()
    sequence_cols = (
        when(is_valid, col(name)).alias(name) for name in ("session_id", "action_time")
    )
    page_views = actions.select(*sequence_cols, col("page_id").alias("from_page"))
    pairs = OrderedGroups.of(
        page_views, ["session_id"], ["action_time", "from_page"], 1
    ).lead(to_page=("from_page", 1))
    from_page = when(
        col("from_page").isin([page for page, _ in target_transitions]),
        col("from_page"),
    )
    to_page = when(
        col("session_id").isNotNull() & is_target_transition(target_transitions),
        col("to_page"),
    )
    return (
        pairs.weighted()
        .groupBy(from_page.alias("from_page"), to_page.alias("to_page"))
        .agg(F.sum("weight").alias("rows"))
    )


def _outflows_to_transition_counts(outflows: DataFrame) -> DataFrame:
    visits = F.sum("rows").over(Window.partitionBy("from_page")).alias("visits")
    return outflows.select(
        *TRANSITION_KEY, col("rows").alias("transitions"), visits
    ).dropna(subset="to_page")


def count_target_transitions(
    actions: DataFrame, target_transitions: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return one row per observed target transition, with its ``transitions`` and its source page's ``visits``."""
    return _outflows_to_transition_counts(
        count_page_outflows(actions, target_transitions)
    )


def with_conversion_rates(transition_counts: DataFrame) -> DataFrame:
    """Add the unrounded ratio of transitions to visits as ``rate`` and ``rate_pct``."""
    rate = col("transitions") / col("visits")
    return transition_counts.withColumns({"rate": rate, "rate_pct": rate * 100})


def format_conversion_lines(conversion: DataFrame) -> DataFrame:
    """Add a ``line`` column formatted as ``<from>-<to>=<percent>%``."""
    return conversion.withColumn(
        "line", format_string("%d-%d=%s%%", *TRANSITION_KEY, "rate_pct")
    )


def compute_conversion_by_condition(
    actions: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute conversion rates for each condition's date range and flow, sequencing the actions only once.

    Consecutive rows with the same booking date are consecutive in every range that includes that date, so they are
    pre-aggregated by date. Only the rows at a date boundary within a session are sequenced again for each range.
    """
    hot_sessions = find_hot_sessions(actions)
    sort_cols = ["action_time", "from_page", "booking"]
    sessions = OrderedGroups.of(
        _select_page_views(actions, booking()),
        ["session_id"],
        sort_cols,
        1,
        hot_sessions,
    )
    pairs = sessions.lead(
        to_page=("from_page", 1),
        next_time=("action_time", 1),
        next_booking=("booking", 1),
    )
    date_change = when(
        col("booking") != col("next_booking"),
        struct("session_id", "action_time", "next_time", "next_booking"),
    )
    daily_counts, metrics = materialize_with_metrics(
        count_transitions(
            pairs.weighted().dropna(subset="to_page").withColumn("change", date_change),
            "booking",
            "change",
        ),
        changes=count("change"),
    )
    target_transitions = explode_condition_transitions(conditions)
    daily_visits = materialize(count_visits(actions, booking()))
    date_ranges = join_dates_to_ranges(daily_visits, target_transitions)

    same_date_counts = (
        daily_counts.where(col("change").isNull())
        .join(date_ranges, "booking")
        .select(*DATE_RANGE_COLUMNS, *TRANSITION_KEY, "transitions")
    )
    cross_date_counts = _count_cross_date_transitions(
        daily_counts.dropna(subset="change"),
        metrics["changes"],
        date_ranges,
        hot_sessions,
    )
    transitions = same_date_counts.unionByName(cross_date_counts).groupBy(
        *DATE_RANGE_COLUMNS, *TRANSITION_KEY
    )
    visits = daily_visits.join(date_ranges, "booking").groupBy(
        *DATE_RANGE_COLUMNS, col("page_id").alias("from_page")
    )
    condition_counts = target_transitions.join(
        transitions.agg(F.sum("transitions").alias("transitions")),
        [*DATE_RANGE_COLUMNS, *TRANSITION_KEY],
    ).join(
        visits.agg(F.sum("visits").alias("visits")), [*DATE_RANGE_COLUMNS, "from_page"]
    )
    return with_conversion_rates(condition_counts).select(
        "condition_name", *TRANSITION_KEY, "transitions", "visits", "rate"
    )


def _count_cross_date_transitions(
    date_changes: DataFrame,
    change_count: int,
    date_ranges: DataFrame,
    hot_sessions: HotKeys,
) -> DataFrame:
    """Count, per date range, the transitions from the end of a same-date run to the start of the next run in range."""

    def build_boundary(
        time_col: str, page_col: str, date_col: str, ends_run: bool
    ) -> Column:
        fields = [
            col(time_col).alias("action_time"),
            col(page_col).alias("from_page"),
            col(date_col).alias("booking"),
        ]
        return struct(*fields, lit(ends_run).alias("ends_run"))

    run_end = build_boundary(
        "change.action_time", "from_page", "booking", ends_run=True
    )
    run_start = build_boundary(
        "change.next_time", "to_page", "change.next_booking", ends_run=False
    )
    boundaries = date_changes.select(
        "change.session_id", inline(array(run_end, run_start))
    )
    boundaries_in_range = salted_join(
        boundaries,
        date_ranges,
        find_hot_keys(boundaries, "booking", row_count=2 * change_count),
    )
    runs = OrderedGroups.of(
        boundaries_in_range,
        ["session_id", *DATE_RANGE_COLUMNS],
        ["action_time", "from_page", "booking", "ends_run"],
        1,
        hot_sessions,
    )
    cross_date_pairs = (
        runs.lead(to_page=("from_page", 1))
        .weighted()
        .where("ends_run")
        .dropna(subset="to_page")
    )
    return count_transitions(cross_date_pairs, *DATE_RANGE_COLUMNS)


@job
def page_flow_conversion(
    spark: SparkSession, source: str, settings: str = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute and print the conversion rate from each page of the target flow directly to the next."""
    outflows = count_page_outflows(
        read_actions_in_range(spark, source, settings), ReportSettings.of(settings).hops
    )
    outflows, metrics = materialize_with_metrics(
        outflows, actions=zeroifnull(F.sum("rows"))
    )
    print_range_row_count(metrics["actions"])
    # A single partition is enough: there are at most two rows per target transition.
    conversion = with_conversion_rates(
        _outflows_to_transition_counts(outflows.coalesce(1))
    )
    print_lines(format_conversion_lines(conversion), *TRANSITION_KEY)
    return conversion


@job
def condition_flow_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute page flow conversion rates for all saved date ranges and flows in one run."""
    return compute_conversion_by_condition(
        read_actions(spark, source), read_conditions(spark, source)
    )
