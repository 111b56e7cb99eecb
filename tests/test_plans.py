"""Check physical plans for operations that hurt scalability, such as extra shuffles, sorts and scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from cartwake.plans.ads.log import read_clicks
from cartwake.plans.ads.volume import clicks_per_second
from cartwake.plans.categories.funnel import compute_purchase_funnel
from cartwake.plans.conditions import booking, join_dates_to_ranges, read_conditions
from cartwake.plans.pages.dwell import total_dwell
from cartwake.plans.reporting import read_actions_in_range
from cartwake.plans.sessions.summary import summarize_sessions
from cartwake.plans.warehouse.conforming import explode_purchases
from cartwake.settings import DEFAULT_SETTINGS


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def actions(spark, small_source):
    return read_actions_in_range(spark, small_source, DEFAULT_SETTINGS)


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_dwell_sorts_sessions_once_and_parses_timestamps_once(actions, plan_of):
    plan = plan_of(total_dwell(actions))
    assert get_scanned_columns(plan) == {"date", "session_id", "page_id", "action_time"}
    assert (nodes(plan, "Exchange"), nodes(plan, "Sort"), plan.count("RLIKE")) == (
        2,
        1,
        1,
    )


def test_read_clicks_splits_each_line_once(spark, small_source, plan_of):
    plan = plan_of(
        read_clicks(spark, small_source).where(
            "ad_id = '1' AND event_day > '2025-01-01'"
        )
    )
    assert plan.count("split(") == 1 and nodes(plan, "Exchange") == 0


def test_session_summary_avoids_window_and_explode_avoids_shuffle(actions, plan_of):
    assert nodes(plan_of(summarize_sessions(actions)), "Window") == 0
    assert nodes(plan_of(explode_purchases(actions)), "Exchange") == 0


def count_executed_scans(df: DataFrame, plan_of) -> int:
    """Run the query and count the Parquet scans in its final plan, after Spark has applied any reuse."""
    df.collect()
    return plan_of(df).partition("== Initial Plan ==")[0].count("Scan parquet")


def test_reused_input_is_scanned_once(spark, small_source, actions, plan_of):
    assert count_executed_scans(clicks_per_second(spark, small_source), plan_of) == 1
    assert count_executed_scans(compute_purchase_funnel(actions), plan_of) == 1


def test_date_range_join_uses_equi_join(spark, small_source, actions, plan_of):
    plan = plan_of(
        join_dates_to_ranges(
            actions.select(booking()), read_conditions(spark, small_source)
        )
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan
