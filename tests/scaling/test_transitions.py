"""Tests that counting page transitions keeps the number of rows per task bounded."""

from __future__ import annotations

import pytest

from cartwake.operators.actions import page_transitions
from cartwake.operators.partitions import TASK_ROWS_SETTING
from cartwake.plans.pages.traffic import compute_transition_stats
from cartwake.sources.schemas import ACTIONS
from tests.scaling.support import (
    get_plan_text,
    get_shuffle_partition_counts,
    capture_materialized_plans,
)
from tests.support import make_action, assert_rows, make_table_df


@pytest.mark.parametrize("sessions", [10, 50])
def test_partition_count_scales_with_sessions(spark, configure, sessions):
    configure(TASK_ROWS_SETTING, 20)
    actions = make_table_df(
        spark,
        ACTIONS,
        [
            make_action(f"s{n}", page, page)
            for n in range(sessions)
            for page in range(4)
        ],
    )
    transition_stats = compute_transition_stats(actions)
    assert get_shuffle_partition_counts(
        get_plan_text(transition_stats), "session_id"
    ) == {sessions // 5}
    assert_rows(
        transition_stats,
        [(page, page + 1, sessions, sessions, sessions, 1.0, 1) for page in range(3)],
    )


@pytest.mark.parametrize("laps", [250, 1_000])
def test_aggregation_partition_count_scales_with_session_length(
    spark, configure, large_scale, monkeypatch, laps
):
    configure(TASK_ROWS_SETTING, 50)
    actions = make_table_df(
        spark,
        ACTIONS,
        [make_action("long", step, step % 2) for step in range(2 * laps)],
    )
    plans = capture_materialized_plans(monkeypatch)
    transition_stats = compute_transition_stats(actions)
    assert (
        get_shuffle_partition_counts(plans[0], "session_id") == {laps // 25}
        and "ENSURE_REQUIREMENTS" not in plans[0]
    )
    assert "Aggregate" not in plans[0].rpartition("Exchange")[2]
    assert_rows(
        transition_stats,
        [
            (0, 1, laps, 1, laps, 1.0, 1),
            (1, 0, laps - 1, 1, laps, (laps - 1) / laps, 1),
        ],
    )


def test_duplicates_across_partitions_are_aggregated_into_weighted_rows(
    spark, large_scale
):
    rows = (
        [make_action("long", 0, 1)]
        + [make_action("long", 1, 2)] * 200
        + [make_action("long", 2, 3)]
    )
    actions = make_table_df(spark, ACTIONS, rows).repartition(7)
    assert_rows(
        page_transitions(actions)
        .weighted()
        .where("page_id = 2")
        .select("next_page", "weight"),
        [(2, 199), (3, 1)],
    )
    expected = [
        (1, 2, 1, 1, 1, 1.0, 1),
        (2, 2, 199, 1, 200, 0.995, 1),
        (2, 3, 1, 1, 200, 0.005, 2),
    ]
    assert_rows(compute_transition_stats(actions), expected)
