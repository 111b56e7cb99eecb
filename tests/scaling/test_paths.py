"""Tests that path counting keeps the number of rows per task bounded."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count, spark_partition_id

from cartwake.operators.actions import ordered_sessions
from cartwake.operators.partitions import TASK_ROWS_SETTING
from cartwake.plans.pages.traffic import rank_paths
from cartwake.sources.schemas import ACTIONS
from tests.scaling.support import get_plan_text, get_shuffle_partition_counts
from tests.support import make_action, assert_rows, make_table_df, to_sorted_tuples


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
    paths = rank_paths(actions)
    assert get_shuffle_partition_counts(get_plan_text(paths), "session_id") == {
        sessions // 5
    }
    assert_rows(paths, [("0-1-2-3", sessions, sessions, 1)])


@pytest.mark.parametrize("laps", [100, 500])
def test_long_session_is_sorted_in_bounded_partitions(
    spark, configure, large_scale, laps
):
    configure(TASK_ROWS_SETTING, 50)
    actions = make_table_df(
        spark,
        ACTIONS,
        [make_action("long", step, step % 4) for step in range(4 * laps + 3)],
    )
    numbered_actions = (
        ordered_sessions(actions).running_sum("step", "weight").weighted()
    )
    partition_sizes = numbered_actions.groupBy(spark_partition_id()).agg(count("step"))
    assert max(size for _, size in to_sorted_tuples(partition_sizes)) <= 75
    paths = ["0-1-2-3", "1-2-3-0", "2-3-0-1", "3-0-1-2"]
    assert_rows(
        rank_paths(actions),
        [(path, laps, 1, rank) for rank, path in enumerate(paths, 1)],
    )
