"""Tests that building session features keeps the number of rows per task bounded."""

from __future__ import annotations

import pytest

from cartwake.models.anomalies import build_session_features
from cartwake.operators.partitions import TASK_ROWS_SETTING
from cartwake.sources.schemas import ACTIONS
from tests.scaling.support import (
    get_shuffle_partition_counts,
    capture_materialized_plans,
)
from tests.support import make_action, assert_rows, make_table_df


@pytest.mark.parametrize("sessions", [10, 50])
def test_partition_count_scales_with_sessions(spark, configure, monkeypatch, sessions):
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
    plans = capture_materialized_plans(monkeypatch)
    assert_rows(
        build_session_features(actions).select("actions", "duration_seconds"),
        [(4, 3)] * sessions,
    )
    assert (
        get_shuffle_partition_counts(plans[0], "session_id") == {sessions // 5}
        and plans[0].count("Exchange") == 1
    )
