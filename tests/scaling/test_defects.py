"""Tests that duplicate action detection keeps the number of rows per task bounded."""

from __future__ import annotations

import pytest

from cartwake.operators.partitions import TASK_ROWS_SETTING
from cartwake.plans.warehouse.quality import action_quality_report
from tests.scaling.support import get_plan_text, get_shuffle_partition_counts
from tests.support import make_action, to_sorted_tuples, write_source


@pytest.mark.parametrize("pairs", [10, 90])
def test_partition_count_scales_with_actions(
    spark, tmp_path, large_scale, configure, pairs
):
    configure(TASK_ROWS_SETTING, 20)
    rows = [make_action(page=page) for page in range(pairs)] * 2 + [
        make_action(None)
    ] * 20
    report = action_quality_report(
        spark, write_source(tmp_path, user_visit_action=rows)
    )
    assert get_shuffle_partition_counts(get_plan_text(report), "date") == {
        len(rows) // 20
    }
    assert ("repeated_row", pairs + 19, len(rows)) in to_sorted_tuples(report)
