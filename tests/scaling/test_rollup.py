"""Tests that counting distinct users in the ad click rollup keeps the number of rows per task bounded."""

from __future__ import annotations

import pytest

from cartwake.operators.partitions import TASK_ROWS_SETTING
from cartwake.plans.ads.volume import ad_click_rollup
from tests.scaling.support import get_plan_text, get_shuffle_partition_counts
from tests.support import ad_line, make_ad_log, assert_rows, write_source


@pytest.mark.parametrize("users", [2, 10])
def test_partition_count_scales_with_users(spark, tmp_path, configure, users):
    configure(TASK_ROWS_SETTING, 10)
    ad_log = make_ad_log(
        (0, ad_line(0, str(user_id), ad_id))
        for user_id in range(users)
        for ad_id in "112"
    )
    rollup = ad_click_rollup(spark, write_source(tmp_path, ads_log=ad_log))
    assert get_shuffle_partition_counts(get_plan_text(rollup), "user_id") == {users}
    expected = [
        (4, "1", 2 * users, users),
        (4, "2", users, users),
        *((depth, None, 3 * users, users) for depth in range(4)),
    ]
    assert_rows(rollup.select("depth", "ad_id", "click_count", "users"), expected)
