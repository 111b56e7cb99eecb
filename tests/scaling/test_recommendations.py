"""Tests that per-user product ranking keeps the number of rows per task bounded."""

from __future__ import annotations

from cartwake.models.recommendations import recommend_products
from cartwake.operators.partitions import TASK_ROWS_SETTING
from cartwake.session import get_shuffle_partitions
from cartwake.sources.schemas import ACTIONS
from tests.scaling.support import get_plan_text, get_shuffle_partition_counts
from tests.support import make_action, assert_rows, click, make_table_df


def test_partition_count_scales_with_candidates_and_skewed_user_is_split(
    spark, large_scale, configure
):
    configure(TASK_ROWS_SETTING, 4)
    rows = [
        make_action(user_id=1 if product_id < 20 else 2, **click(1, product_id))
        for product_id in range(24)
    ]
    recommendations = recommend_products(make_table_df(spark, ACTIONS, rows), limit=2)
    assert get_shuffle_partition_counts(get_plan_text(recommendations), "user_id") == {
        get_shuffle_partitions(spark),
        20,
    }
    assert get_shuffle_partition_counts(get_plan_text(recommendations), "category") == {
        14
    }
    assert_rows(
        recommendations.drop("score"), [(1, 1, 20), (1, 2, 21), (2, 1, 0), (2, 2, 1)]
    )
