"""Tests that building the denormalized mart shuffles actions only once, even when no dimension can be broadcast."""

from __future__ import annotations

from cartwake.operators.partitions import TASK_ROWS_SETTING
from cartwake.plans.warehouse.mart import load_action_mart, enrich_actions
from cartwake.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from cartwake.sources.tables import read_table
from tests.scaling.support import get_plan_text
from tests.support import DAY, make_action, assert_rows, click, write_source


def test_actions_are_shuffled_once(spark, tmp_path, large_scale, configure):
    configure(TASK_ROWS_SETTING, 10)
    rows = [
        make_action(
            seconds=n % 2 * DAY + n, page=n, user_id=n % 3, **click(1, n % 5 - 1)
        )
        for n in range(60)
    ]
    source = write_source(
        tmp_path / "source",
        user_visit_action=[*rows, make_action(page=60, user_id=0, action_time=None)],
        user_info=[{"user_id": 1, "age": 30}],
        product_info=[
            {"product_id": product_id, "product_name": "lamp"} for product_id in (-1, 2)
        ],
    )
    plan = get_plan_text(
        enrich_actions(
            *(
                read_table(spark, source, table)
                for table in (ACTIONS, USERS, CITIES, PRODUCTS)
            )
        )
    )
    assert plan.partition("FileScan")[0].count("Exchange") == 1
    mart = load_action_mart(spark, source, str(tmp_path / "target")).select(
        "page_id", "age", "product_name"
    )
    assert_rows(
        mart,
        [
            (n, 30 if n % 3 == 1 else None, "lamp" if n % 5 == 3 else None)
            for n in range(61)
        ],
    )
