"""The jobs that look for trouble find what is planted for them. The faults are made up for the tests."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from cartwake.plans.ads.fraud import ad_click_steadiness
from cartwake.plans.ads.log import ad_click_lateness
from cartwake.plans.ads.steps import parse_ad_clicks
from cartwake.plans.pages.alerts import flow_conversion_alerts
from cartwake.plans.products.orders import payments_without_order
from cartwake.plans.search.keywords import search_refinements
from cartwake.plans.serving.audit import serving_store_audit
from cartwake.plans.warehouse.steps import parse_action_time
from tests.support import (
    DAY,
    make_action,
    ad_line,
    make_ad_log,
    assert_rows,
    at,
    click,
    order,
    make_payment,
    to_sorted_tuples,
    write_source,
)


def test_conversion_drop_is_flagged_on_the_day_it_occurs(spark, tmp_path):
    visits = [
        make_action(f"{day}-{visitor}", day * DAY, page=1)
        for day in range(3)
        for visitor in range(40)
    ]
    transitions = [
        make_action(f"{day}-{visitor}", day * DAY + 5, page=2)
        for day in range(2)
        for visitor in range(20 - day)
    ]
    source = write_source(tmp_path, user_visit_action=visits + transitions)
    assert_rows(
        flow_conversion_alerts(spark, source)
        .where("from_page = 1")
        .select("action_day", "rate", "is_drop"),
        [
            (date(2025, 3, 10), 0.5, False),
            (date(2025, 3, 11), 0.475, False),
            (date(2025, 3, 12), 0.0, True),
        ],
    )
    branching_df = flow_conversion_alerts(
        spark, source, json.dumps({"endDate": "2025-03-10", "targetPageFlow": "1,1,2"})
    )
    assert_rows(
        branching_df.select("from_page", "to_page", "transitions", "visits"),
        [(1, 1, 0, 40), (1, 2, 20, 40)],
    )
    assert_rows(flow_conversion_alerts(spark, source, "{}"), [])


def test_periodic_clicks_are_detected_despite_jitter_and_duplicates(
    spark, tmp_path, large_scale
):
    bot_lines = [ad_line(step * 30 + step % 2 * 0.4, "timer") for step in range(21)]
    human_lines = [ad_line(step * step, "person") for step in range(21)]
    log = make_ad_log(
        (0, line)
        for line in bot_lines * 2
        + human_lines
        + [ad_line(0, "rare"), ad_line(9, "rare")]
    )
    source = write_source(tmp_path, ads_log=log, ad_blacklist=[{"user_id": "person"}])
    assert_rows(
        ad_click_steadiness(spark, source),
        [("timer", 20, 30, 1.0, False), ("person", 20, 1, 0.05, True)],
    )


def test_click_exactly_at_lateness_threshold_is_not_late(spark, tmp_path):
    log = make_ad_log((100 + delay, ad_line(100)) for delay in (-50, 5, 5.001, 61))
    lateness_df = ad_click_lateness(
        spark, write_source(tmp_path, ads_log=log), waits=[5, 60]
    )
    assert_rows(lateness_df.drop("arrival_day"), [(5, 2, 4, 0.5), (60, 1, 4, 0.25)])


def test_payment_requires_recent_order_with_same_user_and_products(spark, tmp_path):
    payments = [
        (-1, 1, "7"),
        (0, 1, "7"),
        (1800, 1, "7"),
        (1801, 1, "7"),
        (5, 2, "7"),
        (6, 1, "8"),
        (7, 1, None),
    ]
    actions = [
        make_action(seconds=seconds, user_id=user, **make_payment(products=products))
        for seconds, user, products in payments
    ]
    source = write_source(
        tmp_path,
        user_visit_action=[
            make_action(**order(products="7")),
            make_action(**order()),
            *actions,
        ],
    )
    unmatched_df = payments_without_order(spark, source).select("paid_at")
    assert_rows(unmatched_df, [(at(seconds),) for seconds in (-1, 1801, 5, 6, 7)])


def test_click_or_timeout_ends_search_refinement_chain(spark, tmp_path):
    searches = [(0, "lmap"), (5, "Lamp "), (6, "lamp"), (20, "desk"), (81, "chair")]
    actions = [
        make_action(seconds=seconds, search_keyword=keyword)
        for seconds, keyword in searches
    ]
    source = write_source(
        tmp_path, user_visit_action=[*actions, make_action(seconds=10, **click(1))]
    )
    assert_rows(search_refinements(spark, source), [("lmap", "lamp", 1, 1)])


def test_audit_reports_each_serving_store_inconsistency(spark, tmp_path):
    def make_counter_rows(counts: dict[str, int]) -> list[dict]:
        return [
            {"counter_key": key, "click_count": count} for key, count in counts.items()
        ]

    source = write_source(
        tmp_path,
        ad_blacklist=[{"user_id": "1"}],
        stored_user_counts=make_counter_rows(
            {
                "2025-03-10_5_1": 120,
                "2025-03-10_5_2": 100,
                "2025-03-10_5_3": 99,
                "5_4": 500,
            }
        ),
        stored_city_counts=make_counter_rows(
            {"2025-03-10_north_ash_5": 4, "2025-03-10_north_elm_5": 5}
        ),
        stored_top_ads=[
            {
                "store_key": f"top3_ads_per_day:{day}",
                "area": "north",
                "top_ads_json": '{"5":9,"6":2}',
            }
            for day in ("2025-03-01", "2025-03-10")
        ],
    )
    assert_rows(
        serving_store_audit(spark, source),
        [
            ("malformed_key", "5_4", 500, None),
            ("unlisted_offender", "2", 100, None),
            ("top_ad_differs", "2025-03-10_north_6", 2, 0),
        ],
    )


@pytest.mark.parametrize(
    ("parse", "complaint"),
    [
        (parse_ad_clicks, "offset 1 of partition 0 is no click: too_few_fields"),
        (parse_action_time, "'noon' in session s is no real time"),
    ],
)
def test_strict_parsing_fails_only_on_malformed_rows(spark, tmp_path, parse, complaint):
    log = make_ad_log([(0, ad_line(0)), (1, "cut short")])
    actions = [make_action(), make_action(action_time="noon")]
    valid_source = write_source(
        tmp_path / "sound", ads_log=log[:1], user_visit_action=actions[:1]
    )
    assert_rows(
        parse(spark, valid_source, strict=True),
        to_sorted_tuples(parse(spark, valid_source)),
    )
    with pytest.raises(PySparkException, match=complaint):
        parse(
            spark,
            write_source(tmp_path / "damaged", ads_log=log, user_visit_action=actions),
            strict=True,
        ).count()
