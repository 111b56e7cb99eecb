"""Test the eight core analyses on a small dataset against hand-calculated results."""

from __future__ import annotations

import json
from datetime import date

import pytest
from cartwake.plans.pages.dwell import page_avg_dwell
from cartwake.plans.pages.flow import page_flow_conversion
from cartwake.plans.pages.steps import page_report_lines
from cartwake.streaming.blacklist import (
    AdBlacklist,
    stream_ad_blacklist,
    stream_blacklist_filter,
)
from cartwake.streaming.totals import stream_area_top_ads, stream_city_ad_clicks
from cartwake.streaming.trend import ClickTrend, stream_click_trend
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

ACTIONS = [
    make_action("s-a", 0, 1, **click(1)),
    make_action("s-a", 10, 2, **click(1)),
    make_action("s-a", 30, 3, **order("2,2,3")),
    make_action("s-b", 3600, 1, **click(2), **order("9")),
    make_action("s-b", 3604, 9),
    make_action("s-b", 3605, 2, **make_payment("1,3,")),
    make_action("s-c", DAY - 2, 1, **click(2)),
    make_action("s-c", DAY + 4, 2, **order("1"), **make_payment("4")),
    make_action("s-d", DAY + 900, 1, **click(3)),
]

CLICKS = [
    (1, "1", "1", "north", "ash"),
    (2, "2", "1", "north", "elm"),
    (9.999, "3", "2", "east", "oak"),
    (10, "1", "1", "north", "ash"),
    (11, "1", "1", "north", "ash"),
    (12, "2", "2", "north", "elm"),
    (61, "1", "3", "north", "ash"),
    (62, "2", "4", "north", "elm"),
    (DAY, "3", "2", "east", "oak"),
]


def settings(**overrides: str | None) -> str:
    return json.dumps({"targetPageFlow": "1,2,3,4"} | overrides)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    ad_log = make_ad_log((fields[0], ad_line(*fields)) for fields in CLICKS)
    return write_source(
        tmp_path_factory.mktemp("examples"), user_visit_action=ACTIONS, ads_log=ad_log
    )


def test_conversion_counts_only_direct_page_transitions(spark, source, capsys):
    conversion_df = page_flow_conversion(
        spark, source, settings(startDate="", endDate=None)
    )
    assert_rows(conversion_df, [(1, 2, 2, 4, 0.5, 50.0), (2, 3, 1, 3, 1 / 3, 100 / 3)])
    assert capsys.readouterr().out.splitlines()[1:] == [
        "1-2=50.0%",
        f"2-3={1 / 3 * 100}%",
    ]


def test_date_filter_can_truncate_session(spark, source):
    conversion_df = page_flow_conversion(spark, source, settings(endDate="2025-03-10"))
    assert_rows(conversion_df.drop("rate", "rate_pct"), [(1, 2, 1, 3), (2, 3, 1, 2)])


@pytest.mark.parametrize("flow", [None, "", "1", "1, 2", "01,2", "1,,2"])
def test_flow_without_valid_transitions_returns_no_rows(spark, source, flow):
    assert (
        page_flow_conversion(spark, source, settings(targetPageFlow=flow)).collect()
        == []
    )


def test_average_dwell_is_truncated_to_whole_milliseconds(spark, source, capsys):
    assert_rows(
        page_avg_dwell(spark, source, settings()),
        [(1, 3, 6666), (2, 1, 20000), (9, 1, 1000)],
    )
    assert capsys.readouterr().out.splitlines() == ["1=6666", "2=20000", "9=1000"]


def test_report_lines_match_printed_output(spark, source):
    lines_df = page_report_lines(spark, source, settings(targetPageFlow="1,2"))
    assert_rows(
        lines_df,
        [
            ("conversion", "1-2=50.0%"),
            ("dwell", "1=6666"),
            ("dwell", "2=20000"),
            ("dwell", "9=1000"),
        ],
    )


def test_counts_all_clicks_in_interval_that_reaches_threshold(spark, source, tmp_path):
    assert_rows(
        stream_ad_blacklist(spark, source, str(tmp_path), threshold=2), [("1", True)]
    )
    counts_df = AdBlacklist(spark, str(tmp_path)).rule.counters.read()
    assert_rows(
        counts_df.where("user_id = '1'").drop("seed"),
        [(date(2025, 3, 10), "1", "1", 3)],
    )


def test_ban_applies_to_all_ads(spark, source):
    accepted_df = stream_blacklist_filter(spark, source, threshold=2)
    assert_rows(
        accepted_df.select("log_offset"),
        [(offset,) for offset in range(9) if offset != 6],
    )


def test_city_totals_ignore_bans(spark, source):
    totals = {
        key: count
        for key, count, _ in to_sorted_tuples(stream_city_ad_clicks(spark, source))
    }
    assert len(totals) == 7
    assert (totals["2025-03-10_north_ash_1"], totals["2025-03-10_north_ash_3"]) == (
        3,
        1,
    )


@pytest.mark.parametrize(
    ("as_list", "north", "east"),
    [
        (False, '{"1":4,"2":1,"3":1}', '{"2":1}'),
        (True, '[{"1":4},{"2":1},{"3":1}]', '[{"2":1}]'),
    ],
)
def test_top_ads_are_serialized_in_rank_order(spark, source, as_list, north, east):
    first_day_key = "top3_ads_per_day:2025-03-10"
    second_day_key = "top3_ads_per_day:2025-03-11"
    assert_rows(
        stream_area_top_ads(spark, source, as_list=as_list),
        [
            (first_day_key, "north", north),
            (first_day_key, "east", east),
            (second_day_key, "east", east),
        ],
    )


def test_trend_reports_window_buckets_in_time_order(spark, source, tmp_path):
    window_rows = to_sorted_tuples(stream_click_trend(spark, source, str(tmp_path)))
    assert [row[2:] for row in window_rows if row[0] == at(0)] == [
        (at(0), 3),
        (at(10), 3),
    ]
    assert [row[2:] for row in window_rows if row[0] == at(10)] == [
        (at(10), 3),
        (at(60), 2),
    ]
    lines = [
        row.line for row in ClickTrend(spark, str(tmp_path)).report.read().collect()
    ]
    assert lines == sorted(lines) and len(lines) == len(window_rows)
    assert "2025-03-10 00:01:10 | 2025-03-10 00:01:00 | 2" in lines
