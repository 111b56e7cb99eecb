"""Test that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import random
import time
from collections import Counter
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartwake.jobs import get_all_jobs
from cartwake.sinks import batch_tables
from cartwake.sources.feeds import CONTINUOUS_CONFIG, StreamConfig
from cartwake.sources.schemas import ACTIONS, AD_LOG, BLACKLIST
from cartwake.sql import load_statements
from cartwake.streaming.blacklist import (
    BlacklistFilter,
    stream_blacklist_filter,
    stream_counter_blacklist,
)
from cartwake.streaming.dashboard import CleanAdDashboard
from cartwake.streaming.dwell import stream_page_dwell
from cartwake.streaming.ingest import (
    ClickDeduplication,
    ClickIngest,
    stream_checkpointed_ingest,
)
from cartwake.streaming.sessions import stream_click_sessions
from cartwake.streaming.totals import CityAdClicks
from cartwake.streaming.trend import ClickTrend, stream_sliding_window
from tests.deliveries import ONE_FILE_AT_A_TIME, LandingZone, cut, run_with_restarts
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    DAY,
    make_action,
    ad_line,
    make_ad_log,
    assert_matches_sql,
    assert_rows,
    at,
    query_rows,
    to_arrow,
    write_source,
)

JOBS = get_all_jobs()
SQL_STATEMENTS = load_statements()
STREAMING_JOB_NAMES = [name for name in SQL_STATEMENTS if name.startswith("stream_")]


def prepare_edge_case_landing(
    base_dir: Path, parts: int, seed: int
) -> tuple[LandingZone, str, list]:
    """Return an empty landing zone, a reference source with the full tables, and the input batches to deliver."""
    tables = generate_edge_case_tables(seed)
    shuffled_log = random.Random(seed).sample(
        tables[AD_LOG.name], len(tables[AD_LOG.name])
    )
    batches = list(zip(cut(shuffled_log, parts), cut(tables[ACTIONS.name], parts)))
    return (
        LandingZone(base_dir / "landing", **tables),
        write_source(base_dir / "whole", **tables),
        batches,
    )


@pytest.mark.parametrize("name", STREAMING_JOB_NAMES)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    spark, tmp_path, large_scale, monkeypatch, check_job
):
    def check(name: str) -> None:
        landing, reference_source, batches = prepare_edge_case_landing(
            tmp_path / name, parts=4, seed=1
        )
        # Different jobs can share a store, but checkpointed ingest is the same job as plain ingest, so it needs its own.
        store = tmp_path / (
            "drill" if name == "stream_checkpointed_ingest" else "store"
        )
        for run_batches in (batches[:1], batches[1:]):
            for ad_log, actions in run_batches:
                landing.deliver(AD_LOG, ad_log)
                landing.deliver(ACTIONS, actions)
            result_df = JOBS[name](
                spark, landing.path, store=str(store), feed=ONE_FILE_AT_A_TIME
            )
        assert_matches_sql(result_df, reference_source, SQL_STATEMENTS[name])

    monkeypatch.setattr(batch_tables, "FOLDERS_PER_MERGE", 2)
    check_job(check)


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOB_NAMES if name != "stream_log_archive"]
)
def test_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, crashed_tables, check_job
):
    def check(name: str) -> None:
        landing, reference_source, batches = prepare_edge_case_landing(
            tmp_path / name, parts=3, seed=2
        )
        for ad_log, actions in batches:
            landing.deliver(AD_LOG, ad_log)
            landing.deliver(ACTIONS, actions)
        store = str(tmp_path / name / "store")
        result_df = run_with_restarts(
            lambda: JOBS[name](
                spark, landing.path, store=store, feed=ONE_FILE_AT_A_TIME
            )
        )
        assert any(path.startswith(store) for path in list(crashed_tables))
        assert_matches_sql(result_df, reference_source, SQL_STATEMENTS[name])
        if name == "stream_clean_ad_dashboard":
            assert_dashboard_matches_sql(
                CleanAdDashboard(spark, store), reference_source
            )
        if job_cls := {
            "stream_click_trend": ClickTrend,
            "stream_dedup_clicks": ClickDeduplication,
        }.get(name):
            assert_matches_sql(
                job_cls(spark, store).quarantine.read(),
                reference_source,
                SQL_STATEMENTS["ad_log_rejects"],
            )

    check_job(check)


def assert_dashboard_matches_sql(dashboard: CleanAdDashboard, source: str) -> None:
    count_sql = "count(*) FROM accepted_clicks GROUP BY ALL"
    assert_rows(
        dashboard.city_counts.read(),
        query_rows(source, f"SELECT event_day, area, city, ad_id, {count_sql}"),
    )
    assert_rows(
        dashboard.trend.read(),
        query_rows(
            source, f"SELECT event_day, epoch_ms(ms // 10000 * 10000), {count_sql}"
        ),
    )
    assert_rows(dashboard.rule.blacklist.read(), query_rows(source, "FROM bans"))
    assert_matches_sql(
        dashboard.quarantine.read(), source, SQL_STATEMENTS["ad_log_rejects"]
    )


def test_restart_reads_only_new_records(spark, tmp_path):
    landing = LandingZone(tmp_path / "landing")
    records = make_ad_log((second, ad_line(second)) for second in range(10))
    input_row_counts = []
    for batch in (records[:7], records[7:]):
        landing.deliver(AD_LOG, batch)
        ingest = ClickIngest(spark, str(tmp_path / "store"))
        (query,) = ingest.start(
            ONE_FILE_AT_A_TIME.open(spark, landing.path), ONE_FILE_AT_A_TIME
        )
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert input_row_counts == [7, 3]


def test_start_fails_when_only_another_query_has_a_checkpoint(spark, tmp_path):
    landing = LandingZone(tmp_path / "landing")
    ingest = ClickIngest(spark, str(tmp_path / "store"))
    ingest.clicks.append(ingest.clicks.read(), batch_id=0)
    Path(ingest.folder, "checkpoints", "another").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="no checkpoints"):
        ingest.start(ONE_FILE_AT_A_TIME.open(spark, landing.path), ONE_FILE_AT_A_TIME)


def test_continuous_job_stays_active_and_picks_up_new_files(spark, tmp_path):
    landing = LandingZone(tmp_path / "landing")
    records = make_ad_log((second, ad_line(second)) for second in range(3))
    totals = CityAdClicks(spark, str(tmp_path / "store"))
    (query,) = totals.start(
        CONTINUOUS_CONFIG.open(spark, landing.path), StreamConfig(batch_seconds=1)
    )
    try:
        for expected_count, batch in [(2, records[:2]), (3, records[2:])]:
            landing.deliver(AD_LOG, batch)
            deadline = time.monotonic() + 60
            while [row.click_count for row in totals.result().collect()] != [
                expected_count
            ]:
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        query.stop()


def test_manually_blacklisted_user_is_filtered_from_next_batch_onward(spark, tmp_path):
    landing = LandingZone(tmp_path / "landing")
    store = str(tmp_path / "store")
    records = make_ad_log(
        (second, ad_line(second, user)) for second, user in enumerate("1212")
    )
    landing.deliver(AD_LOG, records[:2])
    stream_blacklist_filter(spark, landing.path, store)
    pq.write_table(
        to_arrow(BLACKLIST, [{"user_id": "1"}]),
        f"{landing.path}/{BLACKLIST.name}.parquet",
    )
    landing.deliver(AD_LOG, records[2:])
    assert_rows(
        stream_blacklist_filter(spark, landing.path, store).select("log_offset"),
        [(0,), (1,), (3,)],
    )
    assert_rows(BlacklistFilter(spark, store).rule.blacklist.read(), [("1", None)])


def test_deduplication_skips_later_duplicates_and_upserts_earlier_ones(spark, tmp_path):
    landing = LandingZone(tmp_path / "landing")
    store = str(tmp_path / "store")
    written_offsets = []
    records = make_ad_log(
        [
            (10, ad_line(0)),
            (11, ad_line(1)),
            (12, ad_line(0)),
            (5, ad_line(1)),
            (13, ad_line(2)),
        ]
    )
    for batch in (records[:2], records[2:]):
        landing.deliver(AD_LOG, batch)
        dedup_job = ClickDeduplication(spark, store)
        deduplicated_df = dedup_job.run(
            ONE_FILE_AT_A_TIME.open(spark, landing.path), ONE_FILE_AT_A_TIME
        )
        written_offsets.append(
            sorted(
                row.log_offset
                for row in dedup_job.kept.changes(len(written_offsets)).collect()
            )
        )
    assert written_offsets == [[0, 1], [3, 4]]
    assert_rows(deduplicated_df.select("log_offset"), [(0,), (3,), (4,)])


def test_late_click_merges_two_sessions(spark, tmp_path):
    landing = LandingZone(tmp_path / "landing")
    store = str(tmp_path / "store")
    records = make_ad_log(
        [
            (0, ad_line(0, ad="1")),
            (1, ad_line(3600, ad="2")),
            (2, ad_line(1800, ad="2")),
        ]
    )
    landing.deliver(AD_LOG, records[:2])
    assert stream_click_sessions(spark, landing.path, store).count() == 2
    landing.deliver(AD_LOG, records[2:])
    assert_rows(
        stream_click_sessions(spark, landing.path, store),
        [("1", at(0), at(3600), 3, 2)],
    )


def test_multi_day_session_is_extended_across_batches(spark, tmp_path):
    landing = LandingZone(tmp_path)
    records = make_ad_log((0, ad_line(step * 1800)) for step in range(300))
    for batch in cut(records, parts=3):
        landing.deliver(AD_LOG, batch)
    sessions_df = stream_click_sessions(spark, landing.path, feed=ONE_FILE_AT_A_TIME)
    assert_rows(sessions_df, [("1", at(0), at(299 * 1800), 300, 1)])


def test_late_action_splits_multi_day_dwell_after_restart(spark, tmp_path):
    landing = LandingZone(tmp_path / "landing")
    store = str(tmp_path / "store")
    for visits in ([(1, 0), (3, 9)], [(2, 4)]):
        landing.deliver(
            ACTIONS, [make_action(seconds=day * DAY, page=page) for page, day in visits]
        )
        dwell_df = stream_page_dwell(spark, landing.path, store)
    assert_rows(
        dwell_df.select("page_id", "avg_dwell_ms"), [(1, 4_000 * DAY), (2, 5_000 * DAY)]
    )


def test_trend_reports_all_buckets_of_updated_window(spark, tmp_path):
    landing = LandingZone(tmp_path)
    for record in make_ad_log((second, ad_line(second)) for second in (0, 50)):
        landing.deliver(AD_LOG, [record])
    trend = ClickTrend(spark)
    trend.run(ONE_FILE_AT_A_TIME.open(spark, landing.path), ONE_FILE_AT_A_TIME)
    first_window_df = trend.report.changes(1).where(
        "line LIKE '2025-03-10 00:01:00 |%'"
    )
    assert_rows(
        first_window_df,
        [(f"2025-03-10 00:01:00 | {at(second)} | 1",) for second in (0, 50)],
    )


def test_trend_runs_single_stateless_query_and_prints_every_line(
    spark, tmp_path, capsys
):
    landing = LandingZone(tmp_path)
    for record in make_ad_log((hour * 3600, ad_line(0)) for hour in (2, 9, 0)):
        landing.deliver(AD_LOG, [record])
    trend = ClickTrend(spark, echo=True)
    (query,) = trend.start(
        ONE_FILE_AT_A_TIME.open(spark, landing.path), ONE_FILE_AT_A_TIME
    )
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert trend.result().count() == len(capsys.readouterr().out.splitlines()) == 18


def test_checkpointed_ingest_resumes_partial_run_from_given_store(spark, tmp_path):
    landing = LandingZone(tmp_path / "landing")
    store = str(tmp_path / "store")
    for batch in cut(
        make_ad_log((second, ad_line(second)) for second in range(9)), parts=3
    ):
        landing.deliver(AD_LOG, batch)
    partial_ingest = ClickIngest(spark, store)
    partial_ingest.run_one_batch(ONE_FILE_AT_A_TIME.open(spark, landing.path))
    assert partial_ingest.result().count() == 3
    for _ in range(2):
        assert_rows(
            stream_checkpointed_ingest(spark, landing.path, store).select("log_offset"),
            zip(range(9)),
        )


def test_window_not_divisible_by_slide_aggregates_across_midnight_and_batches(
    spark, tmp_path
):
    landing = LandingZone(tmp_path)
    event_times = [-0.001, 0, 4.999, 5, 24.999, -20, 25, 5, -6]
    for batch in cut(
        make_ad_log((0, ad_line(seconds)) for seconds in event_times), parts=2
    ):
        landing.deliver(AD_LOG, batch)
    counts = Counter(
        start
        for start in range(-60, 60, 10)
        for seconds in event_times
        if start <= seconds < start + 25
    )
    windows_df = stream_sliding_window(
        spark, landing.path, window=25, slide=10, feed=ONE_FILE_AT_A_TIME
    )
    assert_rows(
        windows_df,
        [(at(start), at(start + 25), "1", count) for start, count in counts.items()],
    )


def simulate_blacklist_counts(
    clicks: list[tuple[float, str, str]], threshold: int
) -> Counter:
    """Return the expected click count per key, applying the blacklist rule to sequential five-second batches."""
    counters, banned_users = Counter(), set()
    for _, batch in groupby(clicks, key=lambda click: click[0] // 5):
        accepted_clicks = [
            (user, f"2025-03-10_{ad}_{user}")
            for _, user, ad in batch
            if user not in banned_users
        ]
        counters.update(key for _, key in accepted_clicks)
        banned_users |= {
            user for user, key in accepted_clicks if counters[key] >= threshold
        }
    return counters


@pytest.mark.parametrize("seed", range(3))
def test_bans_with_colliding_counter_keys_match_sequential_simulation(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    # The first three pairs concatenate to the same counter key.
    user_ad_pairs = [
        ("b_c_d", "a"),
        ("c_d", "a_b"),
        ("d", "a_b_c"),
        *[("b_c_d", "x")] * 5,
        *[("c_d", "y")] * 3,
        ("d", "z"),
    ]
    clicks = sorted(
        (rng.randrange(600), *rng.choice(user_ad_pairs)) for _ in range(250)
    )
    landing = LandingZone(tmp_path / "landing")
    records = make_ad_log((click[0], ad_line(*click)) for click in clicks)
    for batch in cut(
        records if seed < 2 else rng.sample(records, len(records)), parts=1 + seed
    ):
        landing.deliver(AD_LOG, batch)
    counters_df = stream_counter_blacklist(
        spark, landing.path, threshold=20, feed=ONE_FILE_AT_A_TIME
    )
    assert_rows(counters_df, simulate_blacklist_counts(clicks, 20).items())


def test_bans_all_users_sharing_counter_key_when_batch_ends_mid_interval(
    spark, tmp_path
):
    clicks = [(0, "b_c", "a"), (1, "c", "a_b"), (5, "b_c", "x")]
    landing = LandingZone(tmp_path)
    records = make_ad_log((click[0], ad_line(*click)) for click in clicks)
    for batch in (records[:1], records[1:]):
        landing.deliver(AD_LOG, batch)
    counters_df = stream_counter_blacklist(
        spark, landing.path, threshold=2, feed=ONE_FILE_AT_A_TIME
    )
    assert_rows(counters_df, [("2025-03-10_a_b_c", 2)])


def test_out_of_order_backlog_backdates_ban_and_revokes_later_clicks(spark, tmp_path):
    clicks = [(0, "1"), (5, "1"), (10, "2"), (15, "3"), (20, "3"), (25, "4")]
    landing = LandingZone(tmp_path)
    records = make_ad_log((second, ad_line(second, "7", ad)) for second, ad in clicks)
    for batch in (records[2:], records[:2]):
        landing.deliver(AD_LOG, batch)
    dashboard = CleanAdDashboard(spark, threshold=2)
    continuous_config = StreamConfig(batch_seconds=1, max_per_batch=1)
    (query,) = dashboard.start(
        continuous_config.open(spark, landing.path), continuous_config
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        dashboard.result().select("ad_id", "click_count", "rank"), [("1", 2, 1)]
    )
    assert_rows(dashboard.revoked.read().select("log_offset"), [(2,), (3,), (4,)])
    assert_rows(dashboard.rule.blacklist.read(), [("7", at(10))])
    assert_rows(
        dashboard.rule.counters.read().select("ad_id", "click_count"), [("1", 2)]
    )
