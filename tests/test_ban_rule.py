"""Compare the jobs' closed-form ban computation with a batch-by-batch reference implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from cartwake.operators.skew import HOT_ROWS_SETTING
from cartwake.plans.ads.bans import SWEEP_THRESHOLDS, ban_threshold_sweep
from cartwake.sources.schemas import (
    AD_LOG,
    BLACKLIST,
    BLACKLIST_EDITS,
    STORED_USER_COUNTS,
)
from cartwake.streaming.blacklist import (
    stream_ad_blacklist,
    stream_blacklist_filter,
    stream_counter_blacklist,
)
from cartwake.streaming.pardons import EditableBlacklist, stream_blacklist_pardons
from cartwake.streaming.rebuilding import blacklist_snapshot
from tests.deliveries import ONE_FILE_AT_A_TIME, LandingZone, cut, run_with_restarts
from tests.support import (
    DAY,
    ad_line,
    make_ad_log,
    assert_rows,
    at,
    query_rows,
    write_source,
)


class BanRuleReplay:
    """Replay clicks batch by batch to compute the expected bans, counters and accepted records."""

    def __init__(
        self,
        clicks: list[tuple],
        threshold: int,
        banned: Iterable[str] = (),
        counters: Mapping[str, int] | None = None,
    ) -> None:
        self.banned = set(banned)
        self.counters = Counter(counters)
        self.accepted = []
        for _, batch in groupby(clicks, key=lambda click: click[0]):
            allowed = [
                (user, key, record)
                for _, user, key, *record in batch
                if user not in self.banned
            ]
            self.accepted += [tuple(record) for _, _, record in allowed]
            self.counters.update(key for _, key, _ in allowed)
            self.banned |= {
                user for user, key, _ in allowed if self.counters[key] >= threshold
            }


@pytest.fixture(scope="module")
def clicks(medium_source):
    columns = "batch, user_id, concat_ws('_', event_day, ad_id, user_id), log_partition, log_offset"
    return query_rows(medium_source, f"SELECT {columns} FROM ad_clicks")


@pytest.fixture(scope="module")
def listed(medium_source):
    return [user for (user,) in query_rows(medium_source, "FROM ad_blacklist")]


def test_accepted_clicks_match_replay(spark, medium_source, clicks, listed, configure):
    configure(HOT_ROWS_SETTING, 150)
    replay = BanRuleReplay(clicks, 100, listed)
    assert len(replay.banned) > len(listed)
    assert_rows(
        stream_blacklist_filter(spark, medium_source).select(
            "log_partition", "log_offset"
        ),
        replay.accepted,
    )


def test_counters_include_stored_counts(spark, medium_source, clicks, listed):
    replay = BanRuleReplay(
        clicks, 100, listed, dict(query_rows(medium_source, "FROM stored_user_counts"))
    )
    assert_rows(stream_counter_blacklist(spark, medium_source), replay.counters.items())


def test_threshold_sweep_matches_replay(spark, medium_source, clicks):
    replays = {
        threshold: BanRuleReplay(clicks, threshold) for threshold in SWEEP_THRESHOLDS
    }
    expected = [
        (
            threshold,
            len(replay.banned),
            len(clicks) - len(replay.accepted),
            len(replay.accepted),
        )
        for threshold, replay in replays.items()
    ]
    assert_rows(ban_threshold_sweep(spark, medium_source), expected)


def test_stored_count_triggers_ban_only_when_incremented(spark, tmp_path):
    log = make_ad_log(
        (second, ad_line(second, "7", ad))
        for second, ad in [(0, "1"), (10, "2"), (14.999, "1"), (15, "1")]
    )
    stored_counts = [{"counter_key": "2025-03-10_2_7", "click_count": 500}]
    counters = stream_counter_blacklist(
        spark, write_source(tmp_path, ads_log=log, stored_user_counts=stored_counts)
    )
    assert_rows(counters, [("2025-03-10_1_7", 2), ("2025-03-10_2_7", 501)])


def test_clicks_and_counters_match_replay_when_log_arrives_by_partition(
    spark, tmp_path, medium_source, clicks, listed
):
    tables = {
        table.name: pq.read_table(f"{medium_source}/{table.name}.parquet").to_pylist()
        for table in (AD_LOG, BLACKLIST, STORED_USER_COUNTS)
    }
    landing = LandingZone(tmp_path / "landing", **tables)
    store = str(tmp_path / "store")
    for parity in (0, 1):
        landing.deliver(
            AD_LOG,
            [
                record
                for record in tables[AD_LOG.name]
                if record["log_partition"] % 2 == parity
            ],
        )
        accepted = stream_blacklist_filter(spark, landing.path, store)
        counters = stream_counter_blacklist(spark, landing.path, store)
    assert_rows(
        accepted.select("log_partition", "log_offset"),
        BanRuleReplay(clicks, 100, listed).accepted,
    )
    stored_counts = dict(query_rows(medium_source, "FROM stored_user_counts"))
    assert_rows(
        counters, BanRuleReplay(clicks, 100, listed, stored_counts).counters.items()
    )


def test_snapshot_reads_store_without_modifying_it(spark, tmp_path):
    log = make_ad_log(
        (second, ad_line(second, user))
        for second, user in [(DAY - 1, "early"), (DAY, "late")]
    )
    source = write_source(
        tmp_path / "source", ads_log=log, ad_blacklist=[{"user_id": "listed"}]
    )
    store = tmp_path / "store"
    with pytest.raises(FileNotFoundError):
        blacklist_snapshot(spark, source, str(store))
    stream_ad_blacklist(spark, source, str(store), threshold=1)
    files_before = set(store.rglob("*"))
    assert_rows(
        blacklist_snapshot(spark, source, str(store)),
        [("listed",), ("early",), ("late",)],
    )
    assert_rows(
        blacklist_snapshot(spark, source, str(store), "2025-03-11"),
        [("listed",), ("early",)],
    )
    assert set(store.rglob("*")) == files_before


def replay_with_edits(source: str, threshold: int) -> list[tuple]:
    """Replay clicks and blacklist edits batch by batch.

    Return each user's final ban status and counts of accepted clicks, dropped clicks, automatic bans and pardons.
    """
    banned = {user for (user,) in query_rows(source, "FROM ad_blacklist")}
    edits_by_batch = defaultdict(list)
    clicks_by_batch = defaultdict(list)
    counts = Counter()
    valid_edits_sql = (
        "FROM blacklist_edits WHERE user_id IS NOT NULL AND banned IS NOT NULL"
    )
    for edited_at_ms, _, user, is_ban in query_rows(
        source,
        f"SELECT epoch_ms(edited_at), edit_id, user_id, banned {valid_edits_sql}",
    ):
        edits_by_batch[edited_at_ms // 5000].append((user, is_ban))
    for batch, *key in query_rows(
        source, "SELECT batch, user_id, event_day, ad_id FROM ad_clicks"
    ):
        clicks_by_batch[batch].append(tuple(key))
    totals = defaultdict(Counter, {user: Counter() for user in banned})
    for batch in sorted(edits_by_batch.keys() | clicks_by_batch.keys()):
        for user, is_ban in edits_by_batch[batch]:
            totals[user]["pardons"] += user in banned and not is_ban
            (banned.add if is_ban else banned.discard)(user)
        for user, _, _ in clicks_by_batch[batch]:
            totals[user]["dropped" if user in banned else "accepted"] += 1
        counts.update(
            accepted := [key for key in clicks_by_batch[batch] if key[0] not in banned]
        )
        for user in {key[0] for key in accepted if counts[key] >= threshold}:
            totals[user]["bans"] += 1
            banned.add(user)
    metrics = "accepted", "dropped", "bans", "pardons"
    return [
        (user, user in banned, *(user_totals[metric] for metric in metrics))
        for user, user_totals in totals.items()
    ]


def test_pardons_match_replay_on_sample_data(spark, medium_source):
    expected = replay_with_edits(medium_source, 100)
    assert any(ban_count > 1 for *_, ban_count, _ in expected)
    assert_rows(stream_blacklist_pardons(spark, medium_source), expected)


def test_pardons_match_replay_with_out_of_order_data_and_crashes(
    spark, tmp_path, large_scale, crashed_tables
):
    rng = random.Random(0)
    users = ["robot"] * 6 + [*"abcdefgh", ""]
    timestamps = [step / 2 for step in range(200)] + [4.999, 9.999]
    lines = [
        ad_line(rng.choice([0, DAY]), rng.choice(users), rng.choice("112"))
        for _ in range(400)
    ]
    records = make_ad_log((rng.choice(timestamps), line) for line in [*lines, None])
    edits = [
        {
            "edit_id": edit_id,
            "user_id": rng.choice([*users, "idle", None]),
            "edited_at": at(rng.choice(timestamps[::3])),
        }
        | {"banned": rng.choice([False] * 4 + [True] * 2 + [None])}
        for edit_id in rng.sample(range(150), 150)
    ]
    blacklist = [{"user_id": user} for user in ("a", "idle", "absent")]
    landing = LandingZone(tmp_path / "landing", ad_blacklist=blacklist)
    store = str(tmp_path / "store")
    for log_chunk, edit_chunk in zip(cut(records, 3), cut(edits, 3)):
        landing.deliver(AD_LOG, log_chunk)
        landing.deliver(BLACKLIST_EDITS, edit_chunk)
    result = run_with_restarts(
        lambda: stream_blacklist_pardons(
            spark, landing.path, store=store, threshold=4, feed=ONE_FILE_AT_A_TIME
        )
    )
    full_source = write_source(
        tmp_path / "whole",
        ads_log=records,
        blacklist_edits=edits,
        ad_blacklist=blacklist,
    )
    assert crashed_tables
    assert_rows(result, replay_with_edits(full_source, 4))
    stream = EditableBlacklist(spark, store)
    assert stream.quarantine.read().count() == 1
    assert stream.rejected_edits.read().count() == sum(
        None in edit.values() for edit in edits
    )
