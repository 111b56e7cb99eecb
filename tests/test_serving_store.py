"""Test restoring, dumping and mirroring the serving store, backed by a folder or a fake Redis client."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from cartwake.plans.serving.backup import (
    QUARANTINE_TABLE,
    build_ban_entries,
    dump_serving_store,
    read_bans,
    restore_serving_store,
)
from cartwake.sinks.keyvalue import RedisStore
from cartwake.sinks.targets import FolderTarget
from cartwake.sources.schemas import (
    AD_LOG,
    BLACKLIST,
    STORED_CITY_COUNTS,
    STORED_TOP_ADS,
    STORED_USER_COUNTS,
)
from cartwake.sources.tables import read_table
from cartwake.streaming.blacklist import stream_counter_blacklist
from cartwake.streaming.pardons import stream_blacklist_pardons
from cartwake.streaming.totals import stream_area_top_ads, stream_city_ad_clicks
from tests.deliveries import LandingZone
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    ad_line,
    make_ad_log,
    assert_rows,
    at,
    to_sorted_tuples,
    make_df,
    write_source,
)


@pytest.fixture
def redis(spark, tmp_path, monkeypatch) -> RedisStore:
    """Route every Redis URL to a store whose fake client logs writes to a file and replays them to serve reads."""
    command_log = tmp_path / "commands"
    command_log.touch()

    class FakeRedisClient:
        def __enter__(self):
            self.queued, self.stored = [], {}
            for is_upsert, key, field, value in map(
                json.loads, command_log.read_text().split("\n")[:-1]
            ):
                self.stored.setdefault(key, {})[field] = value
                if not is_upsert:
                    del self.stored[key][field]
            return self

        def __exit__(self, *exc_info):
            assert not self.queued

        def pipeline(self, transaction):
            return self

        def hset(self, key, field, value=None):
            self.queued.append((True, key, field, value))

        def hdel(self, key, field):
            self.queued.append((False, key, field, None))

        sadd, srem = hset, hdel

        def execute(self):
            with command_log.open("ab", buffering=0) as file:
                file.write(
                    "".join(
                        json.dumps(command) + "\n" for command in self.queued
                    ).encode()
                )
            self.queued = []

        def scan_iter(self, pattern, count):
            return [
                key for key in self.stored if key.startswith(pattern.removesuffix("*"))
            ]

        def type(self, key):
            return "set" if None in self.stored[key].values() else "hash"

        def sscan_iter(self, key, count):
            return iter([*self.stored[key]] * 2)

        def hscan_iter(self, key, count):
            return iter(self.stored[key].items())

    store = RedisStore(spark, FakeRedisClient, commands_per_trip=3)
    monkeypatch.setattr(RedisStore, "at", lambda spark, url: store)
    return store


@pytest.mark.parametrize("address", ["{folder}/store", "redis://example.invalid"])
def test_restore_and_dump_round_trip(spark, tmp_path, redis, address):
    source = write_source(tmp_path / "source", **generate_edge_case_tables())
    store = address.format(folder=tmp_path)
    first_result, second_result = (
        to_sorted_tuples(restore_serving_store(spark, source, store, str(tmp_path)))
        for _ in range(2)
    )
    quarantined_rows = to_sorted_tuples(
        FolderTarget(spark, str(tmp_path)).read(QUARANTINE_TABLE)
    )
    assert first_result == second_result and [key for key, *_ in quarantined_rows] == [
        "2025-03-10"
    ]
    dump_path = str(tmp_path / "dump")
    for _ in range(2):
        assert_rows(dump_serving_store(spark, store, dump_path), first_result)
    for table in (BLACKLIST, STORED_USER_COUNTS, STORED_CITY_COUNTS, STORED_TOP_ADS):
        assert_rows(
            read_table(spark, dump_path, table),
            set(to_sorted_tuples(read_table(spark, source, table)))
            - set(quarantined_rows),
        )
    assert len(list(Path(dump_path).iterdir())) == 4
    with pytest.raises(FileExistsError):
        dump_serving_store(spark, str(tmp_path / "an empty store"), dump_path)


def test_streams_mirror_initial_state_and_updates_to_redis_keys(
    spark, tmp_path, redis, configure
):
    configure("spark.cartwake.redis.url", "redis://example.invalid")
    source = write_source(
        tmp_path / "source",
        ads_log=make_ad_log([(0, ad_line(0, "7", "3"))]),
        ad_blacklist=[{"user_id": "listed"}, {"user_id": "pardoned"}],
        blacklist_edits=[
            {"edit_id": 1, "user_id": "pardoned", "edited_at": at(0), "banned": False}
        ],
        stored_user_counts=[{"counter_key": "2025-03-10_3_7", "click_count": 99}],
        stored_city_counts=[{"counter_key": "old", "click_count": 5}],
    )
    for run_stream in (
        stream_counter_blacklist,
        stream_city_ad_clicks,
        stream_area_top_ads,
        stream_blacklist_pardons,
    ):
        run_stream(spark, source)
    expected = [
        ("blacklist", "set", "7", None),
        ("blacklist", "set", "listed", None),
        ("date:adv:userid:click", "hash", "2025-03-10_3_7", "100"),
        ("date:area:city:ads", "hash", "2025-03-10_north_ash_3", "1"),
        ("date:area:city:ads", "hash", "old", "5"),
        ("top3_ads_per_day:2025-03-10", "hash", "north", '{"3":1}'),
    ]
    assert_rows(redis.entries([""]), expected)


def test_stream_applies_blacklist_edits_made_directly_in_redis(
    spark, tmp_path, redis, configure
):
    configure("spark.cartwake.redis.url", "redis://example.invalid")
    landing_zone = LandingZone(tmp_path / "landing", ad_blacklist=[{"user_id": "a"}])
    store = str(tmp_path / "store")
    records = make_ad_log(
        (second, ad_line(second, user)) for second in (0, 10, 15) for user in "ab"
    )
    landing_zone.deliver(AD_LOG, records[:2])
    stream_blacklist_pardons(spark, landing_zone.path, store=store, watch_mirror=True)
    redis.remove(build_ban_entries(make_df(spark, "user_id string", [("a",)])))
    redis.put(build_ban_entries(make_df(spark, "user_id string", [("b",)])))
    landing_zone.deliver(AD_LOG, records[2:])
    result_df = stream_blacklist_pardons(
        spark, landing_zone.path, store=store, watch_mirror=True
    )
    assert_rows(result_df, [("a", False, 1, 2, 0, 1), ("b", True, 2, 1, 0, 0)])
    assert_rows(read_bans(redis), [("b",)])
