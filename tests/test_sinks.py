"""Test output targets, batch tables and job side effects."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from cartwake.plans.categories.daily import DailyCategoryTable
from cartwake.plans.pages.dwell import page_avg_dwell
from cartwake.plans.serving.imports import import_stored_top_ads
from cartwake.plans.serving.restatement import restate_top_ads, open_restated_table
from cartwake.plans.warehouse.conforming import conform_actions
from cartwake.plans.warehouse.loading import WAREHOUSE_TABLES, load_warehouse_tables
from cartwake.plans.warehouse.mart import MART_TABLE, load_action_mart
from cartwake.plans.warehouse.report_run import RUNS_TABLE, warehouse_report_run
from cartwake.sinks import batch_tables
from cartwake.sinks.batch_tables import AppendTable, KeyedTable
from cartwake.sinks.targets import FolderTarget, JdbcTarget, open_target
from cartwake.sources.schemas import ACTIONS
from cartwake.sources.tables import SchemaError, read_actions, read_table
from cartwake.streaming.ingest import ClickIngest, stream_ingest
from cartwake.workspace import materialize, scratch_scope, get_shared_folder
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    DAY,
    make_action,
    ad_line,
    make_ad_log,
    assert_rows,
    click,
    make_table_df,
    to_sorted_tuples,
    make_df,
    write_source,
)

COUNTS_SCHEMA = "day date, name string, count long"


@pytest.fixture
def odd_source(tmp_path):
    return write_source(tmp_path / "source", **generate_edge_case_tables())


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@pytest.mark.parametrize(
    "address",
    ["{folder}", "database:reports_{id}", "jdbc:derby:memory:{id};create=true"],
)
def test_targets_append_and_replace(spark, tmp_path, address):
    target = open_target(spark, address.format(folder=tmp_path, id=uuid.uuid4().hex))
    first_df, second_df = (
        make_df(spark, "name string, clicks long", [row])
        for row in [("岚", 2**40), ("", None)]
    )
    target.append("report", first_df)
    target.append("report", second_df)
    assert_rows(target.read("report"), [("岚", 2**40), ("", None)])
    assert_rows(target.replace("report", second_df), [("", None)])
    target.append("report", second_df)
    assert_rows(target.read("report"), [("", None)] * 2)


def test_jdbc_append_uses_existing_table_column_names(spark):
    target = JdbcTarget(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    target.append(
        "report", make_df(spark, "categoryId string, clickCount long", [("1", 1)])
    )
    target.append(
        "report", make_df(spark, "category_id string, click_count long", [("2", 2)])
    )
    assert_rows(
        target.read("report").select("categoryId", "clickCount"), [("1", 1), ("2", 2)]
    )


def test_jdbc_options_are_read_from_session_config(spark, configure):
    # Dummy account used only for this test.
    configure("spark.cartwake.jdbc.user", "nobody")
    assert JdbcTarget(spark, "jdbc:example").options == {
        "user": "nobody",
        "url": "jdbc:example",
    }


def test_folder_target_ignores_incomplete_run(spark, tmp_path):
    target = FolderTarget(spark, str(tmp_path))
    target.replace("numbers", spark.range(2))
    (tmp_path / "numbers" / "run-00000002-0-whole").mkdir()
    assert target.read("numbers").count() == 2


def test_warehouse_load_is_lossless_and_idempotent(spark, odd_source, tmp_path):
    database = f"warehouse_{uuid.uuid4().hex}"
    location = tmp_path / "warehouse"
    # Simulate an interrupted load: data files exist, but the catalog table does not.
    read_actions(spark, odd_source).write.parquet(str(location / ACTIONS.name))
    profiles = [
        load_warehouse_tables(spark, odd_source, database, str(location), sort)
        for sort in (False, True)
    ]
    assert to_sorted_tuples(profiles[0]) == to_sorted_tuples(profiles[1])
    for table in WAREHOUSE_TABLES:
        assert_rows(
            read_table(spark, f"database:{database}", table),
            to_sorted_tuples(read_table(spark, odd_source, table)),
        )


def test_warehouse_load_writes_nothing_if_any_schema_is_invalid(spark, odd_source):
    Path(odd_source, "city_info.parquet").write_bytes(
        Path(odd_source, "user_info.parquet").read_bytes()
    )
    with pytest.raises(SchemaError, match="city_info"):
        load_warehouse_tables(spark, odd_source, "never_created")
    assert not spark.catalog.databaseExists("never_created")


def test_union_of_typed_and_quarantined_rows_equals_input(spark, odd_source, tmp_path):
    target = FolderTarget(spark, str(tmp_path / "output"))
    conform_actions(spark, odd_source, target.folder)
    union_df = target.read("typed_actions").unionByName(
        target.read("action_quarantine"), allowMissingColumns=True
    )
    assert_rows(
        union_df.select(*ACTIONS.schema.names),
        to_sorted_tuples(read_actions(spark, odd_source)),
    )


def test_dwell_report_quarantines_rejected_rows(spark, tmp_path):
    rows = [
        make_action(),
        make_action(None),
        make_action(action_time="soon"),
        make_action(None, date="1999-01-01"),
    ]
    page_avg_dwell(
        spark,
        write_source(tmp_path / "source", user_visit_action=rows),
        quarantine=str(tmp_path),
    )
    rejected_df = FolderTarget(spark, str(tmp_path)).read("action_quarantine")
    assert_rows(
        rejected_df.select("session_id", "reject_reason"),
        [(None, "no_session"), ("s", "bad_time")],
    )


def test_top_ads_import_quarantines_malformed_but_not_empty_entries(spark, tmp_path):
    entries = [
        ("top3_ads_per_day:2025-03-10", "a", "[]"),
        ("top3_ads_per_day:2025-03-10", "b", "{"),
        ("x", "c", "{}"),
    ]
    rows = [
        dict(zip(("store_key", "area", "top_ads_json"), entry)) for entry in entries
    ]
    import_stored_top_ads(
        spark, write_source(tmp_path / "source", stored_top_ads=rows), str(tmp_path)
    )
    rejected_df = FolderTarget(spark, str(tmp_path)).read("top_ads_quarantine")
    assert_rows(rejected_df, [(*entries[1], "bad_json"), (*entries[2], "bad_key")])


def test_daily_merge_updates_only_affected_days_and_is_idempotent(spark, tmp_path):
    first_df = make_table_df(
        spark, ACTIONS, [make_action(seconds=day * DAY, **click(7)) for day in (0, 1)]
    )
    second_df = make_table_df(
        spark, ACTIONS, [make_action(seconds=day * DAY, **click(7)) for day in (1, 2)]
    )
    DailyCategoryTable(spark, str(tmp_path)).merge(first_df, 0)
    daily_table = DailyCategoryTable(spark, str(tmp_path))
    daily_table.merge(second_df, 1)
    files_before_replay = list_parquet_files(tmp_path)
    daily_table.merge(second_df, 1)
    daily_table.merge(first_df, 0)
    assert list_parquet_files(tmp_path) == files_before_replay
    expected = [
        (date(2025, 3, day), "7", clicks, 0, 0)
        for day, clicks in [(10, 1), (11, 2), (12, 1)]
    ]
    assert_rows(daily_table.read(), expected)
    assert_rows(daily_table.table.changes(1), expected[1:])
    with pytest.raises(ValueError, match="delivery 2 is next"):
        daily_table.merge(second_df, 3)


def test_restatement_overwrites_only_affected_days(spark, tmp_path):
    store = str(tmp_path / "store")
    lines = [ad_line(0, "1"), ad_line(DAY, "2"), ad_line(2 * DAY, "3")]
    restate_top_ads(
        spark,
        write_source(
            tmp_path / "all", ads_log=make_ad_log((0, line) for line in lines)
        ),
        store,
    )
    partial_log = make_ad_log((0, line) for line in lines[1:])
    updated_source = write_source(
        tmp_path / "later", ads_log=partial_log, ad_blacklist=[{"user_id": "2"}]
    )
    expected = [(date(2025, 3, day), "north", '[{"1":1}]', 1) for day in (10, 12)]
    for _ in range(2):
        restate_top_ads(spark, updated_source, store)
        assert_rows(open_restated_table(spark, store).read(), expected)


def test_append_table_ignores_uncommitted_batch(spark, tmp_path):
    AppendTable(spark, str(tmp_path), "id long").append(spark.range(5), 0)
    next(tmp_path.rglob("_SUCCESS")).unlink()
    table = AppendTable(spark, str(tmp_path), "id long")
    table.append(spark.range(2), 0)
    table.append(spark.range(9), 0)
    assert (
        table.read().count()
        == AppendTable(spark, str(tmp_path), "id long").read().count()
        == 2
    )


def test_compaction_preserves_rows_and_enables_partition_pruning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr(batch_tables, "RETENTION_SECONDS", -1)

    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), COUNTS_SCHEMA, ["day", "name"], day="day"
        )

    def make_count_df(day: int):
        return make_df(spark, COUNTS_SCHEMA, [(date(2025, 3, day), "a", 1)])

    open_table().add(make_count_df(1), 0)
    previous_run_files = list_parquet_files(tmp_path)
    table = open_table()
    for batch_id in range(1, 8):
        table.add(make_count_df(1 + batch_id % 3), batch_id)
    table.upsert(make_count_df(4), 8, replacing=make_count_df(3))
    assert_rows(
        open_table().read(),
        [(date(2025, 3, day), "a", count) for day, count in [(1, 3), (2, 3), (4, 1)]],
    )
    assert sorted(folder.name.split("_")[1:3] for folder in tmp_path.iterdir()) == [
        ["0", "0"],
        ["0", "7"],
        ["8", "8"],
    ]
    assert [list_parquet_files(Path(folder)) for folder in table.unused_folders()] == [
        previous_run_files
    ]
    assert all(
        "_day=2025-03-02" in path
        for path in table.matching(make_count_df(2), before=8).inputFiles()
    )


def test_stream_rejects_existing_store_without_checkpoints(
    spark, small_source, tmp_path
):
    ingest = ClickIngest(spark, str(tmp_path))
    ingest.clicks.append(ingest.clicks.read(), 0)
    with pytest.raises(RuntimeError, match="no checkpoints"):
        stream_ingest(spark, small_source, str(tmp_path))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    outer_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_file = create_scratch_file()
    assert (
        outer_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        and outer_file.exists()
        and not scoped_file.exists()
    )


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def count_scanned_rows(df) -> int:
    """Run the query and return the total output rows of its Parquet scans. Adaptive execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_indexed_lookup_scan_stays_bounded_as_table_grows(
    spark, tmp_path, configure, monkeypatch
):
    keys_df = spark.range(0, 40_000, 1_000)
    scanned_counts = []
    for size in (20_000, 400_000):
        configure("spark.sql.adaptive.enabled", True)
        table = KeyedTable(
            spark, f"{tmp_path}/{size}", "id long, count long", ["id"], index=["id"]
        )
        table.upsert(spark.range(size).selectExpr("id", "id AS count"), 0)
        configure("spark.sql.adaptive.enabled", False)
        assert_rows(
            table.matching(keys_df),
            [(key, key) for key in range(0, min(size, 40_000), 1_000)],
        )
        scanned_counts.append(count_scanned_rows(table.matching(keys_df)))
    assert 0 < scanned_counts[1] < 2.5 * scanned_counts[0] < 20_000
    assert (
        table.matching(spark.range(batch_tables.MAX_PROBED_KEYS)).count()
        == batch_tables.MAX_PROBED_KEYS
    )
    monkeypatch.setattr(batch_tables, "MAX_PROBED_KEYS", 39)
    assert table.matching(keys_df).count() == 40


def test_bulk_lookup_scans_only_matching_time_range(spark, tmp_path, configure):
    def make_time_range_df(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "timestamp_seconds(id) AS time", "1 AS count"
        )

    table = KeyedTable(
        spark, str(tmp_path), "time timestamp, count long", ["time"], clock="time"
    )
    table.upsert(make_time_range_df(0, 100_000), 0)
    table.upsert(make_time_range_df(100_000, 103_000), 1)
    configure("spark.sql.adaptive.enabled", False)
    assert table.matching(make_time_range_df(100_500, 102_500)).count() == 2_000
    assert (
        count_scanned_rows(table.matching(make_time_range_df(100_500, 102_500)))
        <= 3_000
    )
    assert table.matching(make_time_range_df(0, 0)).count() == 0


@pytest.mark.parametrize("address", ["{folder}", "database:mart_{id}"])
def test_mart_load_partitions_by_day_and_is_idempotent(
    spark, odd_source, tmp_path, address
):
    target = address.format(folder=tmp_path / "mart", id=uuid.uuid4().hex)
    first_result = to_sorted_tuples(load_action_mart(spark, odd_source, target))
    assert to_sorted_tuples(load_action_mart(spark, odd_source, target)) == first_result
    mart_df = open_target(spark, target).read(MART_TABLE)
    assert mart_df.count() == len(first_result) and all(
        "/action_day=" in path for path in mart_df.inputFiles()
    )


def test_run_is_not_recorded_if_any_report_fails(
    spark, odd_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "cartwake.plans.warehouse.report_run.total_dwell",
        Mock(side_effect=OSError("made up")),
    )
    with pytest.raises(OSError, match="made up"):
        warehouse_report_run(
            spark,
            odd_source,
            f"shop_{uuid.uuid4().hex}",
            target=str(tmp_path / "reports"),
        )
    assert (tmp_path / "reports" / "report_flow").exists() and not (
        tmp_path / "reports" / RUNS_TABLE
    ).exists()
