"""Tests for the command-line interface."""

from __future__ import annotations

import subprocess
import sys
import uuid
from pathlib import Path

import pytest

import cartwake
from cartwake.cli import build_parser, get_job_options, run
from cartwake.jobs import get_all_jobs
from cartwake.plans.warehouse.report_run import RUNS_TABLE, warehouse_report_run
from cartwake.sources.feeds import StreamConfig
from cartwake.sources.schemas import ACTIONS
from cartwake.sources.tables import read_actions
from cartwake.workspace import HOME_SETTING


def options(*words: str) -> dict:
    return get_job_options(build_parser().parse_args(words))


def test_every_job_has_a_command_with_help(capsys):
    parser = build_parser()
    for args in [[], *([name] for name in get_all_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_streams_default_to_follow_mode_with_five_second_batches():
    job_options = options(
        "stream_ad_blacklist", "data", "--store", "state", "--threshold", "101"
    )
    assert job_options == {
        "store": "state",
        "threshold": 101,
        "feed": StreamConfig(follow=True, batch_seconds=5),
    }
    assert options("stream_ingest", "data", "--catch-up", "--channel", "lines")[
        "feed"
    ] == StreamConfig("lines", follow=False)


def test_options_are_parsed_as_job_parameter_types():
    assert options("ban_threshold_sweep", "data", "--thresholds", "3", "7") == {
        "thresholds": [3, 7]
    }
    assert options("top_ads_json", "data", "--as-list") == {"ads": 3, "as_list": True}
    assert options("product_rank", "data", "--damping", "0.5") == {"damping": 0.5}


def run_cli(*words: str) -> str:
    root = Path(cartwake.__file__).parent.parent
    command = [sys.executable, "-m", "cartwake", *words, "--master", "local[2]"]
    process = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=300
    )
    assert process.returncode == 0, process.stderr
    return process.stdout


def test_default_tables_persist_across_processes(
    spark, small_source, tmp_path, configure
):
    configure(HOME_SETTING, tmp_path)
    shop_db, reports_db = (f"{name}_{uuid.uuid4().hex}" for name in ("shop", "reports"))
    first_task_id = (
        warehouse_report_run(
            spark, small_source, shop_db, target=f"database:{reports_db}"
        )
        .first()
        .task_id
    )
    conf_args = (
        "--conf",
        f"{HOME_SETTING}={tmp_path}",
        "--conf",
        "spark.sql.shuffle.partitions=2",
    )
    stdout = run_cli(
        "page_flow_conversion",
        f"database:{shop_db}",
        "--settings",
        '{"targetPageFlow": "1,2"}',
        *conf_args,
    )
    action_count = read_actions(spark, small_source).count()
    assert f"{action_count} actions in range" in stdout and "1-2=" in stdout

    run_cli(
        "warehouse_report_run",
        small_source,
        "--database",
        shop_db,
        "--target",
        f"database:{reports_db}",
        *conf_args,
    )
    for table in (RUNS_TABLE, "report_categories"):
        spark.catalog.refreshTable(f"{reports_db}.{table}")
        task_ids = {
            row.task_id for row in spark.table(f"{reports_db}.{table}").collect()
        }
        assert len(task_ids) == 2 and first_task_id in task_ids
    (actions_path,) = tmp_path.rglob(ACTIONS.name)
    assert spark.read.parquet(str(actions_path)).count() == action_count
