from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from cartwake.operators.skew import HOT_ROWS_SETTING
from cartwake.session import build_session
from cartwake.sinks.batch_tables import AppendTable
from cartwake.workspace import HOME_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # With isolation enabled, each streaming query's cloned session would recompile all generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        HOME_SETTING: str(tmp_path_factory.mktemp("home")),
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("cartwake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_source(samples: str) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_source(samples: str) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def finished_checks() -> dict[str, Future]:
    return {}


@pytest.fixture
def check_job(
    request: pytest.FixtureRequest, finished_checks: dict[str, Future], name: str
) -> Callable:
    """Run ``check(name)`` for a test that is parametrized by job name.

    On small data, run time is dominated by single-threaded query planning. The first test case therefore runs the
    checks for all selected cases concurrently, and each case then reports its own result.
    """

    def run_check(check: Callable[[str], None]) -> None:
        if request.node.nodeid not in finished_checks:
            cases = [
                case
                for case in request.session.items
                if getattr(case, "function", None) is request.function
            ]
            with ThreadPoolExecutor(min(6, os.cpu_count() or 1)) as pool:
                for case in cases:
                    finished_checks[case.nodeid] = pool.submit(
                        check, case.callspec.params["name"]
                    )
        finished_checks[request.node.nodeid].result()

    return run_check


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def large_scale(
    configure: Callable[[str, object], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force large-scale code paths on small data: a 12-row hot key threshold and no automatic broadcast joins."""
    configure(HOT_ROWS_SETTING, 12)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("cartwake.sinks.batch_tables.BYTES_PER_PROBE", 1)


@pytest.fixture
def crashed_tables(monkeypatch: pytest.MonkeyPatch) -> set[str]:
    """Inject one failure per table right after it writes batch 1. Return a set that tracks the failed tables' paths."""
    original_write = AppendTable._write
    crashed_paths = set()

    def write_then_crash(table, df, first_batch_id, last_batch_id):
        folder = original_write(table, df, first_batch_id, last_batch_id)
        if last_batch_id == 1 and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise OSError("a crash made up for the test")
        return folder

    monkeypatch.setattr(AppendTable, "_write", write_then_crash)
    return crashed_paths
