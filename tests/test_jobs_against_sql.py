"""Compare job output with the equivalent reference SQL, for jobs that have it."""

from __future__ import annotations

import pytest

from cartwake.jobs import get_all_jobs
from cartwake.sql import load_statements
from tests.odd_data import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows, write_source

JOBS = get_all_jobs()
SQL_STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def odd_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="module")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


def assert_job_matches_sql(spark, source: str, job_name: str) -> None:
    assert_matches_sql(JOBS[job_name](spark, source), source, SQL_STATEMENTS[job_name])


@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_STATEMENTS.keys()))
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_source, check_job
):
    check_job(lambda name: assert_rows(JOBS[name](spark, empty_source), []))
