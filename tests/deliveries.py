"""Helpers for feeding input files to streaming tests incrementally."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cartwake.sources.feeds import StreamConfig
from cartwake.sources.schemas import ACTIONS, AD_LOG, BLACKLIST_EDITS, TableSpec
from tests.support import TABLES, to_arrow

ONE_FILE_AT_A_TIME = StreamConfig(follow=False, max_per_batch=1)


class LandingZone:
    """A test source whose ad log, actions and blacklist edits are directories that receive new Parquet files."""

    def __init__(self, folder: Path, **static_tables: list[dict]) -> None:
        self.path = str(folder)
        self.deliveries = 0
        for table in (AD_LOG, ACTIONS, BLACKLIST_EDITS):
            (folder / f"{table.name}.parquet").mkdir(parents=True)
        for table in TABLES:
            if table not in (AD_LOG, ACTIONS, BLACKLIST_EDITS):
                pq.write_table(
                    to_arrow(table, static_tables.get(table.name, [])),
                    folder / f"{table.name}.parquet",
                )

    def deliver(self, table: TableSpec, rows: list[dict]) -> None:
        self.deliveries += 1
        staging_path = f"{self.path}/draft"
        pq.write_table(to_arrow(table, rows), staging_path)
        os.utime(staging_path, (time.time(), time.time() - 1000 + self.deliveries))
        os.rename(
            staging_path,
            f"{self.path}/{table.name}.parquet/part-{self.deliveries}.parquet",
        )


def cut(rows: list[dict], parts: int) -> list[list[dict]]:
    return [
        rows[len(rows) * part // parts : len(rows) * (part + 1) // parts]
        for part in range(parts)
    ]


def run_with_restarts(run_job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job to completion, restarting it after each injected failure."""
    while True:
        try:
            return run_job()
        except StreamingQueryException as error:
            assert "made up for the test" in str(error)
