"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def capture_materialized_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that collects the plan of every intermediate table subsequently written to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_plan_text(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def get_shuffle_partition_counts(plan: str, first_key: str) -> set[int]:
    """Return the partition counts of explicitly sized hash repartitions whose leading key is `first_key`."""
    pattern = (
        rf"Exchange hashpartitioning\({first_key}#[^()]*, (\d+)\), REPARTITION_BY_NUM"
    )
    return set(map(int, re.findall(pattern, plan)))
