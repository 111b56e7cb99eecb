"""Console sink that prints reports to standard output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_lines(report: DataFrame, *sort_cols: str) -> None:
    """Print the ``line`` column of a final report, sorted by ``sort_cols``. Intended for small results only."""
    for row in (
        report.coalesce(1)
        .sortWithinPartitions(*sort_cols, "line")
        .select("line")
        .toLocalIterator()
    ):
        print(row.line)
