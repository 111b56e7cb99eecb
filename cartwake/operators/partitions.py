"""Size shuffles by row count, so the data each task sorts or aggregates does not grow with the input.

Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition count. Click data
compresses so well that such a partition takes many times its compressed size in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cartwake.functions.columns import ColumnOrName

TASK_ROWS_SETTING = "spark.cartwake.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Rows needed to justify an extra task on an otherwise idle core.
_MIN_ROWS_PER_TASK = 25_000


def task_count(spark: SparkSession, row_count: int, load_factor: int = 1) -> int:
    """Return the number of tasks needed for ``row_count`` rows.

    ``load_factor`` multiplies the per-task row limit, for tasks that stream rows without buffering them.
    """
    max_rows_per_task = load_factor * int(
        spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return max(1, usable_cores, math.ceil(row_count / max_rows_per_task))


def repartition_by_keys(
    df: DataFrame, *keys: ColumnOrName, row_count: int
) -> DataFrame:
    """Repartition by key, sized for about ``row_count`` rows. Windows and aggregations on ``keys`` reuse the shuffle."""
    # Use at least two partitions. With one, Spark would skip later shuffles and run everything downstream in one task.
    return df.repartition(max(2, task_count(df.sparkSession, row_count)), *keys)
