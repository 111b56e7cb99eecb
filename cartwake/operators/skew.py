"""Data skew handling: detect keys with too many rows for one task and distribute their work."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from cartwake.operators.partitions import task_count
from cartwake.session import get_shuffle_partitions

HOT_ROWS_SETTING = "spark.cartwake.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# The hot key threshold scales with the input so that at most this many keys reach it. Any other key then holds less
# than 1 / MAX_LISTED_KEYS of the rows, which is about what a normal task reads in a job of that size.
MAX_LISTED_KEYS = 20_000

# Expected sample size for a key exactly at the threshold. 400 rows estimate its count to within about 5%.
_SAMPLE_ROWS_AT_THRESHOLD = 400
_TASKS_PER_THRESHOLD = 4
# The streamed side of a hash join is not buffered, and fewer tasks make partial aggregation more effective.
_STREAMING_LOAD_FACTOR = 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns. They only affect partitioning, never results.

    ``spread`` maps each hot key's hash to the number of tasks it needs. ``tasks`` is the number needed for all of them.
    """

    columns: tuple[str, ...]
    spread: Mapping[int, int] = field(default_factory=dict)
    tasks: int = 1

    def __bool__(self) -> bool:
        return bool(self.spread)

    def renamed(self, *columns: str) -> HotKeys:
        """Return the same hot keys under different column names. The column types must match."""
        return replace(self, columns=columns)

    def suspected(self) -> Column:
        """Return a predicate for rows whose key hash matches that of a hot key."""
        return self._is_one_of(self.spread)

    def salts(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        tiers = [
            when(
                self._is_one_of(
                    key for key, num_tasks in self.spread.items() if num_tasks == tier
                ),
                tier,
            )
            for tier in sorted(set(self.spread.values()))
        ]
        return coalesce(*tiers, lit(1))

    def _is_one_of(self, hashes: Iterable[int]) -> Column:
        return expr(
            f"{_key_hash(self.columns)} IN ({', '.join(f'{value}L' for value in hashes)})"
        )


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in columns) or 0})"


def find_hot_keys(
    rows: DataFrame, *columns: str, row_count: int | None = None
) -> HotKeys:
    """Detect hot keys by sampling the key columns in a single pass.

    With no columns, all rows share one key. The scan is skipped if ``row_count`` is below the hot key threshold.
    """
    threshold = get_hot_key_threshold(rows.sparkSession)
    if row_count is not None and row_count < threshold:
        return HotKeys(columns)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    grouped_sample = (
        rows.select(*columns).sample(fraction=fraction, seed=0).groupBy(*columns)
    )
    return hot_keys_from_counts(
        grouped_sample.agg((count("*") / fraction).alias("_rows")), columns, "_rows"
    )


def hot_keys_from_counts(
    counts: DataFrame, columns: Sequence[str], size: str
) -> HotKeys:
    """Detect hot keys from a table of per-key row counts, given in the column named by ``size``."""
    threshold = get_hot_key_threshold(counts.sparkSession)
    top_keys = (
        counts.where(col(size) >= threshold).orderBy(desc(size)).limit(MAX_LISTED_KEYS)
    )
    key_counts = dict(top_keys.select(expr(_key_hash(columns)), size).collect())
    threshold = max(threshold, sum(key_counts.values()) / MAX_LISTED_KEYS)
    tasks_by_key = {
        key: math.ceil(n * _TASKS_PER_THRESHOLD / threshold)
        for key, n in key_counts.items()
        if n >= threshold
    }
    max_tasks = get_shuffle_partitions(counts.sparkSession)
    # Round up to powers of two to limit the number of tiers, and therefore the set lookups per row.
    salts_by_key = {
        key: min(2 ** math.ceil(math.log2(num_tasks)), max_tasks)
        for key, num_tasks in tasks_by_key.items()
    }
    min_tasks = task_count(
        counts.sparkSession, math.ceil(sum(key_counts[key] for key in tasks_by_key))
    )
    return HotKeys(
        tuple(columns),
        salts_by_key,
        max(min(sum(tasks_by_key.values()), max_tasks), min_tasks),
    )


def _deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are safe to partition by. Floating-point sums can change when a task is retried."""
    return [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]


def salted_join(
    facts: DataFrame, table: DataFrame, hot: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a table with few rows per key, using ``hot.columns`` as the join keys.

    Fact rows with a hot key are salted across many tasks, and only the table rows for those keys are replicated. The
    salt is a hash of the fact row, so partitioning is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be {how}")
    join_keys = list(hot.columns)
    if not hot:
        return facts.join(table, join_keys, how)
    _require_matching_key_types(facts, table, hot)
    return (
        _add_salt(facts, hot)
        .join(_replicate_per_salt(table, hot), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def shuffled_join(
    facts: DataFrame, table: DataFrame, hot: HotKeys, row_count: int
) -> DataFrame:
    """Run an inner :func:`salted_join` where both sides grow with the input, up to about ``row_count`` rows.

    Neither side is broadcast, since that would route it through the driver. The task count scales with ``row_count``.
    """
    _require_matching_key_types(facts, table, hot)
    num_partitions = task_count(facts.sparkSession, row_count)
    return _join_on_salt(
        _add_salt(facts, hot).repartition(num_partitions, *hot.columns, "_salt"),
        table,
        hot,
        num_partitions,
    )


@contextmanager
def repeated_join(
    facts: DataFrame, hot: HotKeys, row_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins ``facts`` to a given table, like :func:`shuffled_join`.

    The facts are shuffled once and persisted to disk until the context exits, so each join only shuffles the table.
    """
    num_partitions = task_count(facts.sparkSession, row_count, _STREAMING_LOAD_FACTOR)
    salted_facts = (
        _add_salt(facts, hot)
        .repartition(num_partitions, *hot.columns, "_salt")
        .persist(StorageLevel.DISK_ONLY)
    )

    def join(table: DataFrame) -> DataFrame:
        _require_matching_key_types(facts, table, hot)
        return _join_on_salt(salted_facts, table, hot, num_partitions)

    try:
        # Populate the cache first: the planner only uses its partitioning once it is materialized.
        salted_facts.count()
        yield join
    finally:
        salted_facts.unpersist()


def _require_matching_key_types(
    facts: DataFrame, table: DataFrame, hot: HotKeys
) -> None:
    if hot and facts.select(*hot.columns).dtypes != table.select(*hot.columns).dtypes:
        raise TypeError(
            f"{', '.join(hot.columns)} must have the same type on both sides to hash alike"
        )


def _add_salt(facts: DataFrame, hot: HotKeys) -> DataFrame:
    return facts.withColumn(
        "_salt", pmod(F.hash(*_deterministic_columns(facts)), hot.salts())
    )


def _replicate_per_salt(table: DataFrame, hot: HotKeys) -> DataFrame:
    return table.withColumn("_salt", explode(sequence(lit(0), hot.salts() - 1)))


def _join_on_salt(
    dealt: DataFrame, table: DataFrame, hot: HotKeys, num_partitions: int
) -> DataFrame:
    join_keys = [*hot.columns, "_salt"]
    return dealt.join(
        _replicate_per_salt(table, hot)
        .repartition(num_partitions, *join_keys)
        .hint("shuffle_hash"),
        join_keys,
    ).drop("_salt")


def with_group_totals(
    rows: DataFrame, key: str, *totals: Column, row_count: int | None = None
) -> DataFrame:
    """Add per-group aggregates to each row, like a window but safe for skewed groups. Scans ``rows`` three times."""
    joined = salted_join(
        rows,
        rows.groupBy(key).agg(*totals),
        find_hot_keys(rows, key, row_count=row_count),
    )
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def collapse_hot_duplicates(rows: DataFrame, hot: HotKeys, count_col: str) -> DataFrame:
    """Deduplicate hot-key rows, recording their count in ``count_col``. Other rows get 1 and are not shuffled."""
    unit_weighted = rows.withColumn(count_col, lit(1).cast("long"))
    if not hot:
        return unit_weighted
    collapsed = (
        rows.where(hot.suspected())
        .groupBy(*rows.columns)
        .agg(count("*").alias(count_col))
    )
    return unit_weighted.where(~hot.suspected()).union(collapsed)


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), numbering the copies from 1 in ``index_col``.

    Large repeat counts are split into chunks and generated across multiple tasks.
    """
    chunk_size = get_hot_key_threshold(rows.sparkSession)
    last_index = col(count_col).cast("long")
    chunks = rows.withColumn(
        "_first", explode(sequence(lit(1).cast("long"), last_index, lit(chunk_size)))
    )
    partitioned = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *_deterministic_columns(chunks)
    )
    indices = sequence("_first", least(col("_first") + (chunk_size - 1), last_index))
    return partitioned.withColumn(index_col, explode(indices)).drop("_first")
