"""Parquet tables with exactly-once updates, keyed by batch id.

``foreachBatch`` may replay a batch after a failure. To keep writes idempotent, each batch writes only its changes to
its own folder, which becomes visible once complete, and batches that are already committed are skipped. Reading
``before`` a batch returns the same snapshot on every retry, which keeps a job's tables consistent with each other.
Consecutive small folders are compacted into one, so that a long-running stream reads few files. Each table supports
only one writer at a time.

A table used for lookups has an *index*: its rows are stored in small Parquet pages, sorted by a hash of the index
columns (the *slot*). A batch pushes the hashes it needs down to the scan, which then reads about one page per hash,
regardless of table size.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    forall,
    lit,
    row_number,
    shiftright,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from cartwake.folders import (
    list_entry_names,
    resolve_hadoop_path,
    is_complete,
    with_success_marker,
    size_in_bytes,
)
from cartwake.workspace import materialize

# Batch id reserved for a table's initial data. Streaming batch ids start at 0.
SEED_BATCH_ID = -1

FOLDERS_PER_MERGE = 16
MAX_BATCHES_PER_FOLDER = FOLDERS_PER_MERGE**3
# How long folders superseded by compaction are retained for readers that have already listed them.
RETENTION_SECONDS = 3_600

INDEX_PAGE_ROWS = 100
# A larger predicate fails to compile, so a batch with more keys falls back to scanning the days it touches.
MAX_PROBED_KEYS = 1_024
# With fewer table bytes than this per lookup key, an index lookup would read most pages anyway.
BYTES_PER_PROBE = 4_096

_FOLDER_NAME_PATTERN = re.compile(r"batches_(-?\d+)_(-?\d+)_[0-9a-f]+")


class _BatchFolder(NamedTuple):
    first: int
    last: int
    path: str

    @property
    def batches(self) -> int:
        return self.last - self.first + 1


def _build_slot_in_clause(slots: Sequence[int]) -> str:
    return f"_slot IN ({', '.join(map(str, slots))})"


def _build_slot_predicate(slots: Sequence[int]) -> str:
    """Build a balanced OR tree of short IN lists. Parquet pushdown reduces a list of over ten values to min/max."""
    if len(slots) <= 10:
        return _build_slot_in_clause(slots)
    mid = (len(slots) + 10) // 20 * 10
    return f"({_build_slot_predicate(slots[:mid])} OR {_build_slot_predicate(slots[mid:])})"


class AppendTable:
    """An append-only table written in batches.

    ``day`` is a date column used for partition pruning, and ``index`` lists the columns used for page skipping.
    ``clock`` is a timestamp column that mostly increases across batches, so lookups scan only the range they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str | None = None,
        index: Sequence[str] = (),
        clock: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.day = day
        self.index = list(index)
        self.clock = clock
        self._stored_schema = self.schema
        self._folders = self._find_folders()
        self._folder_bytes: dict[str, int] = {}
        self._written: set[str] = set()
        self._retired: list[tuple[float, str]] = []

    @property
    def next_batch(self) -> int:
        """The batch id that follows the latest committed batch."""
        return self._folders[-1].last + 1 if self._folders else 0

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, in which case replaying it is a no-op."""
        return bool(self._folders) and batch_id < self.next_batch

    def has_history(self, batch_id: int) -> bool:
        """Return whether any batch was committed before ``batch_id``."""
        return bool(self._before(batch_id))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Conform ``rows`` to the table schema and commit them as a batch."""
        self._commit(self._conform(rows, self.schema.names), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``, which must be the latest or next batch."""
        folders = self._before(before)
        return self._current(self._scan(folders), folders)

    def read_since(
        self, time: str, start_micros: int, before: int | None = None
    ) -> DataFrame:
        """Read rows whose ``time`` is at or after ``start_micros`` (epoch). ``day`` must be the date of ``time``."""
        start_time = datetime.fromtimestamp(0, timezone.utc) + timedelta(
            microseconds=start_micros
        )
        folders = self._before(before)
        stored = self._scan(folders, lambda day: day >= str(start_time.date()))
        return self._current(stored.where(col(time) >= lit(start_time)), folders)

    def matching(
        self,
        rows: DataFrame,
        on: Sequence[str] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Semi-join the table with ``rows`` on the join keys ``on``, which default to the index columns."""
        on = list(on or self.index)
        folders = self._before(before)
        lookup_keys = self._conform(rows, on).distinct()
        stored = self._scan_for(lookup_keys, folders)
        if self.clock in on:
            bounds = lookup_keys.agg(
                unix_micros(F.min(self.clock)), unix_micros(F.max(self.clock))
            ).first()
            stored = stored.where(
                col(self.clock).between(
                    *(timestamp_micros(lit(bound)) for bound in bounds)
                )
            )
        return self._current(stored.join(lookup_keys, on, "left_semi"), folders)

    def covering(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of :meth:`matching`, for callers that join the result anyway."""
        folders = self._before(before)
        if len(folders) > 1:
            return self.matching(rows, before=before)
        return self._current(
            self._scan_for(self._conform(rows, self.index), folders), folders
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``batch_id``, which must be the latest batch."""
        folders = self._own_folders(batch_id)
        return self._current(self._scan(folders), folders)

    def unused_folders(self) -> list[str]:
        """List superseded and partially written folders left by earlier batches, which their owner may delete."""
        unused = set(self._list_folders()) - set(self._folders)
        return sorted(folder.path for folder in unused if self.has(folder.last + 1))

    def _current(self, stored: DataFrame, folders: Sequence[_BatchFolder]) -> DataFrame:
        """Resolve the raw rows scanned from ``folders`` into the table's logical rows."""
        return stored.select(*self.schema.names)

    def _scan_for(
        self, wanted: DataFrame, folders: Sequence[_BatchFolder]
    ) -> DataFrame:
        """Scan, pruning days and pages that cannot match ``wanted``. Distinct days are few enough to collect."""
        prune_by_day = self.day in wanted.columns
        max_probes = self._probes_worth_making(wanted, folders)
        if not (prune_by_day or max_probes) or all(
            folder.last == SEED_BATCH_ID for folder in folders
        ):
            return self._scan(folders)
        day_col = col(self.day) if prune_by_day else lit(0)
        probes = (
            wanted.select(day_col, F.hash(*self.index)).distinct().take(max_probes + 1)
            if max_probes
            else []
        )
        use_index = max_probes > 0 and len(probes) <= max_probes
        days = list(
            {
                probe[0]
                for probe in (
                    probes if use_index else wanted.select(day_col).distinct().collect()
                )
            }
        )
        stored = self._scan(
            folders if days else [],
            set(map(str, days)).__contains__ if prune_by_day else None,
        )
        if use_index and probes:
            # The IN list filters rows quickly and the OR tree skips pages. Unindexed rows have a null slot.
            slots = sorted({slot for _, slot in probes})
            stored = stored.where(
                f"_slot IS NULL OR {_build_slot_in_clause(slots)} AND {_build_slot_predicate(slots)}"
            )
        return stored.where(day_col.isin(days))

    def _probes_worth_making(
        self, wanted: DataFrame, folders: Sequence[_BatchFolder]
    ) -> int:
        if not self.index or not set(self.index) <= set(wanted.columns):
            return 0
        cached = self._folder_bytes
        self._folder_bytes = sizes = {
            path: cached.get(path) or size_in_bytes(self.spark, path)
            for *_, path in folders
        }
        return min(MAX_PROBED_KEYS, sum(sizes.values()) // BYTES_PER_PROBE)

    def _conform(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return rows.select(
            *(col(name).cast(self.schema[name].dataType) for name in columns)
        )

    def _before(self, batch_id: int | None) -> list[_BatchFolder]:
        return [
            folder
            for folder in self._folders
            if batch_id is None or folder.last < batch_id
        ]

    def _own_folders(self, batch_id: int) -> list[_BatchFolder]:
        folders = [
            folder
            for folder in self._folders
            if folder.first == folder.last == batch_id
        ]
        if not folders:
            raise LookupError(f"{self.path} does not hold batch {batch_id} on its own")
        return folders

    def _list_folders(self) -> list[_BatchFolder]:
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch, list_entry_names(self.spark, self.path)
            ),
        )
        return [
            _BatchFolder(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _find_folders(self) -> list[_BatchFolder]:
        """Find the committed folders that cover each batch exactly once, preferring compacted folders."""
        active: list[_BatchFolder] = []
        for folder in sorted(
            self._list_folders(), key=lambda folder: (folder.first, -folder.last)
        ):
            if (not active or folder.first > active[-1].last) and is_complete(
                self.spark, folder.path
            ):
                active.append(folder)
        return active

    def _scan(
        self,
        folders: Sequence[_BatchFolder],
        day_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        schema = StructType([*self._stored_schema]).add("_slot", "integer")
        paths = []
        for folder in folders:
            if day_filter is None or folder.batches == 1:
                paths.append(folder.path)
            else:
                days = (
                    name[5:]
                    for name in list_entry_names(self.spark, folder.path)
                    if name.startswith("_day=")
                )
                paths += [
                    f"{folder.path}/_day={day}" for day in days if day_filter(day)
                ]
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _commit(self, rows: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            self._merge_small_folders()
            self._folders = [*self._folders, self._write(rows, batch_id, batch_id)]
            self._remove_retired_folders()

    def _write(self, rows: DataFrame, first: int, last: int) -> _BatchFolder:
        folder = _BatchFolder(
            first, last, f"{self.path}/batches_{first}_{last}_{uuid.uuid4().hex[:12]}"
        )
        partition_cols = ["_day"] if folder.batches > 1 and self.day else []
        rows = rows.drop("_slot").withColumns(
            {name: col(self.day) for name in partition_cols}
        )
        if self.index:
            # Cluster each slot range into one file, so that a lookup does not read a page from every file.
            rows = rows.withColumn("_slot", F.hash(*self.index)).withColumn(
                "_stretch", shiftright("_slot", 26)
            )
            rows = (
                rows.hint("rebalance", *partition_cols, "_stretch")
                .drop("_stretch")
                .sortWithinPartitions(*partition_cols, "_slot")
            )
        elif folder.batches > 1:
            rows = rows.hint("rebalance", *partition_cols)
            rows = (
                rows.sortWithinPartitions(*partition_cols, self.clock)
                if self.clock
                else rows
            )
        writer = rows.write.partitionBy(partition_cols)
        if self.index:
            writer = writer.option("parquet.page.row.count.limit", INDEX_PAGE_ROWS)
        with_success_marker(writer).parquet(folder.path)
        self._written.add(folder.path)
        return folder

    def _condense(
        self, stored: DataFrame, folders: Sequence[_BatchFolder]
    ) -> DataFrame:
        """Return the rows to retain when compacting ``folders``."""
        return stored

    def _merge_small_folders(self) -> None:
        """Compact the latest folders while they span equal batch counts. Each row is rewritten at most three times."""
        while (
            len(candidates := self._folders[-FOLDERS_PER_MERGE:]) == FOLDERS_PER_MERGE
        ):
            if (
                candidates[0].batches > candidates[-1].batches
                or candidates[-1].batches >= MAX_BATCHES_PER_FOLDER
            ):
                break
            compacted = self._write(
                self._condense(self._scan(candidates), candidates),
                candidates[0].first,
                candidates[-1].last,
            )
            self._folders = [*self._folders[:-FOLDERS_PER_MERGE], compacted]
            self._retired += [
                (time.monotonic(), folder.path)
                for folder in candidates
                if folder.path in self._written
            ]

    def _remove_retired_folders(self) -> None:
        """Delete expired folders written by this instance. Those from earlier runs stay on disk but are not read."""
        while (
            self._retired and time.monotonic() - self._retired[0][0] > RETENTION_SECONDS
        ):
            _, path = self._retired.pop(0)
            self._written.remove(path)
            file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)


class KeyedTable(AppendTable):
    """A merge-on-read table that keeps the latest row per ``key``. ``day`` and ``index`` must be key columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        day: str | None = None,
        index: Sequence[str] = (),
        clock: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, day, index, clock)
        self.key = list(key)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _batch long, _removed boolean"
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self.upsert(rows, batch_id)

    def upsert(
        self, rows: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, and write tombstones for keys in ``replacing`` that are absent from ``rows``."""
        changes = self._conform(rows, self.schema.names).withColumn(
            "_removed", lit(False)
        )
        if replacing is not None:
            deleted_keys = (
                self._conform(replacing, self.key)
                .distinct()
                .join(changes, self.key, "left_anti")
            )
            changes = changes.unionByName(
                deleted_keys.withColumn("_removed", lit(True)), allowMissingColumns=True
            )
        self._store(changes, batch_id)

    def add(self, deltas: DataFrame, batch_id: int, drop_zeros: bool = False) -> None:
        """Increment all non-key columns by ``deltas`` (one row per key) and upsert the new totals.

        With ``drop_zeros``, a key is deleted once all its totals return to zero.
        """
        if self.has(batch_id) or not self.has_history(batch_id):
            self.upsert(deltas, batch_id)
            return
        deltas = materialize(self._conform(deltas, self.schema.names))
        value_cols = [name for name in self.schema.names if name not in self.key]
        combined = self.matching(deltas, before=batch_id).union(deltas)
        totals = combined.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
        is_deleted = lit(drop_zeros) & forall(
            array(*value_cols), lambda total: total == 0
        )
        self._store(totals.withColumn("_removed", is_deleted), batch_id)

    def changed_groups(self, on: Sequence[str], batch_id: int) -> DataFrame:
        """Return all rows that match a row written by the latest batch on the key columns ``on``."""
        changes = self.changes(batch_id)
        return self.matching(changes, on) if self.has_history(batch_id) else changes

    def removals(self, batch_id: int) -> DataFrame:
        """Return the keys deleted by the latest batch."""
        return (
            self._scan(self._own_folders(batch_id)).where("_removed").select(*self.key)
        )

    def matching(
        self,
        rows: DataFrame,
        on: Sequence[str] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Semi-join the table with ``rows`` on the key columns ``on``, which default to the full key."""
        return super().matching(rows, on or self.key, before)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self._commit(changes.withColumn("_batch", lit(batch_id).cast("long")), batch_id)

    def _condense(
        self, stored: DataFrame, folders: Sequence[_BatchFolder]
    ) -> DataFrame:
        if len(folders) <= 1:
            return stored
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        return (
            stored.withColumn("_age", version_rank).where(col("_age") == 1).drop("_age")
        )

    def _current(self, stored: DataFrame, folders: Sequence[_BatchFolder]) -> DataFrame:
        return (
            self._condense(stored, folders)
            .where(~col("_removed"))
            .select(*self.schema.names)
        )
