"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

A document is split into chunks only if it is longer than a sequence. Documents are hashed into groups of a few
thousand, and each group is packed independently: its chunks are sorted longest first, and a tournament tree over the
free space of its sequences finds the first fit in logarithmic time. Token ids are shuffled once, and a task holds at
most one batch of chunks and one tree in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from cartwake.functions.columns import pushdown_barrier, integer_quotient
from cartwake.llm.tokens import ID_BYTES, token_id_to_bytes
from cartwake.operators.skew import find_hot_keys, repeat_rows

_SEQUENCES_PER_GROUP = 1 << 32


class FirstFitPacker:
    """First-fit packer over unlimited equal-size bins. Each internal node stores the max free space in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin with enough free space, and return the bin index and the item's offset."""
        if self._room[1] < length:
            self._double()
        free_space = self._room
        num_bins = len(self._room) // 2
        node = 1
        while node < num_bins:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - num_bins, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        num_bins = len(self._room) // 2
        self._room = free_space = (
            [0] * (2 * num_bins) + self._room[num_bins:] + [self._capacity] * num_bins
        )
        for node in range(2 * num_bins - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def _with_copy_numbers(df: DataFrame, row_count: int) -> DataFrame:
    """Salt heavily duplicated rows with a ``copy`` number so that they do not all hash to the same group."""
    hot_keys = find_hot_keys(df, "doc_id", row_count=row_count)
    unsalted_df = df.withColumn("copy", lit(1).cast("long"))
    if not hot_keys:
        return unsalted_df
    hot_counts_df = df.where(hot_keys.suspected()).groupBy(*df.columns).count()
    return unsalted_df.where(~hot_keys.suspected()).unionByName(
        repeat_rows(hot_counts_df, "count", "copy").drop("count")
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = 1_024,
    group_documents: int = 4_096,
    seed: int = 0,
    doc_id: str = "doc_id",
    ids: str = "ids",
) -> DataFrame:
    """Pack documents encoded by :func:`cartwake.llm.tokens.tokenize` into sequences, returning one row per chunk.

    A chunk's ``ids`` hold ``length`` tokens of document ``doc_id``, beginning at ``start``; ``doc_tokens`` is the
    document's total token count. The chunk is placed at ``offset`` in ``sequence_id``, and a sequence's chunks are
    contiguous. Sequence ids are unique but not consecutive. The result depends on the rows and the seed, not on row
    order. Duplicate rows are all packed, a null id is treated as a regular id, and rows without tokens produce no
    chunks. Other columns are ignored.
    """
    if capacity < 1 or group_documents < 1:
        raise ValueError("capacity and group_documents must be positive")
    df = docs.select(col(doc_id).alias("doc_id"), col(ids).alias("ids"))
    row_count = df.count()
    group = pmod(
        xxhash64(lit(seed), "doc_id", "copy", "ids"),
        lit(max(1, math.ceil(row_count / group_documents))),
    )
    num_tokens = integer_quotient(F.length("ids"), lit(ID_BYTES))
    chunks_df = (
        _with_copy_numbers(df, row_count)
        .withColumn("ids", pushdown_barrier(col("ids")))
        .withColumn("group", group)
        .withColumn(
            "start",
            explode(
                when(num_tokens > 0, sequence(lit(0), num_tokens - 1, lit(capacity)))
            ),
        )
        .select(
            "group",
            "doc_id",
            "start",
            least(num_tokens - col("start"), lit(capacity)).alias("length"),
            substring(
                "ids", (col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
            ).alias("ids"),
            num_tokens.alias("doc_tokens"),
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        packer = FirstFitPacker(capacity)
        for batch in batches:
            sequence_ids, offsets = [], []
            for group_id, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group_id != current_group:
                    current_group = group_id
                    packer = FirstFitPacker(capacity)
                bin_index, offset = packer.place(length)
                sequence_ids.append(group_id * _SEQUENCES_PER_GROUP + bin_index)
                offsets.append(offset)
            batch = batch.drop_columns("group").append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield batch.append_column("offset", pa.array(offsets))

    schema = (
        chunks_df.drop("group")
        .withColumns(dict.fromkeys(["sequence_id", "offset"], col("doc_tokens")))
        .schema
    )
    sort_keys = "group", desc("length"), "doc_id", "start", "doc_tokens", "ids"
    return (
        chunks_df.repartition("group")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 1_024
) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to ``capacity``, plus chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids, capacity * ID_BYTES, lit(token_id_to_bytes(pad_id))
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
