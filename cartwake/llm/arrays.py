"""Vectorized Arrow and NumPy helpers for processing blocks of texts in a task without per-row or per-word loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 6 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``BATCH_BYTES``, unless the session already sets a limit.

    A task holds several off-heap copies of each batch, so Spark's 64 MB default causes memory pressure on small
    executors.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """View the bytes of a string or binary array as ``dtype`` values. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(
            self.offsets[:-1], self.lengths()
        )

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def shifted(self, fill_value: int) -> RaggedArray:
        """Shift each row right by one position, inserting ``fill_value`` at the start."""
        values = np.empty_like(self.values)
        values[1:] = self.values[:-1]
        values[self.offsets[:-1][self.lengths() > 0]] = fill_value
        return self.holding(values)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return RaggedArray(
            self.values[mask], lengths_to_offsets(self.holding(mask).sums())
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = self.lengths() > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums


def _as_arrow(values: pa.Array | np.ndarray | list) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index into it."""
    encoded = _as_arrow(values).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts on ASCII whitespace, returning the vocabulary and each text as indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    vocabulary, indices = dictionary_encode(tokens.flatten().filter(non_empty))
    return vocabulary, RaggedArray(
        indices, lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, using ASCII whitespace as the delimiter."""
    text_bytes = RaggedArray.from_binary(texts)
    in_word = text_bytes.holding(
        (text_bytes.values != ord(" "))
        & ((text_bytes.values < ord("\t")) | (text_bytes.values > ord("\r")))
    )
    return text_bytes.holding(in_word.values & ~in_word.shifted(False).values).sums()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def iter_text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly ``block_bytes`` bytes, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // block_bytes)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield blocks of texts, with nulls replaced by empty strings.

    Switches Arrow to the system allocator that NumPy uses and releases unused memory at the end. Otherwise, the
    Python worker would retain that memory.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield from iter_text_blocks(
        texts.fill_null("") if texts.null_count else texts, block_bytes
    )
    pa.system_memory_pool().release_unused()


def map_text_blocks(
    func: Callable[[pa.Array], Mapping],
    schema_ddl: str,
    text: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, returning a struct column that matches ``schema_ddl``.

    ``func`` takes a block of texts and returns one array per field, so its memory usage depends on ``block_bytes``
    and the longest text rather than on the partition size.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Mapping) -> pa.Array:
        arrays = [
            _as_arrow(columns[field.name]).cast(field.type) for field in arrow_fields
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            to_struct_array(func(block))
            for texts in batches
            for block in blocks(texts, block_bytes)
        )

    return arrow_udf(process_batches, schema)(text)
