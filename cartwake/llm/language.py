"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a byte-level context tree for prediction by partial matching (PPM), with escape method C and full
exclusion (Moffat, "Implementing the PPM data compression scheme"). Counts are frozen after training, so the code
length of a byte depends only on the few preceding bytes and can be cached across blocks of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cartwake.llm.arrays import (
    RaggedArray,
    blocks,
    limit_arrow_batch_size,
    map_text_blocks,
    dictionary_encode,
)
from cartwake.llm.frames import with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_ORDER = 6

_BLOCK_BYTES = 2 << 20
_MEMORY_BYTES = 20 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


def byte_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Pack each byte and the ``order`` preceding bytes into one integer, with the current byte least significant.

    Case, digits and punctuation say little about the language, so texts are lowercased and each run of non-letter
    ASCII characters is collapsed to one space. Every text is left-padded with spaces.
    """
    raw = RaggedArray.from_binary(pc.utf8_lower(texts))
    normalized = raw.holding(_LETTER_OR_SPACE[raw.values])
    lagged = letters = normalized.where(
        (normalized.values != _SPACE) | (normalized.shifted(_SPACE).values != _SPACE)
    )
    grams = letters.values.astype(np.int64)
    for lag in range(1, order + 1):
        lagged = lagged.shifted(_SPACE)
        grams |= lagged.values.astype(np.int64) << (8 * lag)
    return letters.holding(grams)


def _mask(order: int) -> int:
    return (1 << (8 * (order + 1))) - 1


def _sorted_index_of(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` value in a sorted array, or -1 if it is missing."""
    indices = np.searchsorted(sorted_values, wanted)
    return np.where(np.append(sorted_values, -1)[indices] == wanted, indices, -1)


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for contexts of one length. Each count array ends in a sentinel 0 for unseen values (index -1)."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language. The input must include all suffixes of every n-gram."""

    def __init__(
        self, orders: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ) -> None:
        self._levels: list[_ContextLevel] = []
        for order in range(orders.max() + 1):
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(grams[indices])]
            contexts, context_idx = np.unique(grams[indices] >> 8, return_inverse=True)
            parent_counts = np.zeros(len(indices))
            if order:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    _sorted_index_of(parent.grams, grams[indices] & _mask(order - 1))
                ]
            sums = [
                np.append(np.bincount(context_idx, weights), 0)
                for weights in (counts[indices], None, parent_counts)
            ]
            self._levels.append(
                _ContextLevel(
                    grams[indices], np.append(counts[indices], 0), contexts, *sums
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, escaping to the longest context that has seen it.

        After an escape, bytes seen in the longer context are excluded from the shorter one. Bytes never seen in the
        language fall back to a uniform distribution.
        """
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for order, level in reversed(list(enumerate(self._levels))):
            suffixes = grams[pending] & _mask(order)
            context_idx = _sorted_index_of(level.contexts, suffixes >> 8)
            count = level.counts[_sorted_index_of(level.grams, suffixes)]
            escapes = level.escapes[context_idx]
            symbol_count = np.where(count > 0, count, escapes)
            total = level.totals[context_idx] - excluded + escapes
            bits[pending] += np.log2(np.maximum(total, 1) / np.maximum(symbol_count, 1))
            pending = pending[count == 0]
            excluded = level.excluded[context_idx][count == 0]
        bits[pending] += np.log2(256 - len(self._levels[0].grams))
        return bits


class _CodeLengthScorer:
    """Scores texts against every language model, keeping n-gram costs in a fixed-size, direct-mapped cache."""

    def __init__(self, trees: list[ContextTree]) -> None:
        hash_bits = (_MEMORY_BYTES // (8 * (len(trees) + 1))).bit_length() - 1
        self._trees = trees
        self._shift = np.uint64(64 - hash_bits)
        self._grams = np.full(1 << hash_bits, -1)
        self._costs = np.zeros((len(trees), 1 << hash_bits))

    def bits(self, grams: RaggedArray) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        distinct, indices = dictionary_encode(grams.values)
        distinct = distinct.to_numpy()
        indices = indices.astype(np.intp)
        slots = ((distinct.view(np.uint64) * _GOLDEN_RATIO) >> self._shift).view(
            np.int64
        )
        misses = np.flatnonzero(self._grams[slots] != distinct)
        self._grams[slots[misses]] = distinct[misses]
        inserted = misses[self._grams[slots[misses]] == distinct[misses]]
        bits = np.empty((len(self._trees), len(grams)))
        for row, (tree, cached_costs) in enumerate(zip(self._trees, self._costs)):
            costs = cached_costs[slots]
            costs[misses] = tree.code_lengths(distinct[misses])
            cached_costs[slots[inserted]] = costs[inserted]
            bits[row] = grams.holding(costs[indices]).sums()
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """A context tree and a prior (negative log probability, in bits) for each language."""

    order: int
    trees: dict[str, ContextTree]
    prior_bits: dict[str, float]

    def identify(self, text: Column) -> Column:
        """Return a struct column with the fields described in :func:`identify_language`."""
        schema = "lang_pred string, score double, bits_per_byte double"
        return map_text_blocks(
            self._identify_block, schema, text.cast("string"), _BLOCK_BYTES
        )

    @cached_property
    def _coder(self) -> _CodeLengthScorer:
        return _CodeLengthScorer(list(self.trees.values()))

    def _identify_block(self, texts: pa.Array) -> dict:
        grams = byte_ngrams(texts, self.order)
        # The last row is a sentinel for "undetermined". It never beats a language, but handles an empty set of models.
        bits = np.full((len(self.trees) + 1, len(texts)), np.finfo(float).max)
        bits[:-1] = self._coder.bits(grams)
        total_bits = (
            bits
            + np.array([*(self.prior_bits[language] for language in self.trees), 0])[
                :, None
            ]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best = np.where(has_letter, total_bits.argmin(axis=0), len(self.trees))
        unknown = best == len(self.trees)
        return {
            "lang_pred": pa.array([*self.trees, UNDETERMINED]).take(best),
            "score": np.where(
                unknown,
                0.0,
                1 / np.exp2(total_bits.min(axis=0) - total_bits).sum(axis=0),
            ),
            "bits_per_byte": pa.array(
                bits[best, np.arange(len(texts))] / np.maximum(grams.lengths(), 1),
                mask=unknown,
            ),
        }


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language for every order up to ``order``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for block in blocks(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    _BLOCK_BYTES,
                ):
                    grams, counts = pc.value_counts(
                        byte_ngrams(block, order).values
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )

    limit_arrow_batch_size(labelled_df.sparkSession)
    total = F.sum("count").alias("count")
    counts_df = (
        labelled_df.mapInArrow(count_partition, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(total)
    )
    suffixes = [
        struct(
            lit(suffix_order).alias("order"),
            col("gram").bitwiseAND(_mask(suffix_order)).alias("gram"),
        )
        for suffix_order in range(order + 1)
    ]
    return (
        counts_df.select("lang", inline(array(*suffixes)), "count")
        .groupBy("lang", "order", "gram")
        .agg(total)
    )


def train_language_models(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    max_documents: int = 5_000,
    max_grams: int = 400_000,
) -> LanguageModels:
    """Train one model per value of ``lang`` on the rows where both language and text are non-null.

    Languages with more than ``max_documents`` rows are downsampled to about that many by text hash. The trees are
    pruned to a total of ``max_grams`` n-grams, ranked by frequency within their language, which bounds the model size
    and keeps long contexts only where they are common. With no training rows, the result contains no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    df = docs.select(
        col(lang).cast("string").alias("lang"), col(text).cast("string").alias("text")
    )
    doc_counts = dict(
        df.where("lang IS NOT NULL").groupBy("lang").count().take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang} has more than {MAX_LANGUAGES} values, so it does not hold languages"
        )
    if not doc_counts:
        return LanguageModels(order, {}, {})
    doc_count = create_map(
        *(lit(item) for entry in doc_counts.items() for item in entry)
    )[col("lang")]
    sample_df = df.dropna().where(pmod(xxhash64("text"), doc_count) < max_documents)
    # An n-gram's suffixes are at least as frequent as the n-gram and sort first on ties, so pruning leaves valid trees.
    frequency = col("count") / least(doc_count, lit(max_documents))
    top_grams = (
        _count_ngrams(sample_df, order)
        .orderBy(frequency.desc(), "order", "gram", "lang")
        .limit(max_grams)
        .toArrow()
    )
    trees = {
        language: ContextTree(
            *map(np.asarray, top_grams.filter(pc.field("lang") == language).columns[1:])
        )
        for language in sorted(top_grams["lang"].unique().to_pylist())
    }
    return LanguageModels(
        order,
        trees,
        {
            name: float(np.log2(sum(doc_counts.values()) / doc_counts[name]))
            for name in trees
        },
    )


def identify_language(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add document-level language predictions in a single pass, without a shuffle.

    ``lang_pred`` is the language with the shortest code length, with ties broken by name. ``score`` is its probability
    among the trained languages, and ``bits_per_byte`` measures how well its model compresses the text. Texts that are
    null or contain no letters get ``und``, score 0 and null ``bits_per_byte``, as do all texts if no language was
    trained. Duplicate rows are preserved, and input columns with these three names are overwritten.
    """
    return with_struct_fields(docs, models.identify(col(text)))


def filter_by_language_confidence(
    docs: DataFrame,
    models: LanguageModels,
    text: str = "text",
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Filter ``docs`` to rows confidently identified as one of the trained languages, leaving columns unchanged.

    Undetermined and ambiguous texts are dropped. So are texts that even the best model cannot compress, which
    indicates a script that was not seen in training.
    """
    prediction = models.identify(col(text))
    return docs.where(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )
