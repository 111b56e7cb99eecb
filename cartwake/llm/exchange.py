"""Exchange clustering of words: each word is reassigned to the class that maximises the bigram likelihood.

The objective is from Kneser and Ney, "Improved clustering techniques for class-based statistical language
modelling". It is parallelised following Uszkoreit and Brants, "Distributed word clustering for large scale
class-based language modeling": each shard reassigns its words against a local copy of the class counts, which are
then recomputed. Only class assignments and class-pair counts are transferred; the bigrams stay in their shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode

from cartwake.workspace import materialize

_WORDS_PER_SHARD = 128
_STEPS_PER_SWEEP = 3


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    marginals = np.concatenate([pair_counts.sum(axis=0), pair_counts.sum(axis=1)])
    return float(_x_log_x(pair_counts).sum() - _x_log_x(marginals).sum())


def _shift(
    pair_counts: np.ndarray,
    class_id: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    pair_counts[class_id] += outgoing
    pair_counts[:, class_id] += incoming
    pair_counts[class_id, class_id] += self_loops


def insertion_gains(
    pair_counts: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the gain in :func:`log_likelihood` from assigning a word to each class.

    ``outgoing`` and ``incoming`` count the word's successors and predecessors by class, excluding the word itself.
    ``self_loops`` counts how often it follows itself. The gains are exact up to a constant shared by all classes.
    """
    baseline = _x_log_x(pair_counts)
    diagonal = pair_counts.diagonal()
    rows = _x_log_x(pair_counts + outgoing) - baseline
    columns = _x_log_x(pair_counts + incoming[:, None]) - baseline
    gains = (
        rows.sum(axis=1) - rows.diagonal() + columns.sum(axis=0) - columns.diagonal()
    )
    gains += _x_log_x(diagonal + outgoing + incoming + self_loops) - baseline.diagonal()
    for marginal, added in (
        (pair_counts.sum(axis=1) + incoming, outgoing),
        (pair_counts.sum(axis=0) + outgoing, incoming),
    ):
        gains -= _x_log_x(marginal + added.sum() + self_loops) - _x_log_x(marginal)
    return gains


def _reassign_word_classes(
    bigrams: np.ndarray, words: np.ndarray, classes: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Reassign ``words`` sequentially, given all their bigrams, and return them with their new classes."""
    first, second, count = bigrams
    classes, pair_counts, num_classes = (
        classes.copy(),
        pair_counts.copy(),
        len(pair_counts),
    )
    by_second = np.flatnonzero(np.isin(second, words))
    by_second = by_second[np.argsort(second[by_second])]
    out_ranges = np.searchsorted(first, [words, words + 1]).T
    in_ranges = np.searchsorted(second[by_second], [words, words + 1]).T
    for word, out_range, in_range in zip(words, out_ranges, in_ranges):
        out_idx = slice(*out_range)
        in_idx = by_second[slice(*in_range)]
        if not len(in_idx):
            continue
        self_loops = count[out_idx][second[out_idx] == word].sum()
        outgoing = np.bincount(classes[second[out_idx]], count[out_idx], num_classes)
        incoming = np.bincount(classes[first[in_idx]], count[in_idx], num_classes)
        outgoing[classes[word]] -= self_loops
        incoming[classes[word]] -= self_loops
        _shift(pair_counts, classes[word], -outgoing, -incoming, -self_loops)
        gains = insertion_gains(pair_counts, outgoing, incoming, self_loops)
        best_class = 1 + gains[1:].argmax()
        if gains[best_class] > gains[classes[word]]:
            classes[word] = best_class
        _shift(pair_counts, classes[word], outgoing, incoming, self_loops)
    return np.stack([words, classes[words]])


def _store_shards(bigrams: DataFrame, num_shards: int) -> DataFrame:
    """Materialize one row per shard with all bigrams that contain one of its words, sorted by first word."""

    def serialize_shard(key: tuple, rows: pa.Table) -> pa.Table:
        table = np.stack(
            [np.asarray(rows[name], np.int64) for name in ("first", "second", "count")]
        )
        return pa.table(
            {
                "shard": [key[0].as_py()],
                "bigrams": [table[:, np.argsort(table[0])].tobytes()],
            }
        )

    shard = explode(
        array_distinct(array(col("first") % num_shards, col("second") % num_shards))
    )
    grouped = bigrams.withColumn("shard", shard).groupBy("shard")
    return materialize(
        grouped.applyInArrow(serialize_shard, "shard long, bigrams binary")
    )


def _sum_over_shards(
    shards: DataFrame, shard_fn: Callable[[int, np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``shard_fn`` to each shard and sum the returned values by index into a vector of length ``size``."""

    def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, bigrams in zip(batch["shard"].to_pylist(), batch["bigrams"]):
                indices, values = shard_fn(
                    shard, np.frombuffer(bigrams.as_buffer(), np.int64).reshape(3, -1)
                )
                yield pa.record_batch({"index": indices, "value": values})

    entries = shards.mapInArrow(map_shards, "index long, value long").toArrow()
    return np.bincount(
        np.asarray(entries["index"], np.int64),
        np.asarray(entries["value"], float),
        size,
    ).astype(float)


def cluster_words(
    bigrams: DataFrame, num_words: int, num_classes: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster word ids into classes, and return each word's class and the matrix of class bigram counts.

    ``bigrams`` has the ``count`` of each ``first`` and ``second`` word. Word 0 is the text boundary marker and the only
    member of class 0. Sweeps continue until one gains less than ``tolerance`` nats per token. Concurrent moves can
    cancel each other's gains, so each step considers a random third of the words and is discarded unless it improves
    the likelihood.
    """
    num_shards = math.ceil(num_words / _WORDS_PER_SHARD)
    shards = _store_shards(bigrams, num_shards)

    def count_class_pairs(assignment: np.ndarray) -> np.ndarray:
        def count_shard(shard: int, table: np.ndarray) -> np.ndarray:
            first, second, count = table[:, table[0] % num_shards == shard]
            totals = np.bincount(
                assignment[first] * num_classes + assignment[second],
                count,
                num_classes * num_classes,
            )
            return np.stack(
                [np.arange(num_classes * num_classes), totals.astype(np.int64)]
            )

        return _sum_over_shards(shards, count_shard, num_classes * num_classes).reshape(
            num_classes, num_classes
        )

    def propose_assignment(
        assignment: np.ndarray, counts: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        def reassign_shard(shard: int, table: np.ndarray) -> np.ndarray:
            return _reassign_word_classes(
                table, candidates[candidates % num_shards == shard], assignment, counts
            )

        new_classes = _sum_over_shards(shards, reassign_shard, num_words).astype(
            np.int64
        )
        return np.where(new_classes > 0, new_classes, assignment)

    classes = np.append(0, 1 + np.arange(num_words - 1) % (num_classes - 1))
    pair_counts = count_class_pairs(classes)
    rng = np.random.default_rng(0)
    while True:
        previous_likelihood = log_likelihood(pair_counts)
        for candidates in np.array_split(
            1 + rng.permutation(num_words - 1), _STEPS_PER_SWEEP
        ):
            proposal = propose_assignment(classes, pair_counts, np.sort(candidates))
            proposed_counts = (
                count_class_pairs(proposal)
                if (proposal != classes).any()
                else pair_counts
            )
            if log_likelihood(proposed_counts) > log_likelihood(pair_counts):
                classes, pair_counts = proposal, proposed_counts
        if (
            log_likelihood(pair_counts) - previous_likelihood
            <= tolerance * pair_counts.sum()
        ):
            return classes, pair_counts
