"""Score document quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

The inputs for a line are its own features and those of the previous and next lines, and a coupling term rewards equal
adjacent labels. Forward-backward gives each line's marginal probability of being good, and the document score is the
mean of these probabilities weighted by line length.

Labels are only available per document, so each training line inherits its document's label. The sampled documents are
concatenated in random order before being split into chains. This exposes the model to label transitions; otherwise it
would learn that labels never change.
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64

from cartwake.llm.arrays import (
    RaggedArray,
    map_text_blocks,
    dictionary_encode,
    splitmix64,
    split_words,
)
from cartwake.llm.frames import with_struct_fields

_CHAIN_LINES = 32
_SENTENCE_ENDS = np.frombuffer(b".!?\"'", np.uint8)
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "|",
)
_NON_ASCII, _SYMBOL, _KINDS = range(len(_BYTE_CLASSES), len(_BYTE_CLASSES) + 3)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES)
                if chr(byte) in chars
            ),
            _SYMBOL,
        )
        for byte in range(128)
    ]
    + [_NON_ASCII] * 128,
    np.uint8,
)
NUM_LINE_FEATURES = _KINDS + 6


def extract_line_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the lengths of each text's non-blank lines and a feature matrix with one row per such line.

    All features are scaled to [0, 1]: byte class frequencies, word count and length, sentence-like ending and
    capitalization, and the fractions of words that repeat the previous word or end a trigram that recurs in the text.
    """
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    lengths = RaggedArray(
        pc.utf8_length(lines).to_numpy(), lines_per_text.offsets.to_numpy()
    )
    lines = lines.filter(lengths.values > 0)
    lengths = lengths.where(lengths.values > 0)

    line_bytes = RaggedArray.from_binary(lines)
    class_counts = np.bincount(
        line_bytes.owners() * _KINDS + _BYTE_CLASS_LOOKUP[line_bytes.values],
        minlength=len(line_bytes) * _KINDS,
    )
    words = split_words(lines)[1]
    prev_words = words.shifted(-1)
    trigram_hashes = np.repeat(lengths.owners(), words.lengths()).astype(
        np.uint64
    ) + np.uint64(1)
    for component in (prev_words.shifted(-1), prev_words, words):
        trigram_hashes = splitmix64(trigram_hashes) + component.values.astype(np.uint64)
    trigram_ids = dictionary_encode(trigram_hashes)[1]
    is_repeated_trigram = (np.bincount(trigram_ids)[trigram_ids] > 1) & (
        words.positions() >= 2
    )

    word_count = words.lengths()
    return lengths, np.column_stack(
        [
            np.sqrt(class_counts.reshape(-1, _KINDS) / line_bytes.lengths()[:, None]),
            word_count / (word_count + 10),
            lengths.values / (lengths.values + 6 * word_count),
            np.isin(line_bytes.values[line_bytes.offsets[1:] - 1], _SENTENCE_ENDS),
            pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1)).to_numpy(
                zero_copy_only=False
            ),
            words.holding(words.values == prev_words.values).sums() / word_count,
            words.holding(is_repeated_trigram).sums() / word_count,
        ]
    )


def _add_neighbor_features(features: np.ndarray, chains: RaggedArray) -> np.ndarray:
    """Build the CRF input matrix. Lines at a chain boundary are flagged and substitute for their missing neighbor."""
    index = np.arange(len(features))
    position = chains.positions()
    is_first = position == 0
    is_last = position == np.repeat(chains.lengths() - 1, chains.lengths())
    return np.column_stack(
        [
            np.ones(len(index)),
            is_first,
            is_last,
            features,
            features[index - ~is_first],
            features[index + ~is_last],
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def forward_backward(
    emissions: RaggedArray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward for binary labels and return each line's forward and backward messages as log-odds.

    The score of a label sequence is the sum of ``emissions`` over its good lines, plus ``coupling`` for each pair of
    equal adjacent labels. The computation is vectorized across chains and advances one line per step.
    """
    forward = np.zeros(len(emissions.values))
    backward = np.zeros(len(emissions.values))
    longest_first = np.argsort(-emissions.lengths())
    first_lines = emissions.offsets[longest_first]
    last_lines = emissions.offsets[longest_first + 1] - 1
    active_counts = len(emissions) - np.cumsum(np.bincount(emissions.lengths()))[1:-1]
    for step, num_active in enumerate(active_counts):
        for messages, lines, direction in (
            (forward, first_lines[:num_active] + step, 1),
            (backward, last_lines[:num_active] - step, -1),
        ):
            belief = emissions.values[lines] + messages[lines]
            messages[lines + direction] = np.logaddexp(
                belief + coupling, 0
            ) - np.logaddexp(belief, coupling)
    return forward, backward


@dataclass(frozen=True)
class LineCRF:
    """Linear-chain CRF with emission ``weights`` and a ``coupling`` score for equal adjacent labels."""

    weights: np.ndarray
    coupling: float

    def assess(self, text: Column) -> Column:
        """Return a struct of ``score`` and ``line_scores``, as described in :func:`score_quality`."""
        return map_text_blocks(
            self._assess_block,
            "score double, line_scores array<float>",
            text.cast("string"),
        )

    def _assess_block(self, texts: pa.Array) -> dict:
        lengths, features = extract_line_features(texts)
        emissions = lengths.holding(
            (_add_neighbor_features(features, lengths) * self.weights).sum(axis=1)
        )
        marginals = _sigmoid(
            emissions.values + sum(forward_backward(emissions, self.coupling))
        )
        return {
            "score": lengths.holding(marginals * lengths.values).sums()
            / np.maximum(lengths.sums(), 1),
            "line_scores": pa.LargeListArray.from_arrays(
                lengths.offsets, marginals.astype(np.float32)
            ),
        }


def negative_log_likelihood(
    parameters: np.ndarray, inputs: np.ndarray, labels: RaggedArray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of labeled chains and its gradient. The last parameter is the coupling."""
    emissions = inputs @ parameters[:-1]
    coupling = parameters[-1]
    forward, backward = forward_backward(labels.holding(emissions), coupling)
    right_indices = np.flatnonzero(labels.positions() > 0)
    left = (emissions + forward)[right_indices - 1]
    right = (emissions + backward)[right_indices]
    final_beliefs = (emissions + forward)[labels.offsets[1:] - 1]
    log_partition = (
        np.logaddexp(left, coupling).sum() + np.logaddexp(final_beliefs, 0).sum()
    )
    observed_matches = np.count_nonzero(
        labels.values[right_indices] == labels.values[right_indices - 1]
    )
    expected_matches = _sigmoid(
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    ).sum()
    gradient = np.append(
        (_sigmoid(emissions + forward + backward) - labels.values) @ inputs,
        expected_matches - observed_matches,
    )
    return (
        log_partition - emissions @ labels.values - coupling * observed_matches,
        gradient,
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS, stopping when the improvement falls below a tolerance."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=50)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(point + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if value - trial[0] <= 1e-5 * max(value, 1):
            return point + direction
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial


def fit_line_crf(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> LineCRF:
    """Fit an L2-regularized CRF to a sequence of labeled lines. Empty input yields all-zero parameters."""
    chains = RaggedArray(
        labels, np.append(np.arange(0, len(labels), _CHAIN_LINES), len(labels))
    )
    inputs = _add_neighbor_features(features, chains)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(parameters, inputs, chains)
        return (
            loss + l2_penalty * (parameters @ parameters) / 2,
            gradient + l2_penalty * parameters,
        )

    solution = _minimize_lbfgs(objective, np.zeros(inputs.shape[1] + 1))
    return LineCRF(solution[:-1], float(solution[-1]))


def train_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = 5_000,
    max_lines: int = 100_000,
    l2_penalty: float = 0.1,
) -> LineCRF:
    """Train the CRF on documents labeled 1 (good) or 0 (bad) in ``labels``. Other label values are ignored.

    Samples the ``max_documents`` labeled documents with the smallest id hashes and uses at most ``max_lines`` of their
    lines. Features are extracted on the executors, so no text is collected to the driver. A document with both labels
    is treated as bad. Without training data, the model gives every line a probability of 0.5.
    """
    texts = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    valid_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts, "id", "left_semi")
    )
    sample = (
        valid_labels.withColumn("draw", xxhash64("id"))
        .orderBy("draw")
        .limit(max_documents)
    )

    def featurize_block(block: pa.Array) -> dict:
        lengths, features = extract_line_features(block)
        rows = pa.array([row.tobytes() for row in features], pa.binary())
        return {"lines": pa.LargeListArray.from_arrays(lengths.offsets, rows)}

    lines = posexplode(
        map_text_blocks(featurize_block, "lines array<binary>", col("text"))["lines"]
    ).alias("line", "features")
    training_data = texts.join(broadcast(sample), "id").select("draw", "label", lines)
    training_data = (
        training_data.orderBy("draw", "line", "features").limit(max_lines).toArrow()
    )
    features = np.frombuffer(b"".join(training_data["features"].to_pylist())).reshape(
        -1, NUM_LINE_FEATURES
    )
    return fit_line_crf(features, np.asarray(training_data["label"], float), l2_penalty)


def score_quality(docs: DataFrame, model: LineCRF, text_col: str = "text") -> DataFrame:
    """Add quality scores for each document's full text, in a single pass without a shuffle.

    ``line_scores`` holds each non-blank line's probability of being good, ``score`` is their length-weighted mean, and
    ``predicted`` is 1 when the score is at least 0.5. A null or blank text has no lines and scores 0. Duplicate rows
    are preserved, and existing columns with these three names are overwritten.
    """
    return with_struct_fields(docs, model.assess(col(text_col))).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def filter_by_quality(
    docs: DataFrame, model: LineCRF, text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, without adding columns."""
    return docs.where(model.assess(col(text_col))["score"] >= min_score)
