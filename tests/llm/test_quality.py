"""The line field against enumerating all labellings, and on held-out documents. The junk is made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from cartwake.llm.arrays import RaggedArray, lengths_to_offsets
from cartwake.llm.quality import (
    filter_by_quality,
    forward_backward,
    negative_log_likelihood,
    score_quality,
    train_line_crf,
)
from cartwake.llm.queries import document_quality, read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support import assert_rows, to_sorted_tuples, make_df

LABELS_SCHEMA = "doc_id long, quality int"


def enumerate_labellings(
    emissions: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.array(list(product([0, 1], repeat=len(emissions))))
    weights = np.exp(
        labels @ emissions + coupling * (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
    )
    return labels, weights / weights.sum()


def junk(rng: random.Random, words: int) -> str:
    return prose(rng, words).replace(" ", rng.choice(["### ", " | ", "$$$ "]))


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(0)
    texts = [
        (prose if doc_id % 3 else junk)(rng, rng.randrange(10, 120))
        for doc_id in range(90)
    ] + [None, ""]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(len(texts))] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return train_line_crf(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_enumeration(coupling):
    lengths = np.array([3, 0, 1, 7, 2, 7, 0])
    emissions = RaggedArray(
        np.random.default_rng(0).normal(size=lengths.sum()) * 2,
        lengths_to_offsets(lengths),
    )
    actual = 1 / (
        1 + np.exp(-emissions.values - sum(forward_backward(emissions, coupling)))
    )
    expected = [
        probs @ labels
        for labels, probs in (
            enumerate_labellings(row, coupling) for row in emissions if len(row)
        )
    ]
    assert actual == pytest.approx(np.concatenate(expected))


def test_loss_and_gradient_match_enumeration():
    rng = np.random.default_rng(1)
    labels = RaggedArray(
        rng.integers(2, size=10).astype(float), np.array([0, 1, 4, 10])
    )
    features = rng.normal(size=(10, 3))
    parameters = rng.normal(size=4)

    def exact_loss(theta: np.ndarray) -> float:
        loss = 0.0
        for emissions, true_labels in zip(
            labels.holding(features @ theta[:-1]), labels
        ):
            labellings, probs = enumerate_labellings(emissions, theta[-1])
            loss -= np.log(probs[(labellings == true_labels).all(axis=1)].item())
        return loss

    loss, gradient = negative_log_likelihood(parameters, features, labels)
    numerical_gradient = [
        (exact_loss(parameters + step) - exact_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert loss == pytest.approx(exact_loss(parameters)) and gradient == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_detects_low_quality_lines_and_weights_scores_by_length(spark, field):
    rng = random.Random(2)
    lines = [
        make_text(rng, words).replace("\n", " ")
        for make_text, words in [(prose, 9), (prose, 50), *[(junk, 12)] * 3]
    ]
    (row,) = score_quality(documents(spark, ["\n \n".join(lines)]), field).collect()
    assert [score > 0.5 for score in row.line_scores] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, field):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 40),
        prose(rng, 60_000) + "\n" + junk(rng, 120_000),
    ]
    scored_rows = to_sorted_tuples(
        score_quality(documents(spark, texts * 2).coalesce(1), field).select(
            "doc_id", "score"
        )
    )
    scores = [score for _, score in scored_rows]
    assert scores[: len(texts)] == scores[len(texts) :]
    assert all(
        0 < score <= 1 if split_words(text) else score == 0
        for text, score in zip(texts, scores)
    )
    assert scores[-2] > 0.9 and 0.1 < scores[-1] < 0.4


def test_colliding_columns_are_overwritten_by_scoring_and_preserved_by_filtering(
    spark, field
):
    rng = random.Random(4)
    rows = [(prose(rng, 40), "own"), (junk(rng, 40), "own"), (None, None)]
    docs = make_df(spark, "text string, predicted string", rows)
    assert_rows(score_quality(docs, field).select("predicted"), [(1,), (0,), (0,)])
    assert_rows(filter_by_quality(docs, field), rows[:1])


def test_crf_trains_with_no_labels_or_a_single_class(spark):
    docs = documents(spark, ["Some words.", "More words."])
    assert_rows(
        score_quality(
            docs, train_line_crf(docs, make_df(spark, LABELS_SCHEMA, []))
        ).select("score"),
        [(0.5,)] * 2,
    )
    assert (
        filter_by_quality(
            docs, train_line_crf(docs, make_df(spark, LABELS_SCHEMA, [(0, 1)]))
        ).count()
        == 2
    )


def test_held_out_recall_per_class(spark, medium_source):
    predictions = document_quality(spark, medium_source).join(
        read_corpus_table(spark, medium_source, "labels"), "doc_id"
    )
    recalls = (
        predictions.where("held_out")
        .groupBy("quality")
        .agg(avg(expr("int(quality = predicted)")))
    )
    assert [recall > 0.9 for _, recall in to_sorted_tuples(recalls)] == [True, True]
