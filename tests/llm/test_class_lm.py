"""Tests for the class-based language model, using reference counts and held-out documents."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from cartwake.llm.exchange import insertion_gains, log_likelihood
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, documents

WORD_CLASSES = [
    ["the", "a", "this"],
    ["cat", "dog", "bird", "fish"],
    ["sees", "likes", "hears"],
]
CLASSES, SMOOTHING = 6, 0.5
RNG = random.Random(0)
TRAINING_TEXTS = [
    " ".join(RNG.choice(words) for words in WORD_CLASSES * RNG.randint(1, 5))
    for _ in range(150)
] + EDGE_CASE_TEXTS


def test_insertion_gains_match_recomputed_log_likelihood():
    rng = np.random.default_rng(0)
    bigrams = rng.integers(6, size=(9, 9)).astype(float)
    classes = rng.integers(4, size=9)
    other_membership = np.eye(4)[classes[1:]]
    base_counts = other_membership.T @ bigrams[1:, 1:] @ other_membership
    gains = insertion_gains(
        base_counts,
        bigrams[0, 1:] @ other_membership,
        bigrams[1:, 0] @ other_membership,
        bigrams[0, 0],
    )
    memberships = [np.eye(4)[[candidate, *classes[1:]]] for candidate in range(4)]
    expected = np.array(
        [
            log_likelihood(membership.T @ bigrams @ membership)
            for membership in memberships
        ]
    )
    assert gains - gains[0] == pytest.approx(expected - expected[0])
