"""Tests for language identification, using a reference PPM coder and held-out documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from cartwake.llm.language import (
    identify_language,
    filter_by_language_confidence,
    train_language_models,
)
from cartwake.llm.queries import document_languages, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    get_physical_plan,
    prose,
)
from tests.support import assert_rows, to_sorted_tuples, make_df

NGRAM_ORDER = 3
RNG = random.Random(0)
TRAINING_SAMPLES = [
    (language, prose(RNG, 80, language)) for language in SYLLABLES for _ in range(4)
]


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark,
        "lang string, text string",
        [*TRAINING_SAMPLES, (None, "zzz zzz"), ("dd", None), ("ee", "123")],
    )


@pytest.fixture(scope="module")
def models(labelled):
    return train_language_models(labelled, order=NGRAM_ORDER)


def normalize_and_pad(text: str) -> bytes:
    return b" " * NGRAM_ORDER + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
    ).lstrip(b" ")


def bits_per_byte(language: str, text: str) -> float:
    """Compute bits per byte with a byte-by-byte reference implementation of PPM (escape method C, with exclusion)."""
    context_counts = defaultdict(Counter)
    for data in (
        normalize_and_pad(sample)
        for label, sample in TRAINING_SAMPLES
        if label == language
    ):
        for pos in range(NGRAM_ORDER, len(data)):
            for order in range(NGRAM_ORDER + 1):
                context_counts[data[pos - order : pos]][data[pos]] += 1
    data, bits = normalize_and_pad(text), 0.0
    for pos in range(NGRAM_ORDER, len(data)):
        excluded = set()
        for order in range(NGRAM_ORDER, -1, -1):
            if counts := context_counts[data[pos - order : pos]]:
                total = sum(
                    count for byte, count in counts.items() if byte not in excluded
                ) + len(counts)
                bits -= math.log2((counts[data[pos]] or len(counts)) / total)
                if data[pos] in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits / (len(data) - NGRAM_ORDER)


def test_code_lengths_match_reference_coder(spark, models):
    rng = random.Random(1)
    texts = [prose(rng, 30, language) + " Xylo, 灯 42!" for language in SYLLABLES]
    result = identify_language(documents(spark, texts), models).select(
        "lang_pred", "bits_per_byte"
    )
    assert_rows(
        result,
        [
            (language, bits_per_byte(language, text))
            for language, text in zip(SYLLABLES, texts)
        ],
    )


@pytest.mark.parametrize("max_grams", [150, 100_000])
def test_next_byte_probabilities_sum_to_one_with_and_without_pruning(
    labelled, max_grams
):
    for tree in train_language_models(
        labelled, order=NGRAM_ORDER, max_grams=max_grams
    ).trees.values():
        for context in (b"   ", b" ka", b"sch", b"zzk", b"ent", b"\xc3\xa9\xc3"):
            ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, models):
    rows = to_sorted_tuples(
        identify_language(documents(spark, EDGE_CASE_TEXTS), models)
    )
    for _, text, language, score, bits in rows:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 1 / 3 <= score <= 1 and bits > 0
        else:
            assert (language, score, bits) == ("und", 0.0, None)
    assert len(rows) == len(EDGE_CASE_TEXTS)


def test_long_text_is_not_truncated(spark, models):
    rng = random.Random(2)
    text = (prose(rng, 500, "aa") + " ") * 400 + (prose(rng, 500, "bb") + " ") * 900
    result = identify_language(
        documents(spark, ["Kalo mira.", text, "Quoi leau."]), models
    )
    assert_rows(result.select("doc_id", "lang_pred"), enumerate(["aa", "bb", "cc"]))


def test_ties_are_broken_alphabetically(spark):
    tied_models = train_language_models(
        make_df(spark, "lang string, text string", [("y", "kalo"), ("x", "kalo")])
    )
    assert_rows(
        identify_language(documents(spark, ["kalo"]), tied_models).select(
            "lang_pred", "score"
        ),
        [("x", 0.5)],
    )


def test_preserves_duplicate_rows_and_replaces_conflicting_columns(spark, models):
    docs = make_df(
        spark,
        "`a.b` long, SCORE string, text string",
        [(None, "old", "Kalo mira tuan.")] * 2,
    )
    result = identify_language(docs, models)
    assert result.columns == ["a.b", "text", "lang_pred", "score", "bits_per_byte"]
    assert_rows(result.select("lang_pred"), [("aa",)] * 2)
    assert_rows(identify_language(docs.limit(0), models), [])


def test_language_is_undetermined_without_usable_training_data(spark, labelled):
    for training_df in (labelled.limit(0), labelled.where("lang > 'cc'")):
        result = identify_language(
            documents(spark, ["kalo"]), train_language_models(training_df)
        )
        assert_rows(result, [(0, "kalo", "und", 0.0, None)])


def test_filter_drops_unknown_scripts_and_evaluates_udf_once(spark, models):
    texts = [
        "Kalo mira tuan.",
        None,
        "12 34",
        "Это совсем другой язык",
        "Schung eiber.",
    ]
    filtered = filter_by_language_confidence(
        documents(spark, texts).repartition(1), models
    )
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1
    assert_rows(filtered, [(0, texts[0]), (4, texts[4])])


def test_held_out_accuracy(spark, medium_source):
    docs = read_corpus_table(spark, medium_source, "documents")
    predictions = document_languages(spark, medium_source).join(docs, "doc_id")
    assert (
        predictions.where("held_out").agg(avg(expr("int(lang = lang_pred)"))).first()[0]
        > 0.96
    )
