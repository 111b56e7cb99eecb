"""What a corpus repeats is worked out once, with unchanged results. All texts are made up for the tests."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartwake.llm import language
from cartwake.llm.arrays import count_words
from cartwake.llm.language import ContextTree, LanguageModels, byte_ngrams
from cartwake.llm.rules import WORD_PATTERN
from cartwake.llm.tokens import Encoder
from tests.llm.support import get_vocabulary_path

TEXTS = [
    "the lamp, the lamp. it's: lamp!?",
    "",
    ", a.b,'s é. 1.5",
    " \t\x0b",
    "a<|endoftext|>, b\x1c\xa0c\r\nd.",
    ".",
]


def build_language_models(text: str) -> LanguageModels:
    ngram_counts = [
        np.unique(byte_ngrams(pa.array([text]), order).values, return_counts=True)
        for order in range(3)
    ]
    orders = np.repeat(range(3), [len(ngrams) for ngrams, _ in ngram_counts])
    return LanguageModels(
        2,
        {"en": ContextTree(orders, *map(np.concatenate, zip(*ngram_counts)))},
        {"en": 0.0},
    )


def test_later_batch_reuses_cached_ngram_code_lengths(monkeypatch):
    models = build_language_models(TEXTS[0])
    texts = pa.array(TEXTS)
    cache_misses = []
    first_result = models._identify_block(texts)["bits_per_byte"]
    monkeypatch.setattr(
        ContextTree,
        "code_lengths",
        lambda _, ngrams: cache_misses.extend(ngrams) or np.zeros(len(ngrams)),
    )
    assert (
        models._identify_block(texts)["bits_per_byte"] == first_result
        and not cache_misses
    )


def test_hash_collisions_do_not_change_ngram_code_lengths(monkeypatch):
    monkeypatch.setattr(language, "_MEMORY_BYTES", 64)
    models = build_language_models(TEXTS[0])
    for text in TEXTS[::2] * 2:
        expected = (
            models.trees["en"]
            .code_lengths(byte_ngrams(pa.array([text]), 2).values)
            .mean()
        )
        assert models._identify_block(pa.array([text]))["bits_per_byte"][
            0
        ].as_py() == pytest.approx(expected)


def test_word_is_tokenized_once_regardless_of_trailing_punctuation():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    encoder = Encoder(Path(get_vocabulary_path()).read_text("utf-8"))
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(TEXTS * 3)).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS * 3
    ]
    assert [
        chunk for chunk in encoder._known["chunk"].to_pylist() if b"lamp" in chunk
    ] == [b" lamp"]


def test_count_words_matches_word_regex():
    assert count_words(pa.array(TEXTS)).tolist() == [
        len(re.findall(WORD_PATTERN, text)) for text in TEXTS
    ]
