"""Small corpora and plain versions of what the operators compute. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "Élan ÉLAN élan",
    "a\xa0b\N{LINE SEPARATOR}c\x1cd \x00",
    "灯 😀 é",
    "one\r\none\r\n\n one",
    "<|endoftext|> a  <|endoftext|>\n\n<|endoftext|>",
    "w" * 5_000,
]

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ra", "tu", "an"],
    "bb": ["sch", "ung", "ei", "ber", "ö", "st"],
    "cc": ["eau", "qu", "é", "oi", "ment", "le"],
}


def prose(rng: random.Random, words: int, language: str = "aa") -> str:
    """Generate random text in a synthetic language, with a few sentences per line."""
    sentences = []
    while words > 0:
        length = min(words, rng.randint(4, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parent[larger] = smaller
    return {node: find_root(node) for node in parent}


def get_vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
