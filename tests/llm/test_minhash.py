"""Tests for near-duplicate detection, within-group linking and connected components against brute-force results."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartwake.llm.components import star_components
from cartwake.llm.linking import JaccardSimilarity, link_within_groups
from cartwake.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from cartwake.llm.queries import document_duplicates, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    connected_components,
    split_words,
)
from tests.support import assert_rows, to_sorted_tuples, make_df


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def find_similar_pairs(shingle_sets: dict[int, set]) -> list[tuple[int, int]]:
    pairs = combinations(
        [(key, items) for key, items in shingle_sets.items() if items], 2
    )
    return [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 7 * len(set_a & set_b) >= 3 * (len(set_a) + len(set_b))
    ]


def expected_rows(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = connected_components(shingle_sets, find_similar_pairs(shingle_sets))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.getrandbits(40)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        random_words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus of edited copies above and below the similarity threshold.

    It also includes a chain of overlapping texts, and many texts that share a long prefix but fall below the threshold.
    """
    rng = random.Random(0)
    original, prefix, chain, borderline = (
        random_words(rng, count) for count in (100, 80, 300, 44)
    )
    texts = [
        replace_random_words(rng, original, rng.choice([0, 1, 1, 2, 3, 4]))
        for _ in range(90)
    ]
    texts += [
        prefix + random_words(rng, rng.choice([11, 14, 30, 30, 30])) for _ in range(110)
    ]
    texts += [chain[start : start + 100] for start in range(0, 200, 12)]
    texts += [borderline, borderline[:34], borderline[11:]]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["A b", "a\n\tB ", "b a", "a b c d e", "a b c d"]
    )
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("piece_tokens", [1_024, 1 << 19])
def test_components_match_brute_force_across_chunk_sizes(spark, piece_tokens):
    texts = make_near_duplicate_corpus()
    result = find_near_duplicates(
        make_df(spark, "doc_id long, text string", texts.items()),
        piece_tokens=piece_tokens,
    )
    assert_rows(result, expected_rows(texts))


def test_sample_data_matches_brute_force(spark, small_source):
    texts = dict(
        to_sorted_tuples(
            read_corpus_table(spark, small_source, "documents").select("doc_id", "text")
        )
    )
    assert_rows(document_duplicates(spark, small_source), expected_rows(texts))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = " ".join(random_words(random.Random(1), 150_000))
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A B C"),
        (None, "a b c"),
        (8, None),
        (9, None),
        (2, "x"),
        (2, "y"),
    ]
    rows += [
        (11, long_text + " end"),
        (10, long_text),
        (12, long_text[: len(long_text) // 2]),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, kept string, id long",
        [(*row, "own", 0) for row in rows],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "kept"),
        [(doc_id, "own") for doc_id in (5, None, 8, 9, 2, 2, 10, 12)],
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    rng = random.Random(2)
    estimates = []
    for _ in range(200):
        words = random_words(rng, 84)
        sketch = MinHash().sketch(pa.array([" ".join(words), " ".join(words[:64])]))
        signature_a, signature_b = (
            np.frombuffer(signature, np.uint16) for signature in sketch["signature"]
        )
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) == pytest.approx((0.75 * 0.25 / 128) ** 0.5, rel=0.2)


@pytest.mark.parametrize("seed", range(5))
def test_task_local_components_match_brute_force(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(map(str, rng.sample(range(12 + 20 * seed), rng.randrange(9))))
        for _ in range(200)
    ]
    expected = connected_components(
        range(200),
        find_similar_pairs({i: shingles(text, 1) for i, text in enumerate(texts)}),
    )
    assert MinHash(shingle_words=1).on_texts().leaders(
        pa.array(texts)
    ).tolist() == list(expected.values())


def test_large_group_preserves_components_without_enumerating_all_pairs(spark):
    rng = random.Random(3)
    prefix = random_words(rng, 8)
    texts = [prefix + random_words(rng, 1) for _ in range(150)]
    texts += [
        prefix + body + random_words(rng, 1)
        for body in [random_words(rng, 9) for _ in range(30)] * 2
    ]
    texts += [prefix + random_words(rng, 9) for _ in range(60)]
    rows = [
        (0, doc_id, len(words), " ".join(words))
        for doc_id, words in enumerate(rng.sample(texts, len(texts)))
    ]
    members = make_df(spark, "group long, id long, tokens long, payload string", rows)
    similarity = JaccardSimilarity(
        MinHash(shingle_words=1).shingle_sets, Fraction(3, 4)
    )
    edges = to_sorted_tuples(
        link_within_groups(
            members.drop("payload"), members.select("id", "payload"), similarity, 1_280
        )
    )
    shingle_sets = {doc_id: shingles(text, 1) for _, doc_id, _, text in rows}
    assert connected_components(shingle_sets, edges) == connected_components(
        shingle_sets, find_similar_pairs(shingle_sets)
    )
    assert len(edges) < len(find_similar_pairs(shingle_sets)) / 5


def test_star_components_handles_chains_hubs_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(700, 900))]
    edges += [tuple(rng.sample(range(100, 300), 2)) for _ in range(120)] * 2
    result = star_components(
        make_df(spark, "one long, other long", [*edges, (5_000, 5_000), (None, 1)])
    )
    assert_rows(
        result,
        connected_components({node for edge in edges for node in edge}, edges).items(),
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold=0)
