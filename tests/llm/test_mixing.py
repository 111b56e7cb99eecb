"""Tests for source mixing against a reference water-filling implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from cartwake.llm import mixing
from cartwake.llm.mixing import assign_cyclic_weights, plan_mixture
from cartwake.llm.queries import document_mixture
from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tests.support import assert_rows, to_sorted_tuples, make_df

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_water_filling(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets = {}
    while True:
        level = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped_weights.values())
        )
        over_cap = [
            name
            for name, weight in uncapped_weights.items()
            if weight * level > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: float(weight * level) for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


@pytest.mark.parametrize("broadcast_sources", [0, 100])
def test_targets_match_water_filling_and_are_met_within_half_a_document(
    spark, tmp_path, monkeypatch, broadcast_sources
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", broadcast_sources)
    rng = random.Random(0)
    counts = {
        "hot": 900,
        "Z": 60,
        "a": 3,
        "": 25,
        "\U0001f600": 40,
        "～": 150,
        None: 90,
    }
    rows = [
        (source, "w " * rng.randrange(40))
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows += [("hot", text) for text in EDGE_CASE_TEXTS] + [("blank", None)]
    docs = make_df(
        spark,
        "doc_id long, source string, text string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sizes, sampled_words = Counter(), Counter()
    for source, text in rows:
        sizes[source] += len(split_words(text))
    targets = reference_water_filling(sizes)
    actual = to_sorted_tuples(document_mixture(spark, str(tmp_path)))
    for (source, text), (_, size, source_size, target, words, copies, _) in zip(
        rows, actual, strict=True
    ):
        assert (size, source_size, target) == (
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert words == copies * size and abs(copies - target / max(source_size, 1)) < 1
        sampled_words[source] += words
    assert all(
        abs(sampled_words[source] - target) <= 20 for source, target in targets.items()
    )
    assert sum(targets[source] == 3 * sizes[source] > 0 for source in sizes) >= 2


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = make_df(spark, DOC_SIZES_SCHEMA, [(doc_id, "a", 1) for doc_id in range(200)])
    weights = make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)])
    baseline, repartitioned, reseeded = (
        to_sorted_tuples(
            plan_mixture(df, weights, budget_share=0.25, seed=seed).sample(df)
        )
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert (
        baseline == repartitioned != reseeded and len(baseline) == len(reseeded) == 50
    )


def test_handles_invalid_weights_and_sizes_duplicates_and_column_collisions(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "a", -3),
        (3, "b", 90),
        (4, "c", 90),
        (5, "d", 90),
    ]
    docs = make_df(
        spark,
        f"{DOC_SIZES_SCHEMA}, copies string, key long, `a.b` long",
        [(*row, "own", 0, 0) for row in rows],
    )
    mixture = plan_mixture(
        docs,
        make_df(
            spark,
            WEIGHTS_SCHEMA,
            [("a", 1.0), ("a", 1.0), ("b", None), ("c", -1.0), ("x", 9.0)],
        ),
    )
    expected = defaultdict(lambda: (0.0, 0.0), a=(2.0, 30.0))
    assert_rows(
        mixture.plan.select("source", "weight", "target"),
        [(name, *expected[name]) for name in "abcd"],
    )
    assert_rows(mixture.sample(docs), [(*row, "own", 0, 0) for row in rows[:4] * 3])
    assert_rows(
        mixture.with_copies(docs).select("source", "copies").distinct(),
        zip("abcd", [3, 0, 0, 0]),
    )
    assert_rows(
        mixture.with_copies(make_df(spark, DOC_SIZES_SCHEMA, [(9, "new", 1)])),
        [(9, "new", 1, None, None, 0)],
    )


def test_cyclic_weights_rank_sources_across_partitions(spark, large_scale):
    names = [f"s{i:03d}" for i in range(100)] + [None]
    weights = assign_cyclic_weights(
        make_df(spark, "source string", [(name,) for name in names[::-1] * 2])
    )
    assert_rows(weights, [(name, 1.0 + i % 3) for i, name in enumerate(names)])
