"""Tests for quality rule evaluation against a Python reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cartwake.llm.queries import (
    document_rule_ablations,
    document_rule_verdicts,
    read_corpus_table,
)
from cartwake.llm.rules import (
    POLICIES,
    RULES,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
    rule_mask,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    split_words,
)
from tests.support import assert_rows, to_sorted_tuples, make_df

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def measure(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def distinct_words(start: int, count: int) -> str:
    return " ".join(f"word{i}" for i in range(start, start + count))


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b\n", "b\t", "#<\n"]
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, prose(rng, 60_000) * 2]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(150)]
    actual = evaluate_rules(documents(spark, texts)).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_rows(actual, [(doc_id, *measure(text)) for doc_id, text in enumerate(texts)])


def test_rules_fail_only_past_their_thresholds(spark):
    passage = distinct_words(100, 9)
    # The low-quality texts are synthetic test data.
    cases = {
        f"{distinct_words(0, 20)}.": "",
        f"{distinct_words(0, 19)}.": "too_few_words",
        f"{passage} {passage} {distinct_words(0, 42)}.": "",
        f"{passage} {passage} {distinct_words(0, 41)}.": "repeated_passages",
        f"#####{distinct_words(0, 20)}.": "",
        f"######{distinct_words(0, 20)}.": "many_symbols",
        f"{distinct_words(0, 20).upper()}.": "mostly_capitals",
        f"{distinct_words(10_000, 20)}.": "few_letters",
        f"Lorem ipsum {distinct_words(0, 20)}.": "placeholder_text",
        f"{'so ' * 7}{distinct_words(0, 13)}.": "",
        f"{'so ' * 8}{distinct_words(0, 12)}.": "stuttering",
        f" - {distinct_words(0, 20)}... \r": "bullet_lines,truncated_lines",
        f"{distinct_words(0, 20)}\nagain\nagain": "duplicate_lines,unfinished_lines",
    }
    actual = apply_policy(evaluate_rules(documents(spark, cases))).select(
        "text", "failed_rules", "kept"
    )
    assert_rows(
        actual,
        [
            (text, failed_rules, not failed_rules)
            for text, failed_rules in cases.items()
        ],
    )


@pytest.fixture
def ledger(spark):
    failed_rules = [
        [],
        [],
        ["many_symbols"],
        ["bullet_lines"],
        ["bullet_lines", "duplicate_lines"],
    ]
    failed_rules += [["too_few_words", "many_symbols"]]
    return make_df(
        spark,
        "failures long, n_words long",
        [(rule_mask(names), 10) for names in failed_rules],
    )


def test_policy_versions_apply_to_stored_rule_results_without_text(ledger):
    assert [
        apply_policy(ledger, policy).where("kept").count()
        for policy in POLICIES.values()
    ] == [5, 4, 3, 3]


def test_ablations_report_data_recovered_by_dropping_each_rule(ledger):
    actual = (
        compute_rule_ablations(ledger)
        .where("policy_version = 3 AND failing_docs > 0")
        .drop("policy_version")
    )
    expected = [
        ("many_symbols", 3, 2, 1, 10, 0),
        ("bullet_lines", 3, 2, 1, 10, 0),
        ("duplicate_lines", 3, 1, 1, 10, rule_mask(["bullet_lines"])),
        ("too_few_words", 3, 1, 0, 0, rule_mask(["many_symbols"])),
    ]
    assert_rows(actual, expected)
    assert_rows(compute_rule_ablations(ledger.limit(0)), [])


def test_preserves_duplicates_and_overwrites_colliding_columns(spark):
    docs = make_df(
        spark,
        "n_words string, failures string, kept string, text string",
        [("old", None, "old", "a b")] * 2,
    )
    assert_rows(
        apply_policy(evaluate_rules(docs)).select("n_words", "kept"), [(2, False)] * 2
    )
    assert_rows(evaluate_rules(docs.limit(0)), [])


def test_sample_corpus_is_evaluated_without_python_udfs_or_shuffles(
    spark, small_source
):
    verdicts = document_rule_verdicts(spark, small_source)
    assert not any(
        node in get_physical_plan(verdicts) for node in ("Python", "Arrow", "Exchange")
    )
    texts = dict(
        to_sorted_tuples(
            read_corpus_table(spark, small_source, "documents").select("doc_id", "text")
        )
    )
    quality_labels = dict(
        to_sorted_tuples(
            read_corpus_table(spark, small_source, "labels").select("doc_id", "quality")
        )
    )
    actual = to_sorted_tuples(
        verdicts.select("doc_id", *BASE_METRIC_COLUMNS, "base_failed", "kept")
    )
    assert [row[:6] for row in actual] == [
        (doc_id, *measure(text)) for doc_id, text in texts.items()
    ]
    for doc_id, n_words, *_, n_repeat_words, base_failed, is_kept in actual:
        assert base_failed == (n_words < 20 or 100 * n_repeat_words > 30 * n_words)
        assert is_kept == (not base_failed and quality_labels.get(doc_id, is_kept) == 1)
    assert document_rule_ablations(spark, small_source).count() == len(RULES) * len(
        POLICIES
    )
