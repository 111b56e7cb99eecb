"""Heuristic quality rules that are evaluated once per document and stored as a failure bitmask.

The rule results hold each document's text metrics and one failure bit per rule. A versioned policy is a pair of masks
over those bits, so applying another policy or running a rule ablation never rescans the text. Uses only built-in Spark
expressions, and evaluating the rules requires no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartwake.functions.columns import sum_if
from cartwake.llm.frames import let, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WINDOW_WORDS = 8

# Failure condition for each rule. Append only: a rule's position here is its bit in persisted failure bitmasks.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "4 * n_symbols > n_words",
    "mostly_capitals": "2 * n_capitals > n_letters",
    "few_letters": "2 * n_letters < word_chars",
    "placeholder_text": "n_placeholders > 0",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "truncated_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "stuttering": "100 * n_echo_words > 30 * n_words",
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return reduce(operator.or_, (1 << list(RULES).index(name) for name in names), 0)


@dataclass(frozen=True)
class FilterPolicy:
    """Keeps documents that fail no rule in the ``fatal`` mask and at most ``tolerance`` rules in ``warning``."""

    fatal: int
    warning: int = 0
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the ``failures`` bitmask passes this policy."""
        warning_count = bit_count(failures.bitwiseAND(self.warning))
        return (failures.bitwiseAND(self.fatal) == 0) & (
            warning_count <= self.tolerance
        )


_SHAPE_RULES_MASK = rule_mask(["too_few_words", "repeated_passages"])
_CHARACTER_RULES_MASK = rule_mask(
    ["many_symbols", "mostly_capitals", "few_letters", "placeholder_text"]
)
_LAYOUT_RULES_MASK = rule_mask(
    [
        "odd_word_length",
        "duplicate_lines",
        "bullet_lines",
        "truncated_lines",
        "unfinished_lines",
    ]
)

POLICIES = {
    1: FilterPolicy(_SHAPE_RULES_MASK),
    2: FilterPolicy(_SHAPE_RULES_MASK | _CHARACTER_RULES_MASK),
    3: FilterPolicy(
        _SHAPE_RULES_MASK | _CHARACTER_RULES_MASK, _LAYOUT_RULES_MASK, tolerance=1
    ),
    4: FilterPolicy(
        _SHAPE_RULES_MASK | _CHARACTER_RULES_MASK | rule_mask(["stuttering"]),
        _LAYOUT_RULES_MASK,
        tolerance=1,
    ),
}
BASE_POLICY = POLICIES[1]
CURRENT_POLICY = POLICIES[4]


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each eight-word sliding window by doubling the window width three times."""

    def double_width(hashes: Column, width: int) -> Column:
        def hash_pairs(half_hashes: Column) -> Column:
            count = greatest(size(half_hashes) - width, lit(0))
            halves = F.slice(half_hashes, 1, count), F.slice(
                half_hashes, width + 1, count
            )
            return zip_with(*halves, lambda left, right: xxhash64(left, right))

        return let(hashes, hash_pairs)

    return reduce(
        double_width, (1, 2, 4), transform(words, lambda word: xxhash64(word))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, index - 1)["hash"],
                get(sorted_windows, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(_WINDOW_WORDS))

        return aggregate(
            transform(starts, count_newly_covered),
            lit(0),
            lambda acc, count: acc + count,
        )

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)


def _text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace(text, pattern, ""))

    def count_lines_starting_with(prefixes: list[str]) -> Column:
        return size(
            F.filter(lines, lambda line: substring(ltrim(line), 1, 1).isin(prefixes))
        )

    def count_lines_ending_with(pattern: str) -> Column:
        return size(
            F.filter(
                lines,
                lambda line: substring(rtrim(line, lit(" \t\r")), -3, 3).rlike(pattern),
            )
        )

    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars_excluding("[^#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        "n_echo_words": size(
            F.filter(words, lambda word, index: word == get(words, index - 1))
        ),
        "n_letters": count_chars_excluding(r"[^\p{L}\p{M}]+"),
        "n_capitals": count_chars_excluding(r"\P{Lu}+"),
        "n_placeholders": regexp_count(text, lit("[Ll]orem [Ii]psum")),
        "n_lines": size(lines),
        "n_bullet_lines": count_lines_starting_with(["-", "*", "•", "‣", "◦"]),
        "n_ellipsis_lines": count_lines_ending_with(r"(\.\.\.|…)$"),
        "n_finished_lines": count_lines_ending_with(r"""[.!?。！？"'”»]$"""),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def evaluate_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add metrics for each document's full text and a ``failures`` bitmask of the rules that it fails.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored. ``n_dup_lines``
    counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words in any eight-word window that
    occurs more than once. A null text is treated as empty, so all its metrics are zero and it fails ``too_few_words``.
    Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """
    text = coalesce(col(text_col).cast("string"), lit(""))
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = let(
        all_words,
        lambda words: let(
            non_blank_lines, lambda lines: _text_metrics(text, words, lines)
        ),
    )
    failure_bits = (
        expr(condition).cast("long") * rule_mask([name])
        for name, condition in RULES.items()
    )
    return with_struct_fields(docs, metrics).withColumn(
        "failures", reduce(operator.add, failure_bits)
    )


def apply_policy(
    rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's ``kept`` flag and a comma-separated list of ``failed_rules`` to the rule results."""
    failed_names = (
        when(col("failures").bitwiseAND(rule_mask([name])) != 0, name) for name in RULES
    )
    return rule_results.withColumns(
        {
            "kept": policy.keeps(col("failures")),
            "failed_rules": concat_ws(",", *failed_names),
        }
    )


def compute_rule_ablations(rule_results: DataFrame) -> DataFrame:
    """Compute the impact of each rule under each policy version in one aggregation over the distinct failure bitmasks.

    ``failing_docs`` counts the documents that fail the rule. ``regained_docs`` and ``regained_words`` count what would
    be kept in addition to ``kept_docs`` if the rule were disabled. ``implied`` is the bitmask of other rules that every
    failing document also fails; if it includes a fatal rule, this rule is redundant. Empty input yields no rows.
    """
    bitmask_counts = rule_results.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(rule_mask([name])).alias("bit"))
            for name in RULES
        )
    )
    other_failures = col("failures").bitwiseAND(bitwise_not("bit"))
    policy_results = [
        struct(
            lit(version).alias("policy_version"),
            policy.keeps(col("failures")).alias("kept"),
            (policy.keeps(other_failures) & ~policy.keeps(col("failures"))).alias(
                "regained"
            ),
        )
        for version, policy in POLICIES.items()
    ]
    fails_rule = other_failures != col("failures")
    return (
        bitmask_counts.select("*", inline(rules))
        .select("*", inline(array(*policy_results)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if(col("kept"), "docs").alias("kept_docs"),
            sum_if(fails_rule, "docs").alias("failing_docs"),
            sum_if(col("regained"), "docs").alias("regained_docs"),
            sum_if(col("regained"), "words").alias("regained_words"),
            coalesce(bit_and(when(fails_rule, other_failures)), lit(0)).alias(
                "implied"
            ),
        )
    )
