"""Fuzz the column parsers against plain Python references, using thousands of deliberately corrupted strings."""

from __future__ import annotations

import json
import random
import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql.functions import size

from cartwake.functions.json_text import parse_json_counts, parse_json_fields
from cartwake.functions.labels import normalize_text
from cartwake.functions.times import parse_time, format_time, utc_day
from cartwake.operators.clicks import parse_records
from tests.support import assert_rows, make_df

EPOCH = datetime(1970, 1, 1)


def generate_corrupted_strings(
    originals: Sequence[str], alphabet: str, count: int = 5_000
) -> list[str]:
    """Generate distinct strings within three character insertions, deletions or substitutions of an original."""
    rng, texts = random.Random(0), set(originals)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def create_string_df(spark, texts: Sequence[str], column_name: str = "text"):
    return make_df(spark, f"{column_name} string", [(text,) for text in texts])


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    def build_expected_row(text: str) -> tuple:
        try:
            timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return text, None, None, None
        return (
            (text, timestamp, timestamp.date(), text)
            if str(timestamp) == text
            else (text, None, None, None)
        )

    # Includes a leap day, a DST gap in the session time zone, and a date skipped by the 1582 Gregorian calendar reform.
    originals = [
        "2024-02-29 23:59:59",
        "2025-03-09 02:30:00",
        "1582-10-10 00:00:00",
        "0001-01-01 00:00:00",
    ]
    texts = generate_corrupted_strings(originals, "0123456789-: TZ+.\n٣")
    time_col = parse_time("text")
    assert_rows(
        create_string_df(spark, texts).select(
            "text", time_col, utc_day(time_col), format_time(time_col)
        ),
        map(build_expected_row, texts),
    )


def test_parse_records_splits_on_single_spaces(spark):
    def build_expected_row(line: str) -> tuple:
        fields = line.rstrip(" ").split(" ")
        if len(fields) >= 5 and re.fullmatch("[0-9]{1,13}", fields[0]):
            return (
                line,
                None,
                EPOCH + timedelta(milliseconds=int(fields[0])),
                *fields[1:5],
            )
        reject_reason = (
            "no_line"
            if fields == [""]
            else "too_few_fields" if len(fields) < 5 else "bad_time"
        )
        return line, reject_reason, *[None] * 5

    lines = generate_corrupted_strings(
        ["1742731289342 岚 b 7 91", "0 a b c d e", "1    x", "1 a b c ", " "],
        "   \t\n0-x　",
    )
    records_df = parse_records(create_string_df(spark, lines, "line"))
    assert_rows(records_df.drop("event_day"), map(build_expected_row, lines))


class JsonObjectPairs(list):
    """The key-value pairs of a JSON object in document order, including duplicate keys."""


def parse_strict_json(text: str):
    try:
        return json.loads(text, object_pairs_hook=JsonObjectPairs)
    except ValueError:
        return None


def test_parse_json_fields_accepts_only_well_formed_objects(spark):
    originals = [
        '{"a": "1", "b": [1, {"c": null}], "d": -1.5e3}',
        "{}",
        ' {"a":"\\u00e9\\n"} ',
    ]
    texts = generate_corrupted_strings(originals, "{}[],:\"'\\ 0e\n/")
    result_df = create_string_df(spark, texts).select(
        "text", parse_json_fields("text", "a").isNotNull()
    )
    assert_rows(
        result_df,
        [
            (text, isinstance(parse_strict_json(text), JsonObjectPairs))
            for text in texts
        ],
    )


def test_parse_json_counts_accepts_only_object_and_array_formats(spark):
    def build_expected_row(text: str) -> tuple:
        value = parse_strict_json(text)
        if type(value) is list and all(
            isinstance(item, JsonObjectPairs) and len(item) == 1 for item in value
        ):
            value = JsonObjectPairs(item[0] for item in value)
        if not isinstance(value, JsonObjectPairs) or len(dict(value)) < len(value):
            return text, None
        if not all(
            type(count) is int and -(2**63) <= count < 2**63 for _, count in value
        ):
            return text, None
        return text, [{"name": name, "count": count} for name, count in value]

    originals = [
        '{"3":9,"1":-5}',
        '[{"3":9}, {"1":0}]',
        '{"a\\":1,":922337203685477580}',
        "[]",
        '{"":1,"\\u0031":2}',
    ]
    texts = generate_corrupted_strings(originals, '{}[],:"\\ 0139.e-\t')
    assert_rows(
        create_string_df(spark, texts).select("text", parse_json_counts("text")),
        map(build_expected_row, texts),
    )


def test_parse_json_counts_does_not_truncate_long_input(spark):
    counts_json = json.dumps({f"{i}{'x' * 50}": i for i in range(20_000)})
    assert_rows(
        create_string_df(spark, [counts_json, counts_json + "}"]).select(
            size(parse_json_counts("text"))
        ),
        [(20_000,), (None,)],
    )


def test_normalize_text_lowercases_unicode_and_trims_spaces(spark):
    texts = generate_corrupted_strings(
        ["ÉCRAN", "İSTANBUL", "ΟΔΟΣ", "STRAẞE", "Ｌamp"], " \t　A", count=500
    )
    assert_rows(
        create_string_df(spark, texts).select("text", normalize_text("text")),
        [(t, t.strip(" ").lower()) for t in texts],
    )
