"""Tests for tokenization (against the reference tokenizer) and packing (by round trip and against linear first-fit)."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import shiftright
from tokenizers import Tokenizer

from cartwake.llm.packing import FirstFitPacker, assemble_sequences, pack_documents
from cartwake.llm.queries import document_pieces, read_corpus_table
from cartwake.llm.tokens import Encoder, tokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    prose,
    get_vocabulary_path,
)
from tests.support import assert_rows, to_sorted_tuples, make_df

WHITESPACE_CHARS = "  \n\n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{OGHAM SPACE MARK}\N{ZERO WIDTH SPACE}"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    "a",
    "the",
    "'s",
    "'",
    "é",
    "灯",
    "12",
    "!",
    "<",
]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def linear_first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    bin_loads, placements = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        )
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    return placements


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encoder = Encoder(
        Path(get_vocabulary_path(name)).read_text(encoding="utf-8"),
        memory_bytes=150_000,
    )
    for batch_size in (0, 1, 1, 3, 2_000, 2_000, 2_000):
        texts = [
            "".join(
                rng.choices(
                    [*EDGE_CASE_FRAGMENTS, "<|endoftext|>"], k=rng.randrange(14)
                )
            )
            for _ in range(batch_size)
        ]
        expected = [
            as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_tournament_tree_matches_linear_first_fit():
    lengths = random.Random(1).choices(range(1, 33), k=700)
    packer = FirstFitPacker(32)
    assert [packer.place(length) for length in lengths] == linear_first_fit(lengths, 32)


def test_group_is_packed_first_fit_decreasing(spark):
    lengths = sorted(random.Random(2).choices(range(1, 17), k=60), reverse=True)
    docs = make_df(
        spark,
        "doc_id long, ids binary",
        enumerate(as_bytes([7] * size) for size in lengths),
    )
    pieces = pack_documents(docs.repartition(4), capacity=16).select(
        "doc_id", "sequence_id", "offset"
    )
    assert_rows(
        pieces,
        [
            (doc_id, *placement)
            for doc_id, placement in enumerate(linear_first_fit(lengths, 16))
        ],
    )


def test_packing_round_trip_preserves_all_tokens_of_edge_case_rows(spark):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        prose(rng, 30_000),
        *(prose(rng, rng.randrange(40)) for _ in range(80)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = make_df(
        spark,
        "doc_id long, text string, ids string, start long",
        [(*row, "own", 0) for row in rows],
    )
    pieces = pack_documents(
        tokenize(docs, get_vocabulary_path(), end_id=9), capacity=64, group_documents=30
    )
    actual = Counter()
    for sequence in assemble_sequences(pieces, pad_id=1, capacity=64).collect():
        ids = list(struct.unpack("<64I", sequence.ids))
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths, strict=True):
            actual[(doc_id, *ids[:length])] += 1
            ids = ids[length:]
        assert ids == [1] * len(ids)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        expected.update(
            (doc_id, *ids[start : start + 64]) for start in range(0, len(ids), 64)
        )
    assert actual == expected


def test_heavily_duplicated_row_is_spread_across_groups(spark, large_scale):
    docs = make_df(
        spark,
        "doc_id long, ids binary",
        [(1, as_bytes([7]))] * 400 + [(2, None), (3, b"")],
    )
    groups = (
        pack_documents(docs, capacity=4, group_documents=50)
        .groupBy(shiftright("sequence_id", 32))
        .count()
    )
    sizes = [size for _, size in to_sorted_tuples(groups)]
    assert sum(sizes) == 400 and max(sizes) < 80


def test_sample_corpus_is_packed_densely_with_one_tokenizer_pass(spark, medium_source):
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    expected = []
    for doc_id, text in to_sorted_tuples(
        read_corpus_table(spark, medium_source, "documents").select("doc_id", "text")
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 1_024):
            piece = ids[start : start + 1_024]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(as_bytes(piece)), len(ids))
            )
    pieces = document_pieces(spark, medium_source)
    assert [
        get_physical_plan(pieces).count(node)
        for node in ("ArrowEvalPython", "Exchange")
    ] == [1, 1]
    actual = to_sorted_tuples(pieces)
    sequence_lengths = defaultdict(int)
    assert [row[:5] for row in actual] == expected
    for _, _, length, _, _, sequence_id, offset in sorted(
        actual, key=lambda row: row[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 1_024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1_024 * len(sequence_lengths)
