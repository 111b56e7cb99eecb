"""Tokenize documents using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
import struct
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from cartwake.llm.arrays import (
    RaggedArray,
    map_text_blocks,
    dictionary_encode,
    lengths_to_offsets,
    iter_text_blocks,
)

ID_BYTES = 4

_BLOCK_BYTES = 3 << 20
_CALL_BYTES = 1 << 16
_MEMORY_BYTES = 32 << 20
_MAX_CACHED_BLOCKS = 1_000
_CHUNKS_PER_RUN = 64
_ASCII_SPACES = list(b" \t\n\r")
_ASCII_LETTERS = list(string.ascii_letters.encode())
_PUNCTUATION = b".,;:!?"
# UTF-8 lead bytes of all characters that are, or might be treated as, whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def token_id_to_bytes(token_id: int) -> bytes:
    """Serialize a token id as a little-endian unsigned 32-bit integer."""
    return struct.pack("<I", token_id)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and isinstance(model, BPE)
        and (
            pre_tokenizer.use_regex,
            pre_tokenizer.add_prefix_space,
            tokenizer.normalizer,
        )
        == (True, False, None)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
    )


class Encoder:
    """Caching batch encoder that produces exactly the same ids as tokenizing each full text.

    Byte-level BPE never merges across the last whitespace before a word, or between a letter and the punctuation after
    it. Texts are split into chunks at these boundaries, and only chunks missing from the in-process cache are
    tokenized, which is several times faster. Other tokenizer types fall back to encoding the full texts.
    """

    def __init__(self, definition: str, memory_bytes: int = _MEMORY_BYTES) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._by_chunks = _is_plain_byte_level(self._tokenizer)
        self._is_space = np.isin(np.arange(256), _ASCII_SPACES)
        self._starts_word = ~np.isin(
            np.arange(256),
            _WHITESPACE_LEAD_BYTES + [token[0] for token in added_tokens.values()],
        )
        self._is_letter = np.isin(np.arange(256), _ASCII_LETTERS)
        self._ends_word = np.isin(
            np.arange(256), list(set(_PUNCTUATION).difference(*added_tokens.values()))
        )
        ids = range(self._tokenizer.get_vocab_size())
        self._token_bytes = np.fromiter(
            (
                len(added_tokens.get(token_id) or self._tokenizer.id_to_token(token_id))
                for token_id in ids
            ),
            int,
        )
        self._memory_bytes = memory_bytes
        self._known = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as bytes. Duplicate texts, such as those in a data mixture, are encoded once."""
        distinct_texts, indices = dictionary_encode(texts)
        return self._encode_distinct(distinct_texts).take(indices)

    def _encode_distinct(self, texts: pa.Array) -> pa.Array:
        if not self._by_chunks:
            return self._through_tokenizer(texts)
        text_bytes = RaggedArray.from_binary(texts)
        is_boundary = self._safe_cuts(text_bytes)
        is_boundary[text_bytes.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        distinct_chunks, indices = dictionary_encode(
            RaggedArray(text_bytes.values, chunk_offsets).to_binary()
        )
        ids = RaggedArray.from_binary(self._recalled(distinct_chunks).take(indices))
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(chunk_offsets, text_bytes.offsets)]
        ).to_binary()

    def _safe_cuts(self, rows: RaggedArray) -> np.ndarray:
        """Return a mask of the byte offsets that are safe to split at: whitespace before a word or punctuation after."""
        is_boundary = np.zeros(len(rows.values) + 1, bool)
        candidates = np.flatnonzero(rows.values[:-1] <= max(_PUNCTUATION))
        prev_bytes, current_bytes, next_bytes = (
            rows.values[candidates + shift] for shift in (-1, 0, 1)
        )
        follows_word = (
            self._ends_word[current_bytes]
            & self._is_letter[prev_bytes]
            & (candidates > 0)
        )
        is_boundary[candidates] = (
            self._is_space[current_bytes] & self._starts_word[next_bytes]
        ) | follows_word
        is_boundary[rows.offsets - 1] = False
        return is_boundary

    def _recalled(self, chunks: pa.Array) -> pa.Array:
        """Look up the token ids of distinct chunks, encoding and caching any cache misses.

        When the cache is full, its newer half is evicted because it holds the less frequent chunks.
        """
        while (
            self._known.nbytes > self._memory_bytes
            or self._known["chunk"].num_chunks > _MAX_CACHED_BLOCKS
        ):
            batches = self._known.to_batches()
            self._known = pa.Table.from_batches(
                batches[: len(batches) // 2], self._known.schema
            )
        match_indices = pc.index_in(self._known["chunk"], chunks)
        hit_indices = np.asarray(match_indices.drop_null(), np.int64)
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        new_ids = self._encode_chunks(new_chunks)
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        if len(new_chunks):
            self._known = pa.concat_tables(
                [self._known, pa.table({"chunk": new_chunks, "ids": new_ids})]
            )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Concatenate chunks into runs where safe, encode them, and split the ids per chunk by token byte length."""
        chunk_bytes = RaggedArray.from_binary(chunks)
        starts_run = ~self._safe_cuts(chunk_bytes)[chunk_bytes.offsets] | (
            np.arange(len(chunk_bytes) + 1) % _CHUNKS_PER_RUN == 0
        )
        runs = (
            RaggedArray(chunk_bytes.values, chunk_bytes.offsets[starts_run])
            .to_binary()
            .cast(pa.string())
        )
        ids = RaggedArray.from_binary(self._through_tokenizer(runs)).values.view("<u4")
        return RaggedArray(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), chunk_bytes.offsets
            ),
        ).to_binary()

    def _through_tokenizer(self, texts: pa.Array) -> pa.Array:
        encoded_blocks = []
        for block in iter_text_blocks(texts, _CALL_BYTES):
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    block.to_pylist(), add_special_tokens=False
                )
            ]
            ids = RaggedArray(
                np.fromiter(chain.from_iterable(id_lists), "<u4"),
                lengths_to_offsets(np.fromiter(map(len, id_lists), int)),
            )
            encoded_blocks.append(ids.to_binary())
        return pa.concat_arrays(encoded_blocks)


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``: the token ids of each full text followed by ``end_id``, as little-endian unsigned 32-bit integers.

    ``tokenizer_path`` points to a tokenizer JSON file, which only needs to be readable on the driver. No other special
    tokens are added. A null text is treated as empty. Duplicate rows are preserved, and an existing ``ids`` column is
    overwritten.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder there also preserves its cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode_block(block: pa.Array) -> dict:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return {"ids": broadcast_state.value["encoder"].encode(block)}

    ids = map_text_blocks(
        encode_block, "ids binary", col(text_col).cast("string"), _BLOCK_BYTES
    )["ids"]
    return docs.withColumn("ids", concat(ids, lit(token_id_to_bytes(end_id))))
