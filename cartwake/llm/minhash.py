"""Near-duplicate detection with MinHash LSH: generate candidates by banding, then verify on full shingle sets.

1. A single pass computes each document's shingle set fingerprint and its MinHash signature, using universal hashing.
2. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
3. Representatives that match on a whole band share a bucket. Within a bucket, those with sufficiently similar
   signatures are linked, and the connected components of these links are the *candidate groups*.
4. Within a candidate group, links are verified on the full sets. Their connected components are the result.

Neither buckets nor candidate groups are capped or expanded into pairs; see :mod:`cartwake.llm.linking`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cartwake.llm.arrays import RaggedArray, map_text_blocks, splitmix64, split_words
from cartwake.llm.components import star_components
from cartwake.llm.frames import SaltedGroups, split_by_bloom_filter, with_struct_fields
from cartwake.llm.linking import PIECE_TOKENS, JaccardSimilarity, link_within_groups
from cartwake.workspace import materialize

_MIN_HASH_BYTES = 2
_ODD_MULTIPLIER = 0x9E3779B1
# Signature similarity may fall this many standard deviations below the threshold before a pair is discarded.
_TOLERANCE_STDDEVS = 5


@dataclass(frozen=True)
class MinHash:
    """Shingling, similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 5 in a million for a pair exactly at the threshold, and about
    1 in 20 million at similarity 0.8. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and words, bands and rows must be positive"
            )

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted, distinct shingle hashes. A text with too few words becomes a single shingle."""
        vocabulary, words = split_words(pc.ascii_lower(texts))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        ngram_hashes = words = words.holding(word_hashes[words.values])
        for _ in range(self.shingle_words - 1):
            ngram_hashes = words.holding(
                splitmix64(ngram_hashes.shifted(0).values) + words.values
            )
        first_complete = np.minimum(words.lengths(), self.shingle_words) - 1
        shingles = ngram_hashes.where(
            words.positions() >= np.repeat(first_complete, words.lengths())
        )
        for row in shingles:
            row.sort()
        return shingles.where(
            (shingles.values != shingles.shifted(0).values)
            | (shingles.positions() == 0)
        )

    def sketch(self, texts: pa.Array) -> dict:
        """Return each text's shingle count, 128-bit set fingerprint, and signature with 16 bits per MinHash value."""
        sets = self.shingle_sets(texts)
        non_empty = sets.lengths() > 0
        starts = sets.offsets[:-1][non_empty]
        keys = splitmix64(sets.values).astype(np.uint32)
        min_hashes = np.zeros((len(sets), self.hashes), np.uint32)
        hash_params = splitmix64(
            np.arange(self.hashes, dtype=np.uint64)
            + np.uint64(xxhash.xxh64_intdigest(str(self.seed)))
        )
        for column, (multiplier, increment) in enumerate(
            hash_params.view(np.uint32).reshape(-1, 2)
        ):
            min_hashes[non_empty, column] = np.minimum.reduceat(
                keys * (multiplier | 1) + increment, starts
            )
        signatures = ((min_hashes * np.uint32(_ODD_MULTIPLIER)) >> 16).astype(np.uint16)
        return {
            "n_shingles": sets.lengths(),
            "fingerprint": [xxhash.xxh3_128_digest(row) for row in sets],
            "signature": [row.tobytes() for row in signatures],
        }

    def on_signatures(self) -> JaccardSimilarity:
        """Return the candidate filter: a minimum match count, as a Jaccard similarity of (position, MinHash) sets."""

        def to_indexed_hashes(signatures: pa.Array) -> RaggedArray:
            min_hashes = RaggedArray.from_binary(signatures, np.uint16)
            return min_hashes.holding(min_hashes.positions() << 16 | min_hashes.values)

        stddev = math.sqrt(self.hashes * self.threshold * (1 - self.threshold))
        min_matches = max(
            1, math.floor(self.hashes * self.threshold - _TOLERANCE_STDDEVS * stddev)
        )
        return JaccardSimilarity(
            to_indexed_hashes, Fraction(min_matches, 2 * self.hashes - min_matches)
        )

    def on_texts(self) -> JaccardSimilarity:
        """Return the Jaccard similarity on full shingle sets, used to verify candidates."""
        return JaccardSimilarity(
            self.shingle_sets, Fraction(self.threshold).limit_denominator(10_000)
        )


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
    piece_tokens: int = PIECE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row, ignoring other columns.

    Texts are ASCII-lowercased and split on ASCII whitespace. ``component_id`` is the smallest id in the document's
    connected component of near duplicates, and ``kept`` marks the document with that id. Null or blank texts have no
    shingles and are never linked. Rows with a null id are not linked either; they get a null component and are kept.
    Duplicate rows get the same result. If different texts share an id, the one with the smallest fingerprint is used
    for all of them.
    """
    df = docs.select(
        col(doc_id).cast("long").alias("id"), col(text).cast("string").alias("payload")
    )
    df = df.withColumn("text_hash", xxhash64("payload"))
    sketch = map_text_blocks(
        minhash.sketch,
        "n_shingles long, fingerprint binary, signature binary",
        col("payload"),
    )
    sketches_df = materialize(with_struct_fields(df, sketch).drop("payload"))

    min_sketch = F.min(
        struct("fingerprint", "text_hash", "n_shingles", "signature")
    ).alias("sketch")
    by_id_df = (
        sketches_df.where("id IS NOT NULL AND n_shingles > 0")
        .groupBy("id")
        .agg(min_sketch)
        .select("id", "sketch.*")
    )
    by_fingerprint = SaltedGroups(by_id_df, "fingerprint", spread_by="id")
    by_id_df = materialize(
        by_fingerprint.join(by_fingerprint.totals(representative=F.min("id"))).drop(
            "fingerprint"
        )
    )
    representatives_df = by_id_df.where("id = representative")

    groups_df = _find_candidate_groups(representatives_df, minhash, piece_tokens)
    prefiltered_df, _ = split_by_bloom_filter(df, "id", groups_df.select("id"))
    candidates_df = materialize(
        prefiltered_df.join(groups_df, ["id", "text_hash"]).distinct()
    )
    links_df = link_within_groups(
        candidates_df.select("group", "id", "tokens"),
        candidates_df.select("id", "payload"),
        minhash.on_texts(),
        piece_tokens,
    )

    components_df = star_components(
        links_df.union(by_id_df.select("id", "representative"))
    ).toDF("id", "component")
    component = when(col("n_shingles") > 0, coalesce("component", "id")).otherwise(
        col("id")
    )
    return sketches_df.join(components_df, "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _find_candidate_groups(
    representatives_df: DataFrame, minhash: MinHash, piece_tokens: int
) -> DataFrame:
    """Return documents whose signature is similar to another's, with their connected component as ``group``."""
    band_bytes = minhash.band_rows * _MIN_HASH_BYTES
    bands_df = representatives_df.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members_df = bands_df.select(
        bucket.alias("group"), "id", lit(minhash.hashes).cast("long").alias("tokens")
    )
    signatures_df = representatives_df.select("id", col("signature").alias("payload"))
    candidate_links_df = link_within_groups(
        members_df, signatures_df, minhash.on_signatures(), piece_tokens
    )
    sizes_df = representatives_df.select(
        "id", "text_hash", col("n_shingles").alias("tokens")
    )
    return materialize(
        star_components(candidate_links_df).toDF("id", "group").join(sizes_df, "id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, unchanged, with one copy of repeated rows."""
    duplicates_df = (
        find_near_duplicates(docs, minhash, doc_id, text)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates_df = materialize(duplicates_df.where("NOT kept OR count > 1"))
    dropped_df = duplicates_df.where("NOT kept").select("doc_id")
    candidates_df, unique_df = split_by_bloom_filter(
        docs, doc_id, duplicates_df.select("doc_id")
    )
    retained_df = candidates_df.join(
        dropped_df, candidates_df[doc_id] == dropped_df["doc_id"], "left_anti"
    )
    return unique_df.union(retained_df.dropDuplicates([doc_id, text]))
