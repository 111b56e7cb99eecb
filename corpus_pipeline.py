"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The two filters are
trained on the labelled ``documents`` and ``labels`` tables in ``sf_dir``. All stages except the last return rows of
``docs`` unchanged, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwake.llm.language import filter_by_language_confidence, train_language_models
from cartwake.llm.minhash import drop_near_duplicates
from cartwake.llm.mixing import assign_cyclic_weights, plan_mixture
from cartwake.llm.quality import filter_by_quality, train_line_crf
from cartwake.llm.queries import (
    build_packing_index,
    read_corpus_table,
    compute_word_counts,
)
from cartwake.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or are not confidently classified as a labelled language."""
    return filter_by_language_confidence(
        docs, train_language_models(read_corpus_table(spark, sf_dir, "documents"))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and mostly low-quality documents. Without labels, only null and blank ones are dropped."""
    crf = train_line_crf(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return filter_by_quality(docs, crf)


def keep_one_of_each_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest ID. Null and blank texts are never duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match cyclic source weights 1, 2, 3. A null source sorts last."""
    word_counts = compute_word_counts(docs)
    return plan_mixture(word_counts, assign_cyclic_weights(word_counts)).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing index for 1,024-token sequences.

    Every copy of a repeated document is packed. A null text contributes only its end-of-text token.
    """
    return build_packing_index(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_duplicate),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
