"""Jobs that run the corpus operators on a directory of ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Jobs that train a model exclude some rows from training and flag them as ``held_out``, so that their results can be
evaluated on unseen documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cartwake.llm.arrays import map_text_blocks, count_words
from cartwake.llm.embeddings import find_embedding_duplicates
from cartwake.llm.extraction import extract_main_text
from cartwake.llm.language import identify_language, train_language_models
from cartwake.llm.minhash import find_near_duplicates
from cartwake.llm.mixing import assign_cyclic_weights, plan_mixture
from cartwake.llm.packing import assemble_sequences, pack_documents
from cartwake.llm.quality import score_quality, train_line_crf
from cartwake.llm.rules import (
    BASE_POLICY,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
)
from cartwake.llm.tokens import tokenize
from cartwake.workspace import materialize

EOS_TOKEN_ID = 0


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == holdout_fold).alias(
        "held_out"
    )


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each document's ``doc_id``, ``source`` and word count (``size``)."""
    word_count = map_text_blocks(
        lambda texts: {"words": count_words(texts)},
        "words long",
        col("text").cast("string"),
    )["words"]
    return materialize(
        docs.select("doc_id", col("source").cast("string"), word_count.alias("size"))
    )


def _tokenize_and_pack(docs: DataFrame, tokenizer_path: str | None) -> DataFrame:
    return pack_documents(
        tokenize(
            docs,
            tokenizer_path
            or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
            EOS_TOKEN_ID,
        )
    )


def build_packing_index(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with a checksum in place of their token ids.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    return (
        _tokenize_and_pack(docs, tokenizer_path)
        .withColumn("ids", crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each document's language, using models trained on three quarters of the documents."""
    docs = read_corpus_table(spark, source, "documents").select(
        "doc_id", _is_held_out(4, 2), "text", "lang"
    )
    return identify_language(
        docs, train_language_models(docs.where("NOT held_out"))
    ).drop("text", "lang")


def document_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's metrics, failed rules and filter results under the base and current policies."""
    rule_results = evaluate_rules(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )
    return apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        *("kept", "failures", "failed_rules"),
    )


def document_rule_ablations(spark: SparkSession, source: str) -> DataFrame:
    """Count the documents and words that each quality rule removes under each policy version."""
    return compute_rule_ablations(
        evaluate_rules(read_corpus_table(spark, source, "documents").select("text"))
    )


def document_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (Jaccard similarity of at least 0.75 on five-word shingles)."""
    return find_near_duplicates(read_corpus_table(spark, source, "documents"))


def document_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled from each document in a mixture with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    word_counts = compute_word_counts(read_corpus_table(spark, source, "documents"))
    mixture = plan_mixture(word_counts, assign_cyclic_weights(word_counts)).with_copies(
        word_counts
    )
    return mixture.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, using a model trained on two thirds of the documents."""
    docs = read_corpus_table(spark, source, "documents").select(
        "doc_id", _is_held_out(3, 1), "text"
    )
    model = train_line_crf(
        docs.where("NOT held_out"), read_corpus_table(spark, source, "labels")
    )
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, source, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_pieces(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed 1,024-token training sequences."""
    return build_packing_index(
        read_corpus_table(spark, source, "documents"), vocabulary
    )


def document_sequences(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Build training sequences padded to 1,024 token ids, and list the documents that each contains."""
    return assemble_sequences(
        _tokenize_and_pack(read_corpus_table(spark, source, "documents"), vocabulary),
        pad_id=EOS_TOKEN_ID,
    )


def vector_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each embedding to a near-duplicate cluster (same label and cosine similarity of at least 0.93)."""
    return find_embedding_duplicates(read_corpus_table(spark, source, "embeddings"))
