"""Corpus pipeline: quality filtering, exact and near deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory, from which it
reads `labels` or `benchmark`. All but the last stage return the retained documents unchanged, including
extra columns. As in `cairnway.llm`, null text is treated as empty, rows without a `doc_id` are dropped,
rows that share a `doc_id` are deduplicated by keeping the maximum text, and empty input gives empty output.
Long texts are processed without truncation, so a task needs memory for a few dozen times a text's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.llm import bpe
from cairnway.llm.corpus import as_corpus, stored
from cairnway.llm.decontamination import find_contamination
from cairnway.llm.exact_dedup import dedup_corpus
from cairnway.llm.jaccard_join import jaccard_join
from cairnway.llm.quality import train_quality_model
from cairnway.llm.queries import HOLDOUT_FILTER, read_table
from cairnway.llm.tokenizer import ByteBpe
from cairnway.sources.filesystem import ScratchTableScope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and, if labelled documents exist, those rejected by a classifier trained on them."""
    corpus = as_corpus(docs)
    model = train_quality_model(
        corpus, read_table(spark, sf_dir, "labels").where(f"NOT ({HOLDOUT_FILTER})")
    )
    return corpus.without(model.score(corpus).where("predicted = 0")).where(
        r"string(text) RLIKE r'\S'"
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest ID. Empty texts count as duplicates."""
    corpus = as_corpus(docs)
    return corpus.without(dedup_corpus(corpus).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles). Texts without words are kept."""
    corpus = as_corpus(docs)
    return corpus.without(
        jaccard_join(corpus, width=5, threshold=0.8).where("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    corpus = as_corpus(docs)
    return corpus.without(
        find_contamination(corpus, read_table(spark, sf_dir, "benchmark")).where(
            "n_hit > 0"
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its `doc_id`, `n_tokens` and token `ids`. Empty text yields no tokens."""
    return bpe.encode(docs, ByteBpe(spark)).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    After each write, the stage's intermediate tables and the previous stage's output are freed.
    """
    docs = read_table(spark, sf_dir)
    previous_output_scope = ScratchTableScope()
    for _, stage in STAGES:
        with ScratchTableScope() as intermediate_scope:
            stage_output = stage(spark, docs, sf_dir)
        with ScratchTableScope() as output_scope:
            docs = stored(stage_output)
        intermediate_scope.free()
        previous_output_scope.free()
        previous_output_scope = output_scope
    return docs
