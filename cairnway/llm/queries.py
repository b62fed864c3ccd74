"""Predefined text queries over the `documents`, `labels` and `benchmark` tables in a data directory.

Each query returns one row per document. Large outputs, such as token ids, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from cairnway.llm import bpe
from cairnway.llm.corpus import as_corpus
from cairnway.llm.decontamination import find_contamination
from cairnway.llm.exact_dedup import dedup_corpus
from cairnway.llm.jaccard_join import jaccard_join
from cairnway.llm.line_dedup import dedup_lines
from cairnway.llm.paragraph_dedup import dedup_paragraphs
from cairnway.llm.quality import train_quality_model
from cairnway.llm.repeat_dedup import dedup_repeats
from cairnway.llm.sharding import assign_shards
from cairnway.llm.token_files import read_token_files, write_token_files
from cairnway.llm.tokenizer import ByteBpe
from cairnway.sources.filesystem import create_scratch_folder
from cairnway.sources.inputs import table_path

# Selects the 20% of documents that are held out of training to evaluate the classifier.
HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 5 = 0"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join(read_table(spark, data_dir), width=3, threshold=0.9)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the holdout set."""
    corpus = as_corpus(read_table(spark, data_dir))
    model = train_quality_model(
        corpus, read_table(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_FILTER})")
    )
    return model.score(corpus, threshold=0.3).selectExpr(
        "doc_id", f"{HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line sequences, keeping the first occurrence."""
    return dedup_lines(read_table(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_removed", "bigint(size(spans)) AS n_spans", "text"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and long passages, keeping the first occurrence."""
    return dedup_paragraphs(read_table(spark, data_dir)).selectExpr(
        "doc_id", "n_bytes", "n_removed", "bigint(size(spans)) AS n_spans", "text"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = ByteBpe(spark)
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir), tokenizer), tokenizer
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the document to keep for each distinct text after whitespace normalization."""
    dedup_results = dedup_corpus(read_table(spark, data_dir))
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts.

    Changing the shard count rebalances from scratch, so `grown_shard` is always null.
    """
    return assign_shards(read_table(spark, data_dir), shards=24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report removal counts and a digest of the remaining bytes."""
    return dedup_repeats(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_id_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files with end-of-document id 2, then read them back and summarize them."""
    output_dir = output or create_scratch_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir), output_dir, ByteBpe(spark), end_id=2)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "bigint(size(ids)) AS n_tokens", "crc32(packed) AS ids_crc32"
    )
