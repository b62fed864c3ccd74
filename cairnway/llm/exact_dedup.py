"""Exact deduplication against historical documents, using a minimal perfect hash of their digests.

The distinct historical digests are partitioned into shards. Each shard is one row of the index: a
minimal perfect hash whose slots hold the full digests and the ids of their canonical documents. New
documents are looked up by digest, and unmatched ones are deduplicated within the batch. A document is
dropped only after a byte-for-byte comparison with the canonical document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from cairnway.llm.arrays import flatten_bytes
from cairnway.llm.bits import BitVector, PerfectHash
from cairnway.llm.corpus import Documents, as_corpus, prepare_join_side, stored
from cairnway.operators.skew import skew_join
from cairnway.session import SHUFFLE_PARTITIONS_CONF

_DIGEST_WORDS = 4
_SHARDS_PER_PARTITION = 4
_INDEX_SCHEMA = "shard bigint, level_sizes array<bigint>, placed binary, digests binary, winners binary"


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, the most common case."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


@dataclass(frozen=True)
class HistoryIndex:
    """An `index` of historical documents in up to `shards` rows, with their `texts` for byte-level verification.

    The index is a plain table, so it can be written out and reused for any number of later batches.
    """

    index: DataFrame
    shards: int
    texts: DataFrame
    digest: Callable[[Column], Column] = sha256


def index_history(
    docs: Documents,
    digests_per_shard: int = 2**17,
    digest: Callable[[Column], Column] = sha256,
) -> HistoryIndex:
    """Index documents by the 32-byte `digest` of their normalised text, keeping the smallest id per digest."""
    corpus = as_corpus(docs)
    num_partitions = int(corpus.spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    num_shards = max(
        _SHARDS_PER_PARTITION * num_partitions, corpus.size // digests_per_shard + 1
    )
    canonical_ids = corpus.texts.groupBy(
        digest(normalise_whitespace("text")).alias("digest")
    ).agg(expr("min(doc_id) AS winner"))
    index = (
        _with_shard(canonical_ids, num_shards)
        .groupBy("shard")
        .applyInArrow(_index_shard, _INDEX_SCHEMA)
    )
    return HistoryIndex(stored(index), num_shards, corpus.texts, digest)


def dedup_exact(
    docs: Documents, history: HistoryIndex, task_digests: int = 2**18
) -> DataFrame:
    """Select the canonical document for each group of texts that match after ASCII whitespace normalisation.

    Returns one row per document with `keep_id`, `group_size` (counting only documents in `docs`), `kept`
    and `digest`. A text found in the history maps to its historical canonical id; any other maps to the
    smallest id in its group. `docs` may include historical documents, provided their texts are unchanged.
    Null and empty texts are equal; leading and trailing whitespace is collapsed, not trimmed. Rows with a
    null id are dropped and the rest are deduplicated by id. `task_digests` limits the lookups per task.
    """
    corpus = as_corpus(docs)
    digests = stored(
        corpus.texts.select(
            "doc_id", history.digest(normalise_whitespace("text")).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        expr("min(doc_id) AS first"), expr("count(*) AS claims")
    )
    canonical_ids = stored(
        _look_up_history(
            groups, history, corpus.size // (history.shards * task_digests) + 1
        )
    )
    joined = skew_join(digests, canonical_ids, ["digest"], "inner", ("doc_id",))
    assignments = stored(
        joined.withColumn("keep_id", coalesce("winner", "first")).drop("first")
    )

    # Handle hash collisions: texts that match the canonical digest but not its bytes are regrouped by full text.
    collisions = stored(
        _find_false_duplicates(
            assignments.where("doc_id != keep_id"), corpus.texts, history.texts
        )
    )
    if not collisions.isEmpty():
        collision_counts = prepare_join_side(
            collisions.groupBy("keep_id").agg(expr("count(*) AS lost"))
        )
        verified = assignments.join(collisions, "doc_id", "left_anti").join(
            collision_counts, "keep_id", "left"
        )
        regrouped = stored(
            collisions.groupBy("text").agg(
                expr("min(doc_id) AS keep_id"), expr("count(*) AS claims")
            )
        )
        assignments = verified.withColumn(
            "claims", expr("claims - coalesce(lost, 0)")
        ).unionByName(
            collisions.drop("keep_id").join(regrouped, "text"), allowMissingColumns=True
        )
    return assignments.selectExpr(
        "doc_id",
        "keep_id",
        "claims AS group_size",
        "doc_id = keep_id AS kept",
        "digest",
    )


def dedup_corpus(docs: Documents) -> DataFrame:
    """Run `dedup_exact` on a standalone corpus, keeping the smallest id in each group.

    Ids are assumed to increase over time: documents up to the median id form the history against which
    all documents are looked up.
    """
    corpus = as_corpus(docs)
    median_id = corpus.rows.selectExpr(
        "coalesce(approx_percentile(doc_id, 0.5, 100), 0)"
    ).first()[0]
    return dedup_exact(
        corpus, index_history(corpus.rows.where(col("doc_id") <= median_id))
    )


def _with_shard(rows: DataFrame, num_shards: int) -> DataFrame:
    return rows.withColumn("shard", pmod(xxhash64("digest"), lit(num_shards)))


def _digest_words(rows: pa.Table) -> np.ndarray:
    return (
        flatten_bytes(rows["digest"].combine_chunks())[0]
        .view("<u8")
        .reshape(rows.num_rows, _DIGEST_WORDS)
    )


def _index_shard(rows: pa.Table) -> pa.Table:
    digests = _digest_words(rows)
    perfect_hash = PerfectHash.of(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    row = {
        "shard": rows["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "placed": perfect_hash.placed.packed,
        "digests": digests[slot_order].tobytes(),
        "winners": rows["winner"].to_numpy()[slot_order].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([row])


def _look_up_history(
    groups: DataFrame, history: HistoryIndex, num_replicas: int
) -> DataFrame:
    """Add each digest's historical `winner`, or null. The index is replicated for batches far larger than the history."""
    probes = _with_shard(groups, history.shards).withColumn(
        "replica", pmod(F.hash("digest"), lit(num_replicas))
    )
    index = history.index.withColumn(
        "replica", expr(f"explode(sequence(0, {num_replicas - 1}))")
    )
    cogrouped = probes.groupBy("shard", "replica").cogroup(
        index.groupBy("shard", "replica")
    )
    return cogrouped.applyInArrow(
        _probe_shard, "digest binary, first bigint, claims bigint, winner bigint"
    )


def _probe_shard(probes: pa.Table, index: pa.Table) -> pa.Table:
    canonical_ids = pa.nulls(probes.num_rows, pa.int64())
    if index.num_rows and probes.num_rows:
        shard = index.to_pylist()[0]
        digests = _digest_words(probes)
        slots = PerfectHash(shard["level_sizes"], BitVector(shard["placed"])).slots(
            digests
        )
        slot_digests = np.frombuffer(shard["digests"], "<u8").reshape(
            -1, _DIGEST_WORDS
        )[slots]
        canonical_ids = pa.array(
            np.frombuffer(shard["winners"], "<i8")[slots],
            mask=(slot_digests != digests).any(axis=1),
        )
    return probes.select(["digest", "first", "claims"]).append_column(
        "winner", canonical_ids
    )


def _find_false_duplicates(
    candidates: DataFrame, texts: DataFrame, historical_texts: DataFrame
) -> DataFrame:
    """Return the candidate duplicates whose normalised text differs from the canonical document's."""

    def fetch_texts(source: DataFrame, doc_ids: DataFrame) -> DataFrame:
        return source.join(prepare_join_side(doc_ids), "doc_id").withColumn(
            "text", normalise_whitespace("text")
        )

    def fetch_canonical(source: DataFrame, condition: str) -> DataFrame:
        return fetch_texts(
            source,
            candidates.where(condition).selectExpr("keep_id AS doc_id").distinct(),
        )

    canonical_texts = fetch_canonical(historical_texts, "winner IS NOT NULL").union(
        fetch_canonical(texts, "winner IS NULL")
    )
    candidate_texts = fetch_texts(
        texts, candidates.select("doc_id", "keep_id", "digest")
    )
    text_pairs = candidate_texts.join(
        stored(canonical_texts.toDF("keep_id", "original")), "keep_id"
    )
    return text_pairs.where("NOT text <=> original").drop("original")
