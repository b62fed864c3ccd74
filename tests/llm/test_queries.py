"""Tests for the queries and the corpus pipeline, run on the sample documents."""

import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cairnway.llm import queries, queries_sql
from cairnway.session import get_shared_folder
from tests.compare import assert_same_rows
from tests.llm import naive
from tests.llm.corpora import collect_by_doc_id

REFERENCE_SQL = {
    queries.ngram_jaccard_join: queries_sql.SIMILAR_DOCUMENT_GROUPS,
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_REPEATED_LINES,
    queries.exact_dedup: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.benchmark_decontamination: queries_sql.BENCHMARK_HITS,
}


def read_table_as_dict(data_dir, table_name):
    """Read a Parquet table as a dict mapping its first column to its second."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[1].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def sample(data_dir):
    return read_table_as_dict(data_dir, "documents")


@pytest.fixture(scope="module")
def sample_ids(sample, library):
    return {
        doc_id: library.encode(sample[doc_id] or "", add_special_tokens=False).ids
        for doc_id in sorted(sample)
    }


@pytest.fixture(scope="module")
def verdicts(spark, data_dir):
    return collect_by_doc_id(
        queries.quality_classifier(spark, data_dir), "held_out", "score", "predicted"
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(
            query(spark, data_dir),
            connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
        )


def test_quality_classifier_predicts_held_out_labels(data_dir, sample, verdicts):
    assert verdicts.keys() == sample.keys()
    for doc_id, (held_out, score, predicted) in verdicts.items():
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.3,
        )
    labels = read_table_as_dict(data_dir, "labels")
    confusion_matrix = Counter(
        (label, verdicts[doc_id][2])
        for doc_id, label in labels.items()
        if verdicts[doc_id][0]
    )
    assert confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.1 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path, verdicts):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label_expr = (
        f"if({queries.HOLDOUT_FILTER}, 1 - quality, quality) AS quality"
    )
    labels_df = queries.read_table(spark, data_dir, "labels")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        collect_by_doc_id(
            queries.quality_classifier(spark, str(tmp_path)),
            "held_out",
            "score",
            "predicted",
        )
        == verdicts
    )


def test_bpe_round_trip_digests_match_reference(spark, data_dir, sample, sample_ids):
    assert collect_by_doc_id(
        queries.bpe_round_trip(spark, data_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == {
        doc_id: (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(naive.encode_utf8(sample[doc_id])).hexdigest(),
        )
        for doc_id, ids in sample_ids.items()
    }


def test_token_files_round_trip(spark, data_dir, sample_ids):
    expected, offset = {}, 0
    for doc_id, ids in sample_ids.items():
        expected[doc_id] = offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4"))
        offset += len(ids) + 1
    assert (
        collect_by_doc_id(
            queries.token_id_files(spark, data_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_suffix_array_dedup_matches_reference(spark, data_dir, sample):
    assert collect_by_doc_id(
        queries.suffix_array_dedup(spark, data_dir),
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            len(naive.encode_utf8(sample[doc_id])) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in naive.remove_duplicate_substrings(
            sample, 100
        ).items()
    }


def test_balanced_shards_match_reference(spark, data_dir, sample):
    expected = {
        doc_id: ("bytes", shard, None)
        for doc_id, shard in naive.assign_shards_with_heap(sample, 24).items()
    }
    assert (
        collect_by_doc_id(
            queries.balanced_shards(spark, data_dir), "law", "shard", "grown_shard"
        )
        == expected
    )


def test_substring_dedup_removes_duplicate_passages_and_preserves_unique_texts(
    spark, data_dir, sample
):
    deduped = collect_by_doc_id(queries.substring_dedup(spark, data_dir), "text")
    seen_by_width = {50: set(), 12: set()}
    for doc_id in sorted(sample):
        words, has_duplicates = naive.encode_utf8(sample[doc_id]).lower().split(), {}
        for width, seen_hashes in seen_by_width.items():
            ngram_hashes = [
                hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)
            ]
            count_before = len(seen_hashes)
            seen_hashes.update(ngram_hashes)
            has_duplicates[width] = len(seen_hashes) < count_before + len(ngram_hashes)
        assert (
            has_duplicates[50]
            <= (deduped[doc_id] != sample[doc_id])
            <= has_duplicates[12]
        )


def test_pipeline_applies_each_stage_to_previous_stage_output(
    spark, data_dir, sample, sample_ids, verdicts
):
    retained_docs = {
        doc_id: text for doc_id, text in sample.items() if verdicts[doc_id][2]
    }
    benchmark_items = list(read_table_as_dict(data_dir, "benchmark").items())
    filters = (
        lambda: (
            doc_id
            for doc_id, group in naive.find_exact_duplicate_groups(
                retained_docs
            ).items()
            if group[2]
        ),
        lambda: (
            doc_id
            for doc_id, group in naive.find_jaccard_groups(
                retained_docs, 5, 0.8
            ).items()
            if group[1] == doc_id
        ),
        lambda: (
            doc_id
            for doc_id, hits in naive.measure_contamination(
                retained_docs, benchmark_items, 10
            ).items()
            if hits[1] == 0
        ),
    )
    for apply_filter in filters:
        count_before, retained_docs = len(retained_docs), {
            doc_id: sample[doc_id] for doc_id in apply_filter()
        }
        assert len(retained_docs) < count_before < len(sample)
    shared_dir = Path(get_shared_folder(spark))
    tables_before = set(shared_dir.glob("table-*/rows"))
    assert collect_by_doc_id(corpus_pipeline.run(spark, data_dir), "ids") == {
        doc_id: sample_ids[doc_id] for doc_id in retained_docs
    }
    assert len(set(shared_dir.glob("table-*/rows")) ^ tables_before) == 1
