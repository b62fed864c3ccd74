"""Test every operator on documents larger than the chunk size that tasks process."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cairnway.llm import queries
from cairnway.llm.arrays import CHUNK_BYTES
from cairnway.llm.corpus import as_corpus
from cairnway.llm.quality import train_quality_model
from tests.builders import collect_rows
from tests.llm import naive
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    wrap_words,
    make_random_words,
)
from tests.llm.test_odd_rows import QUERIES, STAGES, periodic_runs

ENDING = "\nthe very end"


@pytest.fixture(scope="module")
def long_texts():
    """Return synthetic texts: a book, the same book plus one line, CJK text without spaces, and a repeated line."""
    rng = Random(11)
    book = wrap_words(make_random_words(rng, 450_000))
    cjk_text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(720_000))
    texts = [book, book + ENDING, cjk_text, "hello\n" * 360_000]
    assert all(len(text.encode()) > CHUNK_BYTES for text in texts)
    return texts


@pytest.fixture(scope="module")
def column(spark, tmp_path_factory, long_texts):
    """Yield a function that returns one result column of a query or stage, ordered by `doc_id`."""
    input_dir = tmp_path_factory.mktemp("long")
    tables = {
        "documents": {"doc_id": [0, 1, 2, 3], "text": long_texts},
        "benchmark": {"item_id": [7], "text": [ENDING]},
        "labels": {"doc_id": [3], "quality": [1]},
    }
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), input_dir / f"{table_name}.parquet")

    def run_query(query):
        session = spark.newSession()
        stage_args = (
            [queries.read_table(session, str(input_dir))] if query in STAGES else []
        )
        return collect_rows(query(session, *stage_args, str(input_dir)), "doc_id")

    with ThreadPoolExecutor(len(QUERIES)) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES + STAGES}
        yield lambda query, column_name: [
            row[column_name] for row in futures[query].result()
        ]


def hash_texts(texts):
    return [sha256(text.encode()).hexdigest() for text in texts]


def test_token_ids_match_full_text_encoding(column, long_texts, library):
    expected_ids = [
        np.array(encoding.ids, "<u4")
        for encoding in library.encode_batch_fast(long_texts, add_special_tokens=False)
    ]
    assert column(queries.bpe_round_trip, "ids_sha256") == [
        sha256(ids).hexdigest() for ids in expected_ids
    ]
    assert column(queries.bpe_round_trip, "decoded_sha256") == hash_texts(long_texts)
    assert column(queries.token_id_files, "ids_crc32") == [
        zlib.crc32(ids.tobytes() + b"\2\0\0\0") for ids in expected_ids
    ]


def test_copy_with_extra_suffix_is_only_a_near_duplicate(column, long_texts):
    assert column(queries.exact_dedup, "kept") == [True] * 4
    assert len(set(column(queries.balanced_shards, "shard"))) == 4
    assert column(queries.ngram_jaccard_join, "component_id") == [0, 0, 2, 3]
    assert column(queries.ngram_jaccard_join, "n_shingles") == [
        len(naive.shingles(text, 3)) for text in long_texts
    ]


def test_detects_contamination_at_end_of_document(column):
    assert column(queries.benchmark_decontamination, "n_hit") == [0, 3, 0, 0]


def test_stages_evaluate_entire_documents(column):
    assert column(queries.quality_classifier, "predicted") == [1] * 4
    assert [column(stage, "doc_id") for stage in STAGES[:4]] == [
        [0, 1, 2, 3],
        [0, 1, 2, 3],
        [0, 2, 3],
        [0, 2, 3],
    ]
    assert column(STAGES[4], "n_tokens") == column(queries.bpe_round_trip, "n_tokens")


def test_quality_model_fits_long_documents(spark, long_texts):
    corpus = as_corpus(make_documents_df(spark, long_texts))
    labels_df = spark.range(4).selectExpr("id AS doc_id", "int(id < 3) AS quality")
    assert collect_by_doc_id(
        train_quality_model(corpus, labels_df, steps=200).score(corpus), "predicted"
    ) == {0: 1, 1: 1, 2: 1, 3: 0}


def test_deduplication_keeps_only_first_occurrences(column, long_texts):
    book, _, cjk_text, _ = long_texts
    assert hash_texts(column(queries.line_dedup, "text")) == hash_texts(
        [book, ENDING.strip(), cjk_text, "hello\n"]
    )
    assert column(queries.suffix_array_dedup, "kept_sha256") == hash_texts(
        [book, ENDING, cjk_text, "hello\n"]
    )
    assert hash_texts(column(periodic_runs, "text")) == hash_texts(
        [*long_texts[:3], "hello\n"]
    )
    *other_texts, repetitive_text = column(queries.substring_dedup, "text")
    assert hash_texts(other_texts) == hash_texts([book, ENDING.strip(), cjk_text])
    assert 0 < len(repetitive_text.split()) <= 25
