from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cairnway.llm import repeat_dedup
from cairnway.llm.repeat_dedup import dedup_repeats
from tests.llm import naive
from tests.llm.corpora import collect_by_doc_id, make_documents_df


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(100, 2**20), (100, 3000), (11, 500)]
)
def test_removes_exact_byte_spans_of_later_occurrences(
    corpus, texts, length, block_bytes
):
    assert collect_by_doc_id(
        dedup_repeats(corpus, length, block_bytes), "spans", "kept"
    ) == naive.remove_duplicate_substrings(texts, length)


def test_skewed_cell_is_indexed_hierarchically_in_bounded_blocks(spark, monkeypatch):
    """Some synthetic texts share short boilerplate; the rest share a long passage, and two of those also share a suffix."""
    rng = Random(3)
    max_block_sizes = []
    original_map_groups = repeat_dedup.map_groups
    boilerplate = rng.randbytes(45).hex()
    passage = rng.randbytes(80).hex()
    texts = [
        f"{rng.randbytes(30).hex()}{boilerplate}{rng.randbytes(30).hex()}"
        for _ in range(150)
    ]
    texts += [f"{i}{passage}{i % 399:0120}" for i in range(400)]

    def map_groups_spy(df, keys, *args):
        max_block_sizes.append(
            df.groupBy(*keys)
            .agg(expr("sum(length(text)) AS n"))
            .agg(F.max("n"))
            .first()[0]
            or 0
        )
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(repeat_dedup, "map_groups", map_groups_spy)
    actual = collect_by_doc_id(
        dedup_repeats(make_documents_df(spark, texts), block_bytes=2000),
        "spans",
        "kept",
    )
    assert actual == naive.remove_duplicate_substrings(dict(enumerate(texts)), 100)
    assert (len(max_block_sizes) > 2, max(max_block_sizes) < 3 * 2000) == (True, True)


def test_handles_length_threshold_document_boundaries_and_self_overlap(
    spark, limit_task_rows
):
    limit_task_rows(10)
    rng = Random(2)

    def make_random_hex(size):
        return rng.randbytes(size).hex()[:size]

    passage = make_random_hex(100)
    texts = [
        f"<{passage}>",
        f"({passage[:99]})",
        f"[{passage}]",
        "x" + passage[:50],
        passage[50:] + "y",
        passage,
    ]
    periodic_runs = [
        (make_random_hex(period) * 200)[: 100 + period + extra]
        for period in range(2, 80)
        for extra in (-1, 0)
    ]
    texts += [make_random_hex(150) + run + make_random_hex(9) for run in periodic_runs]
    texts += ["ä" + "!" * 99, "¤" + "!" * 99]
    result_df = dedup_repeats(make_documents_df(spark, texts))
    counts = collect_by_doc_id(result_df, "n_bytes", "n_removed")
    assert [counts[doc_id] for doc_id in range(6)] == [
        (102, 0),
        (101, 0),
        (102, 100),
        (51, 0),
        (51, 0),
        (100, 100),
    ]
    actual = collect_by_doc_id(result_df, "spans", "kept")
    assert actual == naive.remove_duplicate_substrings(dict(enumerate(texts)), 100)
    assert actual[len(texts) - 1][1] == "¤".encode()[:1]
