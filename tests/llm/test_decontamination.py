import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cairnway.llm.decontamination import (
    _build_benchmark_block,
    _iter_shards,
    find_contamination,
    remove_contamination,
)
from tests.builders import frame
from tests.llm import naive
from tests.llm.corpora import collect_by_doc_id, make_documents_df


def make_benchmark_df(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return frame(spark, rows, "item_id bigint, text string, doc_id string").coalesce(3)


@pytest.mark.parametrize("shard_bytes", [2**22, 20_000])
def test_finds_all_benchmark_ngram_occurrences(spark, corpus, texts, shard_bytes):
    excerpts = [
        text.split()[5:30] for text in texts.values() if text and len(text) > 500
    ][::9]
    items = [
        (item_id, "; ".join(words).upper() + " and no more")
        for item_id, words in enumerate(excerpts)
    ]
    items += [
        (100, "w1 W2"),
        (100, "w0"),
        (20, "w1, w2!"),
        (None, "one"),
        (21, None),
        (22, " ?! "),
        (23, "ab " * 12),
    ]
    items += [
        (24, "é"),
        (25, "😀😀 日本語のテキスト"),
        (26, "nowhere to be found"),
        items[0],
    ]
    result_df = find_contamination(
        corpus, make_benchmark_df(spark, items), shard_bytes=shard_bytes
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == naive.measure_contamination(texts, items, 10)


def test_removes_overlapping_matches_as_one_span_within_document_boundaries(spark):
    docs_df = make_documents_df(
        spark, ["Né: A-b c, d. End", "x a b", "c y", "a b c; b c d"]
    ).coalesce(1)
    cleaned_df = remove_contamination(
        docs_df, make_benchmark_df(spark, [(1, "a b c d")]), window=3
    )
    assert collect_by_doc_id(cleaned_df, "text") == {
        0: "Né: . End",
        1: "x a b",
        2: "c y",
        3: "",
    }


def test_empty_benchmark_produces_no_matches(spark, corpus):
    assert set(
        collect_by_doc_id(
            find_contamination(corpus, make_benchmark_df(spark, [])), "n_hit"
        ).values()
    ) == {0}


def test_combines_small_batches_into_shards():
    batches = [
        pa.record_batch({"doc_id": [i], "text": ["x" * 1000]}) for i in range(25)
    ]
    assert [shard.num_rows for shard in _iter_shards(batches, 10_500)] == [10, 10, 5]


def test_deduplicates_ngrams_shared_by_benchmark_items():
    items = pa.record_batch(
        {"item_id": ["1", "2", "3"], "text": ["a b c a b c", "A, b; c", "a b"]}
    )
    block = {
        name: values[0].as_py()
        for name, values in _build_benchmark_block(items, window=3).items()
    }
    assert (sorted(block["lengths"]), sorted(block["users"])) == (
        [2, 3, 3, 3],
        [0, 0, 0, 1, 2],
    )


def test_removal_handles_edge_case_rows(spark):
    long_text = "filler " * 400_000
    docs_df = make_documents_df(
        spark,
        {1: None, 2: "", 3: f"{long_text}the answer!", None: "lost", 4: "the answer"},
    )
    docs_df = docs_df.union(make_documents_df(spark, {4: "a question"})).withColumns(
        dict.fromkeys(["spans", "kept"], lit(1))
    )
    benchmark_df = make_benchmark_df(spark, [(1, "The answer"), (None, None)])
    assert collect_by_doc_id(remove_contamination(docs_df, benchmark_df), "text") == {
        1: "",
        2: "",
        3: f"{long_text}!",
        4: "",
    }
    assert (
        collect_by_doc_id(remove_contamination(docs_df.limit(0), benchmark_df), "text")
        == {}
    )
