from pyspark.sql.functions import length

from cairnway.llm.exact_dedup import (
    HistoryIndex,
    dedup_corpus,
    dedup_exact,
    index_history,
    sha256,
)
from tests.llm import naive
from tests.llm.corpora import collect_by_doc_id, make_documents_df

COLUMNS = ("keep_id", "group_size", "kept")


def test_keeps_min_id_per_duplicate_group_including_hot_keys(
    corpus, texts, limit_task_rows
):
    limit_task_rows(16)
    assert collect_by_doc_id(
        dedup_corpus(corpus), *COLUMNS
    ) == naive.find_exact_duplicate_groups(texts)


def test_persisted_history_takes_precedence_over_new_batch(spark, tmp_path):
    history = index_history(
        make_documents_df(
            spark, {50: "old  news", 60: "old news", 70: None, 80: "forgotten"}
        )
    )
    history.index.write.parquet(str(tmp_path / "index"))
    reloaded = HistoryIndex(
        spark.read.parquet(str(tmp_path / "index")), history.shards, history.texts
    )
    batch_df = make_documents_df(
        spark,
        {1: "old\r\nnews", 2: "", 3: "fresh", 4: "fresh", 5: " fresh", 6: "Old news"},
    )
    assert collect_by_doc_id(dedup_exact(batch_df, reloaded), *COLUMNS) == {
        1: (50, 1, False),
        2: (70, 1, False),
        3: (3, 2, True),
        4: (3, 2, False),
        5: (5, 1, True),
        6: (6, 1, True),
    }


def test_hash_collisions_do_not_drop_distinct_texts(corpus, texts):
    def weak_digest(text):
        return sha256((length(text) % 7).cast("string"))

    history = index_history(
        corpus.rows.where(f"doc_id <= {sorted(texts)[3]}"), digest=weak_digest
    )
    assert collect_by_doc_id(
        dedup_exact(corpus, history, task_digests=5), *COLUMNS
    ) == naive.find_exact_duplicate_groups(texts)
