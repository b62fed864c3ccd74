from random import Random

import pytest

from cairnway.llm import jaccard_join as module
from cairnway.llm.jaccard_join import jaccard_join
from tests.llm import naive
from tests.llm.corpora import collect_by_doc_id, make_documents_df, make_random_words

COLUMNS = ("n_shingles", "component_id", "n_links")


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (1, 0.3)])
def test_counts_every_similar_pair_exactly_once(corpus, texts, width, threshold):
    expected = naive.find_jaccard_groups(texts, width, threshold)
    assert (
        collect_by_doc_id(
            jaccard_join(corpus, width, threshold, count_links=True), *COLUMNS
        )
        == expected
    )


def test_splitting_skewed_buckets_into_blocks_preserves_results(
    corpus, texts, limit_task_rows
):
    limit_task_rows(60)
    result_df = jaccard_join(corpus, block_tokens=5000, count_links=True)
    assert collect_by_doc_id(result_df, *COLUMNS) == naive.find_jaccard_groups(
        texts, 5, 0.8
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (3, 0.9), (1, 0.3)])
def test_pruning_pairs_by_representative_preserves_components(
    corpus, texts, width, threshold
):
    expected = {
        doc_id: group[:2]
        for doc_id, group in naive.find_jaccard_groups(texts, width, threshold).items()
    }
    assert (
        collect_by_doc_id(
            jaccard_join(corpus, width, threshold, block_tokens=3000), *COLUMNS[:2]
        )
        == expected
    )


def test_processed_rows_scale_linearly_with_near_duplicates(spark, monkeypatch):
    row_counts = []
    map_groups = module.map_groups
    base_text = " ".join(make_random_words(Random(1), 200))
    monkeypatch.setattr(
        module,
        "map_groups",
        lambda df, *args: row_counts.append(df.count()) or map_groups(df, *args),
    )
    for num_docs in (300, 600):
        docs_df = make_documents_df(
            spark, [f"{base_text} ending{i // 2} {i}" for i in range(num_docs)]
        )
        assert set(
            collect_by_doc_id(
                jaccard_join(docs_df, block_tokens=10_000), "component_id"
            ).values()
        ) == {0}
    assert row_counts == pytest.approx([row_counts[0], 2 * row_counts[0]], rel=0.05)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    docs_df = make_documents_df(
        spark,
        {5: "a b c d", 3: "a b c d e", 9: "B C D E", 1: "a b c", 7: None, 8: None},
    )
    assert collect_by_doc_id(
        jaccard_join(docs_df, width=1, threshold=0.8, count_links=True), *COLUMNS
    ) == {
        5: (4, 3, 1),
        3: (5, 3, 2),
        9: (4, 3, 1),
        1: (3, 1, 0),
        7: (0, 7, 0),
        8: (0, 8, 0),
    }
