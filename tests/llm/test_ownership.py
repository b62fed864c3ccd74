from collections import defaultdict

import numpy as np
import pytest

from cairnway.llm import ownership
from cairnway.llm.arrays import mix64
from cairnway.llm.jaccard_join import jaccard_join
from cairnway.llm.ownership import KeySpace
from cairnway.llm.repeat_dedup import dedup_repeats
from tests.llm import naive
from tests.llm.corpora import collect_by_doc_id

NUM_INPUT_PARTITIONS = 16
NUM_DOCUMENTS = 160


def make_document_keys(ids):
    """Return (hashes, owners). Each document has a global key, one shared with a distant document, and a unique key twice."""
    return mix64(
        np.concatenate(
            [0 * ids, 1000 + ids % (NUM_DOCUMENTS // 2), 2000 + ids, 2000 + ids]
        )
    ), np.tile(ids - 50, 4)


def tally(spark, key_space, documents=NUM_DOCUMENTS):
    docs_df = spark.range(0, documents, 1, NUM_INPUT_PARTITIONS).selectExpr(
        "id AS doc_id", "'' AS text"
    )
    result_df = key_space.tally(
        docs_df,
        lambda chunk: make_document_keys(chunk["doc_id"].to_numpy()),
        lambda keys, owners, is_shared: {
            "key": keys,
            "owner": owners,
            "shared": is_shared,
        },
        "key bigint, owner bigint, shared boolean",
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize(
    "space",
    [KeySpace(64), KeySpace(50, 3), KeySpace(100, 2), KeySpace(8_000_000)],
    ids=repr,
)
def test_reports_each_key_once_with_min_owner_for_any_number_of_shuffle_stages(
    spark, space
):
    hashes, owners = make_document_keys(np.arange(NUM_DOCUMENTS))
    owners_by_key = defaultdict(set)
    for key, owner in zip(space.shorten(hashes).tolist(), owners.tolist(), strict=True):
        owners_by_key[key].add(owner)
    assert tally(spark, space) == sorted(
        (key, min(owner_ids), len(owner_ids) > 1)
        for key, owner_ids in owners_by_key.items()
    )


def test_multistage_shuffle_limits_reducer_fan_in_for_hot_key(spark, monkeypatch):
    original_deliver = ownership._deliver
    max_block_counts = []

    def count_and_deliver(blocks_df, func, schema):
        max_block_counts.append(
            blocks_df.groupBy("receiver").count().selectExpr("max(count)").first()[0]
        )
        return original_deliver(blocks_df, func, schema)

    monkeypatch.setattr(ownership, "_deliver", count_and_deliver)
    tally(spark, KeySpace(16, fan_out_bits=4))
    assert max_block_counts == [NUM_INPUT_PARTITIONS]
    max_block_counts.clear()
    tally(spark, KeySpace(16, fan_out_bits=2))
    assert max_block_counts == [4, 4]


def test_empty_input_returns_no_keys(spark):
    assert tally(spark, KeySpace(100, 2), documents=0) == []


@pytest.fixture
def relayed(monkeypatch):
    monkeypatch.setattr(
        KeySpace,
        "for_about",
        staticmethod(lambda num_keys, spark: KeySpace(50, fan_out_bits=2)),
    )


@pytest.mark.usefixtures("relayed")
def test_jaccard_join_finds_all_pairs_with_multistage_shuffle(corpus, texts):
    actual = collect_by_doc_id(
        jaccard_join(corpus, count_links=True), "n_shingles", "component_id", "n_links"
    )
    assert actual == naive.find_jaccard_groups(texts, 5, 0.8)


@pytest.mark.usefixtures("relayed")
def test_dedup_repeats_finds_all_duplicates_with_multistage_shuffle(corpus, texts):
    assert collect_by_doc_id(
        dedup_repeats(corpus), "spans", "kept"
    ) == naive.remove_duplicate_substrings(texts, 100)
