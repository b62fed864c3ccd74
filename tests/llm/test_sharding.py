import zlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from cairnway.llm.sharding import assign_shards
from tests.llm import naive
from tests.llm.corpora import collect_by_doc_id, make_documents_df


@pytest.mark.parametrize("shards", [7, 1000])
def test_range_partitioned_assignment_matches_single_heap(
    spark, texts, limit_task_rows, shards
):
    limit_task_rows(25)
    rng = Random(1)
    texts = texts | {
        2 * 10**6 + i: f"{i:0{rng.choice([3, 4, 900])}}" for i in range(300)
    }
    assignments = collect_by_doc_id(
        assign_shards(make_documents_df(spark, texts), shards),
        "shard",
        "slot",
        "size",
        "text_crc32",
    )
    assert {
        doc_id: row[0] for doc_id, row in assignments.items()
    } == naive.assign_shards_with_heap(texts, shards)

    slots_by_shard = defaultdict(list)
    for doc_id, (shard, slot, size, checksum) in sorted(assignments.items()):
        assert (size - 8, checksum) == (
            len(data := naive.encode_utf8(texts[doc_id])),
            zlib.crc32(data),
        )
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_colocates_documents_by_custom_key(spark):
    docs_df = make_documents_df(spark, ["aaaa", "bb", "cc", "d", "e"]).withColumn(
        "site", expr("nullif(doc_id % 3, 0)")
    )
    assert collect_by_doc_id(
        assign_shards(docs_df, 2, together=col("site")), "shard"
    ) == {0: 0, 3: 0, 1: 1, 4: 1, 2: 1}
