"""Check that AQE can split skewed joins where a third of the rows share a key, as the operators rely on it."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

from cairnway.llm import bpe
from cairnway.llm.exact_dedup import dedup_corpus
from cairnway.llm.jaccard_join import jaccard_join
from cairnway.llm.paragraph_dedup import dedup_paragraphs
from cairnway.llm.repeat_dedup import dedup_repeats
from cairnway.session import SHUFFLE_PARTITIONS_CONF
from tests.event_log import recorded
from tests.llm.corpora import make_documents_df, make_random_words

# Simulate large inputs: disable broadcast joins and treat partitions of a few kilobytes as large.
LARGE_INPUT_SETTINGS = {
    SHUFFLE_PARTITIONS_CONF: 16,
    "spark.sql.optimizer.disableHints": True,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def test_aqe_splits_skewed_join_partitions(spark, tokenizer, tmp_path):
    """The synthetic corpus has equal shares of exact duplicates, near-duplicates and unrelated texts."""
    session, rng = spark.newSession(), Random(1)
    for name, value in LARGE_INPUT_SETTINGS.items():
        session.conf.set(name, value)
    common_text = "chorus " * 20 + " ".join(make_random_words(rng, 6))
    texts = [
        [common_text, f"{common_text} {i}", " ".join(make_random_words(rng, 4))][i % 3]
        for i in range(3000)
    ]
    make_documents_df(session, texts).repartition(8).write.parquet(
        str(tmp_path / "documents")
    )
    docs_df = session.read.parquet(str(tmp_path / "documents"))

    def encode(corpus):
        return bpe.encode(corpus, tokenizer, max_common_words=0)

    operators = (jaccard_join, dedup_paragraphs, dedup_repeats, dedup_corpus, encode)
    with recorded(spark, tmp_path) as metrics, ThreadPoolExecutor(
        len(operators)
    ) as pool:
        assert (
            list(
                pool.map(
                    lambda operator: operator(docs_df).toArrow().num_rows, operators
                )
            )
            == [3000] * 5
        )
    assert metrics.split_join_keys >= {
        "shingle",
        "band",
        "is_excerpt",
        "anchor",
        "cell",
        "word",
        "keep_id",
    }
