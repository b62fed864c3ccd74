"""Tests for the quality classifier. Both the clean and the corrupted texts are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cairnway.llm.arrays import hash_multipliers
from cairnway.llm.quality import train_quality_model
from cairnway.llm.words import find_words, hash_windows
from tests.builders import frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_random_words,
)

TEXT_CORRUPTIONS = (
    lambda words: [f"{word}###" for word in words],
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [word for word in words[:3] for _ in range(20)],
)


def make_labels_df(spark, pairs):
    return frame(
        spark,
        [{"doc_id": doc_id, "quality": label} for doc_id, label in pairs],
        "doc_id bigint, quality int",
    )


@pytest.fixture(scope="module")
def labelled():
    rng = Random(3)
    clean_docs = [make_random_words(rng, rng.randrange(20, 90)) for _ in range(400)]
    return [
        " ".join(words if i % 4 else TEXT_CORRUPTIONS[i // 4 % 3](words))
        for i, words in enumerate(clean_docs)
    ]


@pytest.fixture(scope="module")
def first_half(spark):
    return make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    )


@pytest.fixture(scope="module")
def model(spark, labelled, first_half):
    return train_quality_model(make_documents_df(spark, labelled), first_half)


def test_classifies_held_out_documents_accurately(spark, labelled, model):
    predictions = collect_by_doc_id(
        model.score(make_documents_df(spark, labelled)), "predicted"
    )
    assert (
        np.mean([predictions[doc_id] == (doc_id % 4 > 0) for doc_id in range(200, 400)])
        >= 0.98
    )


def test_score_depends_only_on_full_document_text(spark, labelled, model):
    clean_text = labelled[201]
    corrupted_text = labelled[204]
    scores = collect_by_doc_id(
        model.score(
            make_documents_df(
                spark,
                [
                    clean_text,
                    f"{clean_text} {corrupted_text * 300}",
                    *EDGE_CASE_TEXTS,
                    clean_text,
                ],
            )
        ),
        "score",
    )
    assert scores[0] == scores[len(scores) - 1] > 0.9
    assert scores[1] < 0.3
    assert scores[2] == scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores.values())


def test_model_is_unaffected_by_partitioning_and_invalid_or_duplicate_labels(
    spark, labelled, first_half, model
):
    ignored_labels_df = make_labels_df(
        spark, [(300, None), (301, 0), (301, 1), (302, 7), (None, 1), (9999, 0), (1, 1)]
    )
    retrained_model = train_quality_model(
        make_documents_df(spark, labelled).repartition(5),
        first_half.union(ignored_labels_df),
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_example_bytes": 1}])
def test_training_sample_respects_size_limits(
    spark, labelled, first_half, model, bound
):
    limited_model = train_quality_model(
        make_documents_df(spark, labelled), first_half, steps=10, **bound
    )
    assert (
        0
        < limited_model.embeddings.any(axis=1).sum()
        < model.embeddings.any(axis=1).sum() / 10
    )


def test_all_scores_are_one_half_without_training_examples(spark, corpus):
    assert set(
        collect_by_doc_id(
            train_quality_model(corpus, make_labels_df(spark, [])).score(corpus),
            "score",
        ).values()
    ) == {0.5}


def compute_reference_bucket_weights(text):
    """Compute each hash bucket's weight in the text's mean embedding, one word at a time."""
    words = text.encode().split()
    hashes = find_words(pa.array([text]), fold_case=False).hashes()
    weights = Counter()
    for i, word in enumerate(words):
        feature_hashes, padded_word = [int(hashes[i])], b" " + word + b"    "
        for ngram_size, multiplier in enumerate(hash_multipliers(4).tolist(), 1):
            feature_hashes += [
                (
                    int.from_bytes(padded_word[offset : offset + ngram_size], "little")
                    + 1
                )
                * multiplier
                for offset in range(len(word) + 1)
            ]
        for feature_hash in feature_hashes:
            weights[feature_hash % 2**64 >> 46] += (
                0.5 / len(words) / len(feature_hashes)
            )
        is_repeated_word = words[i + 1 : i + 2] == [word]
        bigram_hash = (
            feature_hashes[0]
            if i + 1 == len(words)
            else 0 if is_repeated_word else int(hash_windows(hashes[i : i + 2], 2)[0])
        )
        weights[bigram_hash >> 46] += 0.5 / len(words)
    return list(weights), np.array(list(weights.values()))


def test_training_and_scoring_match_numpy_reference(spark):
    texts = ["Né la la  extraordinarily\nla", "la Né unseen", "x"]
    steps = 3
    docs_df = make_documents_df(spark, texts)
    model = train_quality_model(
        docs_df, make_labels_df(spark, [(0, 1)]), dimensions=2, steps=steps
    )

    embeddings, output_weights, bias = (
        np.zeros((2**18, 2)),
        np.random.default_rng(0).normal(size=(2, 2)),
        np.zeros(2),
    )

    def predict_proba(buckets, weights):
        exp_logits = np.exp(output_weights @ (weights @ embeddings[buckets]) + bias)
        return exp_logits / exp_logits.sum()

    buckets, weights = compute_reference_bucket_weights(texts[0])
    for step in range(steps):
        scaled_error = (
            0.1 * (1 - step / steps) * (predict_proba(buckets, weights) - [0, 1])
        )
        mean_embedding = weights @ embeddings[buckets]
        embeddings[buckets] -= 100 * np.outer(weights, scaled_error @ output_weights)
        output_weights -= np.outer(scaled_error, mean_embedding)
        bias -= scaled_error
    assert np.allclose(model.embeddings, embeddings, atol=1e-6) and np.allclose(
        model.output, output_weights, atol=1e-6
    )
    expected = {
        doc_id: predict_proba(*compute_reference_bucket_weights(text))[1]
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(model.score(docs_df), "score") == pytest.approx(
        expected, abs=1e-6
    )
