"""A fastText-style linear text classifier on subword embeddings (Joulin et al., EACL 2017).

A word vector is the mean of the embeddings of the word and its hashed character n-grams. A document
vector is the mean over its words and word bigrams, and a softmax layer converts it to class
probabilities. Case and punctuation are preserved because they are useful quality signals.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from cairnway.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    uint64_windows,
    flatten_bytes,
    flatten_list,
    list_column,
    hash_multipliers,
    concat_ranges,
    row_indices,
    row_sums,
    run_offsets,
    sort_with_indices,
)
from cairnway.llm.corpus import Documents, as_corpus, map_chunks
from cairnway.llm.words import find_words, hash_windows, hash_slices

_BUCKET_BITS = 18
_NGRAM_BYTES = (1, 2, 3, 4)
# All bigrams of two identical words share this bucket, so the model learns repetition regardless of the word.
_REPEAT_BUCKET = 0
_EXAMPLE_CHUNK_BYTES = 2**16
# Each bucket has a small weight in a document, so embeddings need a much higher learning rate than the softmax layer.
_EMBEDDING_BOOST = 100


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per hash bucket, plus softmax weights and biases."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: Documents, threshold: float = 0.3) -> DataFrame:
        """Return each document's `score` (probability of label 1) and `predicted` (1 if `score >= threshold`).

        The full text is the only input. A text that is null or has no words is scored from the biases
        alone. Rows with a null id are dropped, and rows with the same id count as one document.
        """
        corpus = as_corpus(docs)
        # The model is linear before the softmax, so each embedding reduces to a scalar log-odds contribution.
        bucket_log_odds = corpus.spark.sparkContext.broadcast(
            self.embeddings @ (self.output[1] - self.output[0])
        )
        intercept = float(self.bias[1] - self.bias[0])

        def score_chunk(chunk: pa.RecordBatch) -> dict:
            log_odds = (
                _Features(chunk["text"]).means(bucket_log_odds.value.astype(float))
                + intercept
            )
            return {
                "doc_id": chunk["doc_id"],
                "score": np.exp(-np.logaddexp(0, -log_odds)),
            }

        scores = map_chunks(corpus.texts, score_chunk, "doc_id bigint, score double")
        return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_quality_model(
    docs: Documents,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 4000,
    max_example_bytes: int = 16 * 2**20,
    dimensions: int = 8,
    steps: int = 12_000,
    learning_rate: float = 0.1,
) -> QualityModel:
    """Train a classifier to predict the binary column `label` of `labels` from document text.

    Training uses a sample ordered by a hash of the id: at most `max_examples` whole documents, added
    until their total size reaches `max_example_bytes`. The result does not depend on partitioning.
    Labels that are null, not 0 or 1, or conflicting are ignored. If there are no training examples,
    every text scores 0.5.
    """
    corpus = as_corpus(docs)
    valid_labels = (
        labels.select(
            col("doc_id").cast("bigint"), col(label).cast("int").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("min(label) AS label"), expr("max(label) AS highest"))
        .where("label = highest")
    )
    candidates = valid_labels.join(
        corpus.texts.selectExpr("doc_id", "octet_length(text) AS bytes"), "doc_id"
    )
    sample = (
        candidates.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples).toArrow()
    )
    sample = sample.filter(
        lengths_to_offsets(sample["bytes"].to_numpy())[:-1] < max_example_bytes
    ).select(["doc_id", "label"])
    if not sample.num_rows:
        return QualityModel(
            np.zeros((2**_BUCKET_BITS, dimensions)),
            np.zeros((2, dimensions)),
            np.zeros(2),
        )

    examples = corpus.texts.join(
        broadcast(corpus.spark.createDataFrame(sample)), "doc_id"
    ).mapInArrow(
        lambda batches: map(
            _build_examples, iter_chunks(batches, _EXAMPLE_CHUNK_BYTES)
        ),
        "doc_id bigint, label int, buckets array<int>, shares array<float>",
    )
    fit = partial(_fit, dimensions=dimensions, steps=steps, learning_rate=learning_rate)
    weight_rows = (
        examples.repartition(1)
        .mapInArrow(lambda batches: iter([fit(batches)]), "weights binary")
        .collect()
    )
    embeddings, output, bias = (
        np.frombuffer(row.weights, "<f4") for row in weight_rows
    )
    return QualityModel(
        embeddings.reshape(-1, dimensions), output.reshape(2, dimensions), bias
    )


class _Features:
    """Hashed features for a chunk of texts. Character n-grams are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = find_words(texts, fold_case=False)
        encoded = words.column().dictionary_encode()
        self._bounds = words.bounds
        self._words = encoded.indices.to_numpy().astype(np.int64)

        data, offsets = flatten_bytes(encoded.dictionary)
        hashes = hash_slices(data, offsets[:-1], offsets[1:])
        self._whole = _hash_to_bucket(hashes)
        # Pad each word with spaces. N-grams start at the leading space and at each byte of the word.
        lengths = np.diff(offsets)
        padding = max(_NGRAM_BYTES)
        starts = offsets[:-1] + padding * np.arange(len(lengths))
        padded = np.full(len(data) + padding * len(lengths), ord(" "), np.uint8)
        padded[concat_ranges(starts + 1, lengths)] = data
        byte_windows = uint64_windows(padded)[concat_ranges(starts, lengths + 1)]
        self._gram_bounds = lengths_to_offsets(lengths + 1)
        self._grams = [
            _hash_to_bucket((byte_windows & (256**size - 1)) * multiplier + multiplier)
            for size, multiplier in zip(
                _NGRAM_BYTES, hash_multipliers(len(_NGRAM_BYTES)), strict=True
            )
        ]
        self._subwords = len(_NGRAM_BYTES) * (lengths + 1) + 1

        self._pairs = _hash_to_bucket(hash_windows(hashes[self._words], 2))
        self._pairs[:-1][self._words[:-1] == self._words[1:]] = _REPEAT_BUCKET
        last_words = words.bounds[1:][np.diff(words.bounds) > 0] - 1
        self._pairs[last_words] = self._whole[self._words[last_words]]

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the per-bucket `values` for each text."""
        word_sums = (
            row_sums(sum(values[ngrams] for ngrams in self._grams), self._gram_bounds)
            + values[self._whole]
        )
        totals = row_sums(
            (word_sums / self._subwords)[self._words] + values[self._pairs],
            self._bounds,
        )
        return totals / np.maximum(2 * np.diff(self._bounds), 1)

    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature weights used by `means` in CSR form: distinct buckets, weights and per-text offsets."""
        rows = row_indices(self._bounds)
        bigram_weights = 0.5 / np.diff(self._bounds)[rows]
        subword_weights = bigram_weights / self._subwords[self._words]
        counts = np.diff(self._gram_bounds)[self._words]
        indices = concat_ranges(self._gram_bounds[self._words], counts)
        features = [
            (rows, self._pairs, bigram_weights),
            (rows, self._whole[self._words], subword_weights),
        ]
        features += [
            (
                np.repeat(rows, counts),
                ngrams[indices],
                np.repeat(subword_weights, counts),
            )
            for ngrams in self._grams
        ]
        rows, buckets, weights = map(np.concatenate, zip(*features, strict=True))
        keys, order = sort_with_indices(rows << _BUCKET_BITS | buckets)
        key_offsets = run_offsets(keys)
        rows, buckets = np.divmod(keys[key_offsets[:-1]], 2**_BUCKET_BITS)
        return (
            buckets,
            row_sums(weights[order], key_offsets),
            np.searchsorted(rows, np.arange(len(self._bounds))),
        )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)


def _build_examples(chunk: pa.RecordBatch) -> pa.RecordBatch:
    buckets, weights, offsets = _Features(chunk["text"]).shares()
    columns = [
        list_column(buckets.astype(np.int32), offsets),
        list_column(weights.astype(np.float32), offsets),
    ]
    return pa.record_batch(
        [chunk["doc_id"], chunk["label"], *columns],
        ["doc_id", "label", "buckets", "shares"],
    )


def _gather_examples(
    batches: Iterable[pa.RecordBatch],
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return each example's label, buckets and feature weights, sorted by document id.

    The features are copied into two large buffers. Unlike many small batches, these are released to the
    OS when the task ends, which matters because the worker process is reused.
    """
    entries, buckets, weights = [], bytearray(), bytearray()
    for batch in batches:
        values, offsets = flatten_list(batch["buckets"])
        spans = starmap(
            slice, pairwise(offsets + len(buckets) // values.type.byte_width)
        )
        entries += zip(
            batch["doc_id"].to_pylist(), batch["label"].to_pylist(), spans, strict=True
        )
        buckets += values.to_numpy().data
        weights += batch["shares"].flatten().to_numpy().data
    buckets, weights = np.frombuffer(buckets, np.int32), np.frombuffer(
        weights, np.float32
    )
    return [(label, buckets[span], weights[span]) for _, label, span in sorted(entries)]


def _fit(
    batches: Iterable[pa.RecordBatch], dimensions: int, steps: int, learning_rate: float
) -> pa.RecordBatch:
    """Minimize cross-entropy with SGD, using one example per step and a learning rate that decays linearly to 0."""
    examples = _gather_examples(batches)
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), "<f4")
    # NumPy writes a vector faster as a single void scalar than as a row of floats.
    packed_embeddings = embeddings.view(f"V{embeddings[0].nbytes}")
    output, bias = rng.normal(size=(2, dimensions)).astype("<f4"), np.zeros(2, "<f4")
    epochs = [rng.permutation(len(examples)) for _ in range(0, steps, len(examples))]
    for step, index in enumerate(np.concatenate(epochs)[:steps]):
        label, buckets, feature_weights = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = feature_weights @ vectors
        logits = output @ hidden + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= learning_rate * (1 - step / steps)
        vectors -= np.einsum(
            "i,j->ij", feature_weights, _EMBEDDING_BOOST * error @ output
        )
        packed_embeddings.put(buckets, vectors.view(packed_embeddings.dtype))
        output -= np.outer(error, hidden)
        bias -= error
    return pa.record_batch(
        {"weights": [weights.tobytes() for weights in (embeddings, output, bias)]}
    )
