"""BPE encoding of a corpus using a lookup table of distinct words, and decoding using the vocabulary.

Merging byte pairs is the expensive part of encoding, and a corpus has far fewer distinct words than
word occurrences. Each distinct word is therefore encoded once, and its token ids are joined back to
its positions. The join key is heavily skewed, so the most common words, up to a fixed limit, are
broadcast and joined map-side. Only occurrences of the remaining words are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cairnway.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flatten_bytes,
    list_column,
)
from cairnway.llm.corpus import CACHED_BYTES, Documents, as_corpus, map_chunks, stored
from cairnway.llm.tokenizer import ByteBpe, encode_words, concat_word_ids, pack_ids

_MAX_COMMON_WORD_BYTES = 64
_RARE_RANK = 0


def build_word_table(docs: Documents, tokenizer: ByteBpe) -> DataFrame:
    """Return each distinct `word` in the corpus as bytes, with its `occurrences` count and token `ids`."""

    def count_words(chunk: pa.RecordBatch) -> dict:
        words, _ = tokenizer.split(chunk["text"])
        return {
            "word": words.dictionary,
            "occurrences": np.bincount(words.indices.to_numpy()),
        }

    def add_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_tokenizer = None
        for batch in batches:
            loaded_tokenizer = loaded_tokenizer or tokenizer.load()
            yield batch.append_column(
                "ids", encode_words(loaded_tokenizer, batch["word"])
            )

    partial_counts = map_chunks(
        as_corpus(docs).texts, count_words, "word binary, occurrences bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(
        expr("sum(occurrences) AS occurrences")
    )
    return stored(
        word_counts.mapInArrow(
            add_token_ids, "word binary, occurrences bigint, ids array<int>"
        )
    )


def encode(
    docs: Documents, tokenizer: ByteBpe, max_common_words: int = 2**19
) -> DataFrame:
    """Encode each document's full text as token `ids`, without adding special tokens.

    `packed` holds the same ids as little-endian unsigned 32-bit integers. Null or empty text produces
    no ids. Special token strings in the text are encoded as those tokens. Rows with a null `doc_id` are
    dropped and the rest are deduplicated by `doc_id`. At most `max_common_words` words of up to 64 bytes
    are broadcast; this limit does not affect the result.
    """
    corpus = as_corpus(docs)
    word_table = build_word_table(corpus, tokenizer)
    is_common = _frequent_word_filter(word_table, max_common_words)
    ranked_words = (
        word_table.where(is_common).toArrow().sort_by([("occurrences", "descending")])
    )
    common_words, common_ids = (
        corpus.spark.sparkContext.broadcast(ranked_words[name].combine_chunks())
        for name in ("word", "ids")
    )

    def rank_words(
        chunk: pa.RecordBatch,
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return a chunk's words, row offsets and 1-based frequency ranks. Rare words get `_RARE_RANK`."""
        words, offsets = tokenizer.split(chunk["text"])
        dictionary_indices = (
            pc.index_in(common_words.value, words.dictionary).fill_null(-1).to_numpy()
        )
        ranks = np.full(len(words.dictionary), _RARE_RANK, np.int32)
        ranks[dictionary_indices[dictionary_indices >= 0]] = (
            np.flatnonzero(dictionary_indices >= 0) + 1
        )
        return words, offsets, ranks[words.indices.to_numpy()]

    def extract_rare_words(chunk: pa.RecordBatch) -> dict:
        words, offsets, ranks = rank_words(chunk)
        rare_indices = np.flatnonzero(ranks == _RARE_RANK)
        rows = np.searchsorted(offsets, rare_indices, side="right") - 1
        rare_words = words.take(rare_indices).dictionary_decode()
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "position": rare_indices - offsets[rows],
            "word": rare_words,
        }

    def encode_as_ranks(chunk: pa.RecordBatch) -> dict:
        """Replace each text with the packed ranks of its words."""
        _, offsets, ranks = rank_words(chunk)
        return {"doc_id": chunk["doc_id"], "text": _pack_ranks(ranks, offsets)}

    def resolve_token_ids(chunk: pa.RecordBatch) -> dict:
        ranks, offsets = _unpack_ranks(chunk["text"])
        rare_ids = chunk["rare_ids"].flatten().cast(common_ids.value.type)
        ranks[ranks == _RARE_RANK] = (
            len(common_ids.value) + 1 + np.arange(len(rare_ids))
        )
        ids = concat_word_ids(
            pa.concat_arrays([common_ids.value, rare_ids]), ranks - 1, offsets
        )
        return {"doc_id": chunk["doc_id"], "ids": ids, "packed": pack_ids(ids)}

    rare_ids = stored(
        map_chunks(
            corpus.texts,
            extract_rare_words,
            "doc_id bigint, position bigint, word binary",
        )
        .join(word_table.where(~is_common), "word")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(position, ids))).ids AS rare_ids"))
    )
    rank_encoded_docs = map_chunks(
        corpus.texts, encode_as_ranks, "doc_id bigint, text binary"
    )
    # Force a sort-merge join: nested lists are far larger in memory than on disk, and a broadcast join
    # would also put the Python workers before and after the join into one task.
    joined = rank_encoded_docs.join(rare_ids.hint("merge"), "doc_id", "left")
    return map_chunks(
        joined,
        resolve_token_ids,
        "doc_id bigint, ids array<int>, packed binary",
        2 * CACHED_BYTES,
    )


def decode(encoded_docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's token `ids` into `text`, including special tokens.

    Ids are looked up map-side in the vocabulary, which is broadcast as an array because ids are dense.
    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    sequences become replacement characters.
    """
    vocab = pa.table(
        {
            "pieces": list_column(
                tokenizer.pieces(), np.array([0, tokenizer.largest_id + 1])
            )
        }
    )
    pieces = (
        encoded_docs.sparkSession.createDataFrame(vocab)
        .selectExpr("CAST(pieces AS array<string>)")
        .scalar()
    )
    decoded_text = expr(
        "make_valid_utf8(concat_ws('', transform(ids, id -> get(text, id))))"
    )
    return encoded_docs.withColumn("text", pieces).withColumn("text", decoded_text)


def _frequent_word_filter(word_table: DataFrame, max_words: int) -> Column:
    """Build a predicate matching at most `max_words` of the most frequent short words that occur more than once."""
    is_eligible = expr(f"occurrences > 1 AND length(word) <= {_MAX_COMMON_WORD_BYTES}")
    freq_bucket = expr("floor(8 * log2(occurrences))")
    cumulative_count = 0
    for bucket, count in sorted(
        word_table.where(is_eligible).groupBy(freq_bucket).count().collect(),
        reverse=True,
    ):
        cumulative_count += count
        if cumulative_count > max_words:
            return is_eligible & (freq_bucket > bucket)
    return is_eligible


def _pack_ranks(ranks: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ranks as LEB128 varints, reducing each text to about a third of its size for the shuffle."""
    byte_lengths = np.ones(len(ranks), np.uint8)
    for bits in (7, 14, 21, 28):
        byte_lengths += ranks >= 2**bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(ranks):
        has_continuation = ranks >= 128
        data[positions] = ranks.astype(np.uint8) & 127 | has_continuation * np.uint8(
            128
        )
        ranks = ranks.compress(has_continuation) >> 7
        positions = positions.compress(has_continuation) + 1
    return binary_column(data, byte_offsets[offsets])


def _unpack_ranks(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(column)
    varint_ends = np.flatnonzero(data < 128)
    ranks = data[varint_ends].astype(np.int32)
    pending = np.flatnonzero(data[varint_ends - 1] >= 128)
    lookback = 1
    while len(pending):
        ranks[pending] = (
            ranks[pending] << 7 | data[varint_ends[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending.compress(data[varint_ends[pending] - lookback] >= 128)
    return ranks, np.searchsorted(varint_ends, byte_offsets)
