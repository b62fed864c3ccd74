"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

The benchmark is tokenised into words once and stored in blocks of distinct windows (word n-grams). Each
task indexes a few megabytes of documents at a time and searches for every window whose words are all in
the shard's vocabulary. The corpus is never shuffled. The benchmark is neither collected nor broadcast:
tasks stream its blocks from the shared folder, so it can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cairnway.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    iter_chunks,
    list_column,
    concat_ranges,
    row_indices,
    row_sums,
)
from cairnway.llm.corpus import Documents, as_corpus, map_chunks
from cairnway.llm.spans import SPANS_TYPE, remove_spans, merge_spans, spans_column
from cairnway.llm.text_indexes import FmIndex
from cairnway.llm.words import ALPHANUMERIC, find_words
from cairnway.sources.filesystem import (
    Folder,
    create_scratch_folder,
    get_arrow_filesystem,
)

_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_MAX_SHARD_BYTES = 16 * 2**20

# A block holds its items' `words` as `vocabulary` indices, their distinct windows, and the window-to-item mapping.
_BLOCK_SCHEMA = """vocabulary array<binary>, words array<int>, starts array<int>, lengths array<int>,
            used array<int>, users array<int>, item_ids array<string>"""


def find_contamination(
    docs: Documents,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Find every occurrence of `window` consecutive words from a benchmark item (`item_id`, `text`).

    Returns one row per document with `n_words`, `n_hit` (the number of matched words), the merged byte
    `spans` of those words, and the sorted distinct `item_ids` matched, as strings. Words are runs of ASCII
    letters, digits and non-ASCII characters; A-Z is lowercased. An item shorter than `window` is one window.
    Texts that are null or contain no words never match, on either side. An item with a null id still
    matches but is not listed, and items that share an id count once. Documents with a null id are dropped
    and the rest are deduplicated by id. `shard_bytes` limits the text per index and does not affect the
    result. Every index is searched for the entire benchmark, so the default scales with the benchmark
    size, from 2 to 16 MB.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    corpus = as_corpus(docs)
    folder = f"{create_scratch_folder(corpus.spark, 'benchmark')}/items"
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).where("text IS NOT NULL")
    map_chunks(
        items, partial(_build_benchmark_block, window=window), _BLOCK_SCHEMA
    ).write.parquet(folder)
    files = Folder(corpus.spark, folder).names("*.parquet")
    shard_bytes = shard_bytes or min(
        max(CHUNK_BYTES, Folder(corpus.spark, folder).size() // 4), _MAX_SHARD_BYTES
    )

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = get_arrow_filesystem(folder)
        for chunk in _iter_shards(batches, shard_bytes):
            shard = _ShardIndex(chunk)
            for name in files:
                with pq.ParquetFile(
                    f"{path}/{name}", filesystem=filesystem
                ) as parquet_file:
                    for block in parquet_file.iter_batches(1, use_threads=False):
                        shard.mark(block)
            yield shard.report()

    schema = f"doc_id bigint, n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>"
    return corpus.texts.mapInArrow(search_shards, schema)


def remove_contamination(
    docs: Documents, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from each document's `text`.

    Uncontaminated text is unchanged, and null text becomes empty. Null and duplicate ids and other edge
    cases are handled as in `find_contamination`.
    """
    corpus = as_corpus(docs)
    spans = find_contamination(corpus, benchmark, window).selectExpr(
        "doc_id", "inline(spans)"
    )
    return remove_spans(corpus, spans).selectExpr("doc_id", "string(kept) AS text")


def _build_benchmark_block(items: pa.RecordBatch, window: int) -> dict:
    words = find_words(items["text"], ALPHANUMERIC)
    encoded = words.column().dictionary_encode()
    word_counts = np.diff(words.bounds)
    window_counts = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
    starts = concat_ranges(words.bounds[:-1], window_counts)
    item_indices = row_indices(lengths_to_offsets(window_counts))
    lengths = np.minimum(word_counts, window)[item_indices]
    window_ids = np.zeros(len(starts), np.int64)
    padded = np.append(encoded.indices.to_numpy() + 1, np.zeros(window, np.int32))
    # Refine the ids one word at a time, so that windows with the same prefix share an id.
    for offset in range(window):
        prefix_keys = window_ids << 32 | padded[starts + offset] * (offset < lengths)
        _, first_indices, window_ids = np.unique(
            prefix_keys, return_index=True, return_inverse=True
        )
    window_indices, item_indices = _distinct_pairs(window_ids, item_indices)
    int_columns = {
        "starts": starts[first_indices],
        "lengths": lengths[first_indices],
        "used": window_indices,
        "users": item_indices,
    }
    columns = {"vocabulary": encoded.dictionary, "words": encoded.indices}
    columns |= {
        name: values.astype(np.int32) for name, values in int_columns.items()
    } | {"item_ids": items["item_id"]}
    return {
        name: list_column(values, [0, len(values)]) for name, values in columns.items()
    }


def _iter_shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards of about `target_bytes` bytes, coalescing small input batches."""
    buffer = []
    for chunk in iter_chunks(batches, target_bytes):
        if (
            buffer
            and sum(batch.nbytes for batch in buffer) + chunk.nbytes > target_bytes
        ):
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


class _ShardIndex:
    """An FM-index over one shard of documents, with the matches accumulated so far."""

    def __init__(self, chunk: pa.RecordBatch):
        self._ids = chunk["doc_id"]
        self._words = find_words(chunk["text"], ALPHANUMERIC)
        encoded = self._words.column().dictionary_encode()
        offsets = self._words.bounds
        self._vocabulary = encoded.dictionary
        self._index = FmIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD, offsets[1:], _END_OF_DOCUMENT
            )
        )
        self._starts = offsets + np.arange(len(offsets))
        self._spans = np.zeros((3, 0), np.int64)
        self._items = [
            pa.table(
                {"row": np.zeros(0, np.int64), "item_id": pa.array([], pa.string())}
            )
        ]

    def mark(self, block: pa.RecordBatch) -> None:
        vocabulary, *int_columns, item_ids = (
            column.flatten() for column in block.columns
        )
        words, starts, lengths, window_indices, item_indices = (
            column.to_numpy() for column in int_columns
        )
        symbols = (
            pc.index_in(vocabulary, self._vocabulary).fill_null(-_FIRST_WORD).to_numpy()
            + _FIRST_WORD
        )[words]
        oov_cumsum = lengths_to_offsets(symbols == 0)
        candidates = np.flatnonzero(oov_cumsum[starts + lengths] == oov_cumsum[starts])
        first_rows, counts = self._index.search(
            symbols, starts[candidates], lengths[candidates]
        )
        if not (has_match := counts > 0).any():
            return

        matched_windows = candidates[has_match]
        first_rows = first_rows[has_match]
        counts = counts[has_match]
        lengths = lengths[matched_windows]
        match_ids = row_indices(lengths_to_offsets(counts))
        positions = self._index.locate(concat_ranges(first_rows, counts))
        rows = np.searchsorted(self._starts, positions, side="right") - 1
        hits = np.stack([rows, positions - rows, positions - rows + lengths[match_ids]])
        self._spans = np.stack(merge_spans(*np.hstack([self._spans, hits])))

        match_ids, rows = _distinct_pairs(match_ids, rows)
        is_matched = np.isin(window_indices, matched_windows)
        item_match_ids = np.searchsorted(matched_windows, window_indices[is_matched])
        matched_items = item_indices[is_matched]
        offsets = np.searchsorted(match_ids, np.arange(len(counts) + 1))
        doc_counts = np.diff(offsets)[item_match_ids]
        rows, matched_items = _distinct_pairs(
            rows[concat_ranges(offsets[item_match_ids], doc_counts)],
            np.repeat(matched_items, doc_counts),
        )
        self._items.append(
            pa.table({"row": rows, "item_id": item_ids.take(matched_items)}).drop_null()
        )

    def report(self) -> pa.RecordBatch:
        words, (rows, starts, ends) = self._words, self._spans
        items = (
            pa.concat_tables(self._items)
            .group_by(["row", "item_id"], use_threads=False)
            .aggregate([])
        )
        items = items.sort_by([("row", "ascending"), ("item_id", "ascending")])
        all_rows = np.arange(len(words.bounds))
        item_offsets = np.searchsorted(items["row"].to_numpy(), all_rows)
        return pa.record_batch(
            {
                "doc_id": self._ids,
                "n_words": np.diff(words.bounds),
                "n_hit": row_sums(ends - starts, np.searchsorted(rows, all_rows)),
                "spans": spans_column(
                    rows, words.starts[starts], words.ends[ends - 1], words.byte_bounds
                ),
                "item_ids": list_column(
                    items["item_id"].combine_chunks(), item_offsets
                ),
            }
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 2**32)
