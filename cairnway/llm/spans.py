"""Utilities for merging byte spans and removing them from texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from cairnway.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flatten_bytes,
    flatten_list,
    list_column,
    row_indices,
    row_sums,
)
from cairnway.llm.corpus import Corpus, map_chunks, stored
from cairnway.operators.bloom import bloom_semi_join, bloom_anti_join

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def with_spans(corpus: Corpus, spans: DataFrame, how: str) -> DataFrame:
    """Join each text to its rows in `spans`, collecting their non-key columns into a `spans` array of structs.

    `how` is "inner" or "left". A Bloom filter keeps almost all texts without spans out of the shuffle.
    """
    span_struct = struct(*(name for name in spans.columns if name != "doc_id"))
    spans_by_doc = stored(
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(span_struct).alias("spans"))
    )
    bloom_args = (corpus.texts, spans_by_doc, "bigint(doc_id)", spans_by_doc.count())
    joined = bloom_semi_join(*bloom_args).join(spans_by_doc, "doc_id", how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(bloom_anti_join(*bloom_args), allowMissingColumns=True)
    )


def remove_spans(corpus: Corpus, spans: DataFrame) -> DataFrame:
    """Remove byte spans (`doc_id`, `start`, `end`), which may overlap, from the texts.

    Returns each document's `n_bytes`, `n_removed`, maximal removed `spans` and `kept` bytes.
    """
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
    return map_chunks(
        with_spans(corpus, spans.select("doc_id", "start", "end"), "left"),
        _remove_chunk_spans,
        schema,
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Positions are offsets into the flattened array."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_gap[:-1]], starts[is_gap[:-1]], ends[is_gap[1:]]


def spans_column(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_offsets: np.ndarray
) -> pa.Array:
    """Build a `SPANS_TYPE` column from merged spans, with positions relative to the start of each text."""
    spans = pa.StructArray.from_arrays(
        [starts - byte_offsets[rows], ends - byte_offsets[rows]], ["start", "end"]
    )
    return list_column(spans, np.searchsorted(rows, np.arange(len(byte_offsets))))


def _remove_chunk_spans(chunk: pa.RecordBatch) -> dict:
    data, offsets = flatten_bytes(chunk["text"])
    spans, span_offsets = flatten_list(chunk["spans"])
    rows = row_indices(span_offsets)
    rows, starts, ends = merge_spans(
        rows,
        *(spans.field(name).to_numpy() + offsets[rows] for name in ("start", "end")),
    )
    n_removed = row_sums(ends - starts, np.searchsorted(rows, np.arange(len(offsets))))
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": np.diff(offsets),
        "n_removed": n_removed,
        "spans": spans_column(rows, starts, ends, offsets),
        "kept": binary_column(data[keep_mask], offsets - lengths_to_offsets(n_removed)),
    }
