"""Exact substring deduplication using run-length indexes.

A full corpus is too large to index on one machine, so its windows (substrings of the given length)
are partitioned such that identical windows are always co-located:

1. A window's anchor is its minimizer: the minimum hash of its 32-byte substrings. Identical windows have
   the same anchor and adjacent windows usually do too, so a text splits into a few single-anchor runs.
2. A run whose anchor is unique contains no duplicates. Other runs are assigned to a cell (partition) keyed
   by one occurrence of their anchor, so a copied passage is shuffled to its original as a single segment.
3. A cell's segments, which are highly repetitive by construction, are loaded into a `RunLengthIndex`. Its
   matching statistics identify the windows that have an earlier occurrence.
4. An oversized cell is indexed in blocks. Only the first occurrences in each block remain unresolved, and
   these are repartitioned by longer anchors and reindexed. Eventually an anchor covers a whole window, so
   each block leaves a single occurrence. Iteration stops when no cell is oversized.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cairnway.llm.arrays import (
    change_mask,
    uint64_windows,
    flatten_bytes,
    flatten_list,
    mix64,
    hash_multipliers,
    concat_ranges,
    row_indices,
    run_offsets,
    slices_column,
    sliding_extreme,
)
from cairnway.llm.corpus import (
    CACHED_BYTES,
    Corpus,
    Documents,
    as_corpus,
    assign_blocks,
    map_chunks,
    map_groups,
    stored,
)
from cairnway.llm.ownership import KeySpace
from cairnway.llm.spans import remove_spans, with_spans
from cairnway.llm.text_indexes import RunLengthIndex
from cairnway.operators.points import union_sources

_FIRST_ANCHOR_BYTES = 32
# Number of windows hashed at a time, sized to fit the CPU cache. A segment has at most twice this many.
_STRIDE = 2**14
# Anchors from the same 2**14-byte region of a text share a cell.
_CELL_BITS = 14
_SEGMENT_SCHEMA = "cell bigint, doc_id bigint, start bigint, text binary"


def dedup_repeats(
    docs: Documents, length: int = 100, block_bytes: int = 2**18
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs earlier in the corpus.

    Returns each document's `n_bytes`, `n_removed`, maximal removed `spans` and `kept` bytes. Removal
    may split a UTF-8 character. Matches are found in the original input and may overlap, but never
    cross documents. Texts shorter than `length` are unchanged, and null text is treated as empty. Rows
    with a null id are dropped, and rows with the same id count as one document. `block_bytes` limits
    the amount of text per index and does not affect the result.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    corpus = as_corpus(docs)
    segments = stored(_find_shared_segments(corpus, length))
    segments = assign_blocks(
        segments, ["doc_id", "start"], "length(text)", block_bytes, cost_power=1
    )
    schema = "doc_id bigint, start bigint, end bigint, unsettled binary"
    repeats = []
    while True:
        marked_spans = stored(
            map_groups(
                segments,
                ["cell", "block"],
                partial(_mark_repeats, length=length),
                schema,
            )
        )
        repeats.append(marked_spans.where("length(unsettled) = 0").drop("unsettled"))
        unresolved = marked_spans.where("length(unsettled) > 0").selectExpr(
            "doc_id", "start", "unsettled AS text"
        )
        if unresolved.isEmpty():
            return remove_spans(corpus, union_sources(*repeats))
        segments = stored(
            map_chunks(
                unresolved,
                partial(_split_runs_by_anchor, length=length, level=len(repeats)),
                _SEGMENT_SCHEMA,
                _STRIDE,
            )
        )
        # Each block fits at least eight windows, so the number of unresolved windows shrinks at every level.
        segments = assign_blocks(
            segments,
            ["doc_id", "start"],
            "length(text)",
            max(block_bytes // 16, 8 * length),
            2,
        )


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of consecutive windows that share an anchor. `recurs` flags runs where it may occur more than once."""

    doc_ids: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _find_anchor_runs(
    chunk: pa.RecordBatch, length: int, level: int = 0
) -> _AnchorRuns:
    data, offsets = flatten_bytes(chunk["text"])
    anchor_bytes = max(
        8,
        (
            min(length, (level + 2) * length // 4)
            if level
            else min(_FIRST_ANCHOR_BYTES, length // 3)
        ),
    )
    hash_offsets = sorted({*range(0, anchor_bytes - 8, 8), anchor_bytes - 8})
    packed = uint64_windows(data)
    multipliers = hash_multipliers(len(hash_offsets))
    hashes_per_window = length - anchor_bytes + 1
    change_points, anchors, recurrences = (
        [np.zeros(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
    )
    for stride_start in range(0, len(data) - length + 1, _STRIDE):
        # Overlap the previous stride by one window to avoid a spurious anchor change at the boundary.
        start = max(stride_start - 1, 0)
        mixed = (
            packed[start : min(stride_start + _STRIDE + length - 8, len(data) - 7)]
            * multipliers[0]
        )
        mixed ^= mixed >> 32
        count = len(mixed) - hash_offsets[-1]
        hashes = sum(
            mixed[offset:][:count] * multiplier
            for offset, multiplier in zip(hash_offsets, multipliers, strict=True)
        )
        min_hashes = sliding_extreme(np.minimum, hashes, hashes_per_window)
        change_indices = np.flatnonzero(change_mask(min_hashes))[stride_start - start :]
        change_points.append(start + change_indices)
        anchors.append(min_hashes[change_indices])
        recurrences.append(
            start + np.flatnonzero(hashes[: len(min_hashes) - 1] == min_hashes[1:])
        )
    change_points, anchors, recurrences = map(
        np.concatenate, (change_points, anchors, recurrences)
    )

    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    n_strides = (start_limits - offsets[:-1]) // _STRIDE
    splits = np.sort(
        np.concatenate(
            [
                change_points,
                offsets,
                start_limits,
                np.repeat(offsets[:-1], n_strides)
                + _STRIDE * concat_ranges(1, n_strides),
            ]
        )
    )
    splits = splits[change_mask(splits)]
    rows = np.searchsorted(offsets, splits[:-1], side="right") - 1
    in_bounds = splits[:-1] < start_limits[rows]
    rows = rows[in_bounds]
    starts = splits[:-1][in_bounds]
    ends = splits[1:][in_bounds]
    return _AnchorRuns(
        doc_ids=chunk["doc_id"].to_numpy()[rows],
        starts=starts - offsets[rows],
        windows=ends - starts,
        anchors=mix64(
            anchors[np.searchsorted(change_points, starts, side="right") - 1]
        ),
        recurs=np.searchsorted(recurrences, ends - 1)
        > np.searchsorted(recurrences, starts),
    )


def _find_shared_segments(corpus: Corpus, length: int) -> DataFrame:
    """Return the `text` and `start` offset of each run of windows whose anchors are shared and map to one `cell`."""
    key_space = KeySpace.for_about(3 * corpus.text_bytes // length, corpus.spark)

    def get_anchor_positions(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        runs = _find_anchor_runs(chunk, length)
        positions = mix64(runs.doc_ids).view(np.int64) + runs.starts
        return np.append(runs.anchors, runs.anchors[runs.recurs]), np.append(
            positions, positions[runs.recurs] + 1
        )

    def assign_cells(
        anchors: np.ndarray, positions: np.ndarray, is_shared: np.ndarray
    ) -> dict:
        return {
            "anchor": anchors[is_shared],
            "cell": positions[is_shared] >> _CELL_BITS,
        }

    def list_anchor_runs(chunk: pa.RecordBatch) -> dict:
        runs = _find_anchor_runs(chunk, length)
        anchors = key_space.shorten(runs.anchors)
        return {
            "anchor": anchors,
            "doc_id": runs.doc_ids,
            "start": runs.starts,
            "windows": runs.windows,
        }

    cells = stored(
        key_space.tally(
            corpus.texts,
            get_anchor_positions,
            assign_cells,
            "anchor bigint, cell bigint",
        )
    )
    anchor_runs = map_chunks(
        corpus.texts,
        list_anchor_runs,
        "anchor bigint, doc_id bigint, start bigint, windows bigint",
    )
    texts = with_spans(
        corpus, anchor_runs.join(cells, "anchor").drop("anchor"), "inner"
    )
    return map_chunks(
        texts, partial(_extract_segments, length=length), _SEGMENT_SCHEMA, CACHED_BYTES
    )


def _extract_segments(chunk: pa.RecordBatch, length: int) -> dict:
    data, offsets = flatten_bytes(chunk["text"])
    spans, span_offsets = flatten_list(chunk["spans"])
    rows = row_indices(span_offsets)
    order = np.argsort(spans.field("start").to_numpy() + offsets[rows])
    starts, n_windows, cells = (
        spans.field(name).to_numpy()[order] for name in ("start", "windows", "cell")
    )
    # Gaps and islands: the cumulative number of skipped windows is constant across contiguous runs.
    segment_offsets = run_offsets(
        rows, cells, starts // _STRIDE, starts + n_windows - np.cumsum(n_windows)
    )
    first = segment_offsets[:-1]
    last = segment_offsets[1:] - 1
    rows = rows[first]
    ends = starts[last] + n_windows[last] + length - 1
    texts = slices_column(data, offsets[rows] + starts[first], offsets[rows] + ends)
    return {
        "cell": cells[first],
        "doc_id": chunk["doc_id"].take(rows),
        "start": starts[first],
        "text": texts,
    }


def _mark_repeats(pieces: pa.RecordBatch, length: int) -> dict:
    """Return the spans of duplicate windows, plus the spans and bytes of windows that may occur in another block."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = flatten_bytes(pieces["text"])
    is_window_start = np.ones(len(data), bool)
    is_window_start[
        concat_ranges(offsets[1:] - length + 1, np.full(pieces.num_rows, length - 1))
    ] = False
    is_repeat = RunLengthIndex(data).repeats(length, is_window_start)
    is_unresolved = (
        is_window_start
        & ~is_repeat
        & np.repeat(pieces["blocks"].to_numpy() > 1, np.diff(offsets))
    )

    runs = run_offsets(is_repeat, is_unresolved)
    is_marked = (is_repeat | is_unresolved)[runs[:-1]]
    starts = runs[:-1][is_marked]
    ends = runs[1:][is_marked] + length - 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    shifts = pieces["start"].to_numpy()[rows] - offsets[rows]
    return {
        "doc_id": pieces["doc_id"].take(rows),
        "start": starts + shifts,
        "end": ends + shifts,
        "unsettled": slices_column(
            data, starts, np.where(is_unresolved[starts], ends, starts)
        ),
    }


def _split_runs_by_anchor(runs: pa.RecordBatch, length: int, level: int) -> dict:
    """Split runs of distinct windows into single-anchor segments, using the anchor as the cell key."""
    data, offsets = flatten_bytes(runs["text"])
    anchor_runs = _find_anchor_runs(
        pa.record_batch({"doc_id": np.arange(runs.num_rows), "text": runs["text"]}),
        length,
        level,
    )
    starts = offsets[anchor_runs.doc_ids] + anchor_runs.starts
    return {
        "cell": anchor_runs.anchors.view(np.int64),
        "doc_id": runs["doc_id"].take(anchor_runs.doc_ids),
        "start": runs["start"].to_numpy()[anchor_runs.doc_ids] + anchor_runs.starts,
        "text": slices_column(data, starts, starts + anchor_runs.windows + length - 1),
    }
