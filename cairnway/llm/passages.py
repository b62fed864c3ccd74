"""Detect duplicate passages that start or end inside a paragraph.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the same excerpts in every occurrence
of a passage, covering all but a few words at each end. Those words are found by extending the
outermost excerpts for as long as the text matches their first occurrence.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lead

from cairnway.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    flatten_list,
    list_column,
    mix64,
    concat_ranges,
    row_indices,
    sliding_extreme,
)
from cairnway.llm.corpus import CACHED_BYTES, Corpus, map_chunks, stored
from cairnway.llm.spans import with_spans
from cairnway.llm.words import Words, find_words, hash_slices
from cairnway.operators.skew import skew_join

_NO_EXCERPT_HASH = np.uint64(2**64 - 1)
# A margin is the words before (`step` -1) or after (`step` 1) the excerpt that begins at byte `start`.
_MARGIN_KEYS = ["doc_id", "start", "step"]
_FIRST_MARGIN_KEYS = ["first_id", "first_start", "step"]


def winnow(
    words: Words, prefix_sums: np.ndarray, width: int, length: int
) -> np.ndarray:
    """Return the start word indices of the `length`-word excerpts with the minimum hash in a window of `length` excerpts.

    `prefix_sums` holds the cumulative sums, starting at 0, of the `width`-word shingle hashes.
    """
    doc_indices = row_indices(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(doc_indices)) + length <= words.bounds[doc_indices + 1]
    )
    padded_hashes = np.full(len(doc_indices) + 2 * (length - 1), _NO_EXCERPT_HASH)
    padded_hashes[starts + length - 1] = hashes = mix64(
        prefix_sums[starts + length - width + 1] - prefix_sums[starts]
    )
    is_window_min = (
        hashes
        == sliding_extreme(
            np.maximum, sliding_extreme(np.minimum, padded_hashes, length), length
        )[starts]
    )
    starts = starts[is_window_min]
    hashes = hashes[is_window_min]
    # In repetitive text all excerpt hashes can tie. Two excerpts per `length` words are enough to cover it.
    segment_ids = (starts - words.bounds[doc_indices[starts]]) // math.ceil(length / 2)
    return starts[change_mask(doc_indices[starts], hashes, segment_ids)]


def word_ends_with_whitespace(
    words: Words,
    word_indices: np.ndarray,
    doc_indices: np.ndarray,
    greedy: np.ndarray | bool = False,
) -> np.ndarray:
    """Return the words' end byte offsets, including a lone trailing space or, if `greedy`, all trailing whitespace."""
    ends = words.ends[word_indices]
    next_starts = np.minimum(
        np.append(words.starts, len(words.data))[word_indices + 1],
        words.byte_bounds[doc_indices + 1],
    )
    return np.where(
        greedy | (next_starts == ends + 1) & (words.data[next_starts - 1] == ord(" ")),
        next_starts,
        ends,
    )


def find_passage_boundary_spans(
    duplicates: DataFrame, corpus: Corpus, length: int
) -> DataFrame:
    """Return the spans (`doc_id`, `start`, `end`) that extend runs of duplicate excerpts to whole passages.

    `duplicates` has the span of each duplicate `length`-word excerpt and the position of its `first` occurrence.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    neighbours = {
        "previous_end": lag("end").over(doc_window),
        "next_start": lead("start").over(doc_window),
    }
    steps_expr = "array_compact(array(if(previous_end >= start, NULL, -1), if(next_start <= end, NULL, 1)))"
    boundaries = stored(
        duplicates.withColumns(neighbours).selectExpr(
            "doc_id",
            "start",
            "first.doc_id AS first_id",
            "first.start AS first_start",
            f"explode({steps_expr}) step",
        )
    )
    margin_docs = with_spans(
        corpus,
        boundaries.select(_MARGIN_KEYS)
        .union(boundaries.select(_FIRST_MARGIN_KEYS))
        .distinct(),
        "inner",
    )
    schema = (
        "doc_id bigint, start bigint, step int, words array<bigint>, reach array<int>"
    )
    margins = stored(
        map_chunks(
            margin_docs, partial(_read_margins, length=length), schema, CACHED_BYTES
        )
    )

    first_margins = (
        margins.select(*_MARGIN_KEYS, "words")
        .toDF(*_FIRST_MARGIN_KEYS, "original")
        .where("size(original) > 0")
    )
    match_length_expr = "array_position(array_append(zip_with(words, original, (a, b) -> a <=> b), false), false) - 1"
    return (
        skew_join(
            boundaries, first_margins, _FIRST_MARGIN_KEYS, "inner", ("doc_id", "start")
        )
        .join(margins, _MARGIN_KEYS)
        .selectExpr(
            "doc_id",
            "start",
            f"start + get(reach, int({match_length_expr}) - 1) AS far",
        )
        .where("far IS NOT NULL")
        .selectExpr(
            "doc_id", "least(start, far) AS start", "greatest(start, far) AS end"
        )
    )


def _read_margins(chunk: pa.RecordBatch, length: int) -> dict:
    """Return each margin's hashed `words`, nearest first, and their outer byte offsets relative to `start` (`reach`)."""
    words = find_words(chunk["text"]).subdivided()
    margins, margin_offsets = flatten_list(chunk["spans"])
    doc_indices = row_indices(margin_offsets)
    steps = margins.field("step").to_numpy()
    starts = margins.field("start").to_numpy() + words.byte_bounds[doc_indices]
    nearest = np.searchsorted(words.starts, starts) + np.where(steps > 0, length, -1)
    available = np.where(
        steps > 0,
        words.bounds[doc_indices + 1] - nearest,
        nearest + 1 - words.bounds[doc_indices],
    )
    counts = np.minimum(available, length - 1)

    offsets = lengths_to_offsets(counts)
    margin_indices = row_indices(offsets)
    word_indices = nearest[margin_indices] + steps[margin_indices] * concat_ranges(
        0, counts
    )
    outer_offsets = np.where(
        steps[margin_indices] > 0,
        word_ends_with_whitespace(words, word_indices, doc_indices[margin_indices]),
        words.starts[word_indices],
    )
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "start": margins.field("start"),
        "step": margins.field("step"),
        "words": list_column(
            hash_slices(
                words.data, words.starts[word_indices], words.ends[word_indices]
            ).view(np.int64),
            offsets,
        ),
        "reach": list_column(
            (outer_offsets - starts[margin_indices]).astype(np.int32), offsets
        ),
    }
