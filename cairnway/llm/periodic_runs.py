"""Find and collapse periodic runs in text, such as repetition loops in generated output.

A run is a maximal periodic substring of words that is at least twice as long as its smallest
period. All runs are found using string synchronising sets (Kempa and Kociumaka, STOC 2019). At each
scale t = 4, 8, 16, ... a hash selects positions based on the next 2t words, so equal substrings
select the same positions. When two selected positions 3t to 6t words apart have equal contexts, their
distance is a candidate period. Only regions with a period of at most t/3 have no selected positions.
Those regions are known from smaller scales and from a direct search for the smallest periods, and
adjacent pairs of them supply the candidate periods that the selection misses.

Hashes are used only to select positions. Substrings are compared by collision-free ids, so the result is exact.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cairnway.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    change_mask,
    list_column,
    mix64,
    concat_ranges,
    row_indices,
    row_sums,
    sliding_extreme,
    sort_with_indices,
)
from cairnway.llm.corpus import CACHED_BYTES, Documents, as_corpus, map_chunks
from cairnway.llm.spans import merge_spans
from cairnway.llm.words import Words, find_words

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"

_FIRST_LEVEL = 2
# Smaller periods are found by comparing the text with a shifted copy of itself.
_MIN_SELECTED_PERIOD = 3 * 2**_FIRST_LEVEL
_EXCLUDED_HASH = np.uint64(2**64 - 1)


class Runs(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, index: np.ndarray) -> Runs:
        return Runs(*(column[index] for column in self))


def collapse_periodic_runs(docs: Documents, min_words: int = 12) -> DataFrame:
    """Find each text's runs of at least `min_words` words and collapse each run to its first period.

    Words are split on ASCII whitespace and compared exactly. Returns, per document, `n_words`, the
    `runs` (`start`, `length` and `period` in words, sorted by start and then period), `n_dropped` and the
    remaining `text`. A word and its leading whitespace are dropped if any run contains it after that
    run's first period. Runs may overlap and nest; all are listed. A text without words has no runs and
    is unchanged. No text is shuffled. See `cairnway.llm` for nulls and other edge cases.
    """
    schema = f"doc_id bigint, n_words bigint, runs {RUNS_TYPE}, n_dropped bigint, text binary"
    collapsed = map_chunks(
        as_corpus(docs).texts,
        partial(_collapse_chunk, min_words=min_words),
        schema,
        CACHED_BYTES,
    )
    return collapsed.withColumn("text", col("text").cast("string"))


def find_runs(symbols: np.ndarray) -> Runs:
    """Return all runs in a sequence of non-negative integers, sorted by start and then period."""
    ids_by_level = _build_substring_ids(symbols)
    runs = _deduplicate_runs(
        [
            _find_runs_with_period(symbols, period)
            for period in range(1, _MIN_SELECTED_PERIOD)
        ]
    )
    for level in range(_FIRST_LEVEL, len(ids_by_level) - 1):
        scale = 2**level
        regions = runs.take(
            (3 * runs.periods <= scale) & (runs.ends - runs.starts >= scale)
        )
        sync_positions = synchronising_positions(ids_by_level[level], scale, regions)
        candidate_sets = _equal_contexts(
            sync_positions, ids_by_level[level + 1], scale
        ), _neighbouring_regions(regions, scale)
        runs = _deduplicate_runs(
            [
                runs,
                *(
                    _extend_runs(ids_by_level, *candidates)
                    for candidates in candidate_sets
                ),
            ]
        )
    return runs.take(np.lexsort((runs.periods, runs.starts)))


def synchronising_positions(names: np.ndarray, scale: int, regions: Runs) -> np.ndarray:
    """Return the positions i where the minimum substring hash in the window [i, i + `scale`] is at either end.

    `names` holds the ids of the substrings of length `scale`. Substrings within the periodic `regions` are excluded.
    """
    hashes = mix64(names) >> 1
    hashes[concat_ranges(regions.starts, regions.ends - regions.starts - scale + 1)] = (
        _EXCLUDED_HASH
    )
    window_min = sliding_extreme(np.minimum, hashes, scale + 1)
    return np.flatnonzero(
        (np.minimum(hashes[:-scale], hashes[scale:]) == window_min)
        & (window_min != _EXCLUDED_HASH)
    )


def _build_substring_ids(symbols: np.ndarray) -> list[np.ndarray]:
    """Assign ids to the substrings of length 2**k by prefix doubling, for each level k that has repeats.

    Each level has one id per position plus an end sentinel. Equal substrings share an id; unique ones get negative ids.
    """
    size = len(symbols) + 1
    levels = []
    positions = np.arange(len(symbols))
    keys = symbols.astype(np.int64)
    while True:
        keys, order = sort_with_indices(keys)
        is_first = change_mask(keys)
        is_repeated = ~(is_first & np.roll(is_first, -1))
        if not is_repeated.any():
            return levels
        ids = ~np.arange(size, dtype=np.int32)
        ids[positions[order[is_repeated]]] = np.cumsum(is_first[is_repeated])
        width = 2 ** len(levels)
        levels.append(ids)
        positions = np.flatnonzero((ids[:-width] >= 0) & (ids[width:] >= 0))
        keys = ids[positions].astype(np.int64) * size + ids[positions + width]


def _find_runs_with_period(symbols: np.ndarray, period: int) -> Runs:
    positions = np.flatnonzero(symbols[period:] == symbols[:-period])
    is_run_start = change_mask(positions - np.arange(len(positions)))
    starts = positions[is_run_start]
    ends = positions[np.roll(is_run_start, -1)] + 1 + period
    return Runs(starts, ends, np.full(len(starts), period)).take(
        ends - starts >= 2 * period
    )


def _equal_contexts(
    sync_positions: np.ndarray, context_ids: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate positions and periods from equal-context pairs. A context recurs at most nine times in range."""
    sync_positions = sync_positions[context_ids[sync_positions] >= 0]
    stride = len(context_ids) + 6 * scale
    keys = np.sort(
        context_ids[sync_positions].astype(np.int64) * stride + sync_positions
    )
    match_starts = np.searchsorted(keys, keys + 3 * scale)
    match_ends = np.searchsorted(keys, keys + 6 * scale)
    left_keys = np.repeat(keys, match_ends - match_starts)
    return (
        left_keys % stride,
        keys[concat_ranges(match_starts, match_ends - match_starts)] - left_keys,
    )


def _neighbouring_regions(regions: Runs, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate positions and periods for runs like `ababa ababa`, with each half inside a periodic region.

    The first half of such a run contains the position just before the second region.
    """
    regions = regions.take(regions.ends - regions.starts >= 3 * scale)
    starts, ends, periods = regions.take(np.lexsort((regions.starts, regions.periods)))
    boundaries = (
        starts[1:][(periods[1:] == periods[:-1]) & (starts[1:] <= ends[:-1])] - 1
    )
    return np.repeat(boundaries, 3 * scale), np.tile(
        np.arange(3 * scale, 6 * scale), len(boundaries)
    )


def _extend_runs(
    names: list[np.ndarray], positions: np.ndarray, periods: np.ndarray
) -> Runs:
    """Extend the candidates at `positions` in both directions and keep those that span at least two periods."""
    in_bounds = positions + periods < len(names[0])
    starts = positions[in_bounds]
    ends = positions[in_bounds]
    periods = periods[in_bounds]
    for level in reversed(range(len(names)) if len(starts) else ()):
        ids, width = names[level], 2**level
        ends += width * (ids[ends] == ids[ends + periods])
        extended_starts = np.maximum(starts - width, 0)
        starts -= width * (
            (starts >= width) & (ids[extended_starts] == ids[extended_starts + periods])
        )
    return Runs(starts, ends + periods, periods).take(ends - starts >= periods)


def _deduplicate_runs(run_sets: list[Runs]) -> Runs:
    """Keep the smallest period for each span, since a run may also be found at multiples of its period."""
    runs = Runs(*map(np.concatenate, zip(*run_sets, strict=True)))
    runs = runs.take(np.lexsort((runs.periods, runs.ends, runs.starts)))
    return runs.take(change_mask(runs.starts, runs.ends))


def _words_to_symbols(words: Words) -> np.ndarray:
    """Encode words as integers, using a disjoint range per document so that runs cannot cross documents."""
    encoded = words.column().dictionary_encode()
    return (
        row_indices(words.bounds) * len(encoded.dictionary) + encoded.indices.to_numpy()
    )


def _collapse_chunk(chunk: pa.RecordBatch, min_words: int) -> dict:
    words = find_words(chunk["text"], fold_case=False)
    runs = find_runs(_words_to_symbols(words))
    starts, ends, periods = runs.take(runs.ends - runs.starts >= min_words)
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    run_structs = pa.StructArray.from_arrays(
        [starts - words.bounds[doc_indices], ends - starts, periods],
        ["start", "length", "period"],
    )
    _, drop_starts, drop_ends = merge_spans(doc_indices, starts + periods, ends)
    span_offsets = np.searchsorted(drop_starts, words.bounds)
    dropped_bytes = words.ends[drop_ends - 1] - words.ends[drop_starts - 1]
    remaining_data = np.delete(
        words.data, concat_ranges(words.ends[drop_starts - 1], dropped_bytes)
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": np.diff(words.bounds),
        "runs": list_column(run_structs, np.searchsorted(starts, words.bounds)),
        "n_dropped": row_sums(drop_ends - drop_starts, span_offsets),
        "text": binary_column(
            remaining_data,
            words.byte_bounds
            - lengths_to_offsets(row_sums(dropped_bytes, span_offsets)),
        ),
    }
