"""Burrows-Wheeler indexes over a single shard of text. Sharding is handled by Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cairnway.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    uint64_windows,
    concat_ranges,
    run_offsets,
    sort_with_indices,
)
from cairnway.llm.bits import BitVector

_SAMPLE_STEP = 16
_SAMPLES_PER_BLOCK = 2**14


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling, dropping each suffix from later rounds once its rank is unique.
    """
    length = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(length, max(1, (63 - length.bit_length()) // symbol_bits))
    keys = np.zeros(length, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: length - offset] |= symbols[offset:]

    suffixes = rows = np.arange(length)
    ranks = np.empty(length, np.int32)
    while len(suffixes):
        keys, order = sort_with_indices(keys)
        suffixes = suffixes[order]
        is_first = change_mask(keys)
        first_rows = np.maximum.accumulate(rows * is_first)
        ranks[suffixes] = first_rows.astype(np.int32)
        tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        suffixes, rows = suffixes[tied], rows[tied]
        keys = first_rows[tied] << length.bit_length() | ranks[prefix_length:][suffixes]
        prefix_length *= 2
    starts = np.empty(length, np.int64)
    starts[ranks] = np.arange(length)
    return starts


class FmIndex:
    """FM-index for phrase search over a sequence of positive symbols (Ferragina and Manzini, FOCS 2000).

    Stores the Burrows-Wheeler transform as a level-wise wavelet tree and samples the suffix array at
    every sixteenth text position. Rows are the suffixes in sorted order.
    """

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % _SAMPLE_STEP == 0
        self._length = len(symbols)
        self._sampled = BitVector.of(is_sampled)
        self._samples = suffixes[is_sampled]

        self._levels = []
        level_symbols = symbols[suffixes - 1]
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = level_symbols & 2**bit != 0
            zeros = level_symbols.compress(~is_set)
            self._levels.append((bit, BitVector.of(is_set), len(zeros)))
            level_symbols = np.concatenate([zeros, level_symbols.compress(is_set)])
        # LF mapping: the offset from a position in a symbol's leaf to the row of the suffix that starts with it.
        leaf_starts = run_offsets(level_symbols)[:-1]
        self._leaf_to_row = lengths_to_offsets(np.bincount(symbols))
        self._leaf_to_row[level_symbols[leaf_starts]] -= leaf_starts

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase, given as a slice of `symbols`.

        Uses backward search. Symbol 0 represents any symbol that is not in the index.
        """
        rows = np.repeat([[0], [self._length]], len(starts), axis=1)
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((lengths >= step) & (rows[0] < rows[1]))
            symbol = symbols[starts[active] + lengths[active] - step]
            positions = rows[:, active]
            for bit, vector, num_zeros in self._levels:
                positions = _descend_wavelet_level(
                    positions, symbol & 2**bit != 0, vector, num_zeros
                )
            rows[:, active] = (positions + self._leaf_to_row[symbol]) * (symbol > 0)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_STEP):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            symbol = np.zeros(len(rows), np.int64)
            for _, vector, num_zeros in self._levels:
                is_set = vector.at(rows)
                symbol = 2 * symbol + is_set
                rows = _descend_wavelet_level(rows, is_set, vector, num_zeros)
            rows = rows + self._leaf_to_row[symbol]
        return positions


def _descend_wavelet_level(
    positions: np.ndarray, is_set: np.ndarray, vector: BitVector, num_zeros: int
) -> np.ndarray:
    ones_before = vector.rank(positions)
    return np.where(is_set, num_zeros + ones_before, positions - ones_before)


class RunLengthIndex:
    """Run-length encoded Burrows-Wheeler transform of bytes (Gagie, Navarro and Prezza, SODA 2018).

    The suffix array is sampled only at the two ends of each run, so more repetitive text gives
    a smaller index. `heads` holds each run's byte value plus 1, with 0 as the end-of-text sentinel.
    """

    def __init__(self, data: np.ndarray):
        symbols = np.append(data.astype(np.int16) + 1, np.int16(0))
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        runs = run_offsets(bwt)
        self.heads = bwt[runs[:-1]]
        self.lengths = np.diff(runs)
        self._first_suffixes = suffixes[runs[:-1]]
        self._last_suffixes = suffixes[runs[1:] - 1]
        self._size = len(data)
        self._blocks = uint64_windows(data)

    def matching_statistics(
        self, enough: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in text order, the start and length of each suffix's longest match among smaller suffixes.

        The match is the suffix in the preceding row. Within a run, it is derived from the previous text
        position: the start increases by one and the length decreases by one. Only at a run's first row is it
        read from the preceding run's last sample and measured against the text. Lengths are exact up to `enough`.
        """
        samples, runs = sort_with_indices(self._first_suffixes)
        segments = np.stack(
            [samples[:-1], self._last_suffixes[runs[:-1] - 1], np.diff(samples)]
        )
        for block_start in range(0, segments.shape[1], _SAMPLES_PER_BLOCK):
            starts, match_starts, sizes = segments[
                :, block_start : block_start + _SAMPLES_PER_BLOCK
            ]
            lcp_at_end = self._common_length(
                starts + sizes - 1, match_starts + sizes - 1, enough
            )
            offsets = concat_ranges(0, sizes)
            yield np.repeat(match_starts, sizes) + offsets, np.repeat(
                lcp_at_end + sizes - 1, sizes
            ) - offsets

    def repeats(self, length: int, eligible: np.ndarray) -> np.ndarray:
        """Return a mask of eligible positions whose next `length` bytes also occur at an earlier eligible position."""
        matches = self.matching_statistics(length)
        parents = np.concatenate(
            [
                np.where(match_lengths >= length, match_starts, -1)
                for match_starts, match_lengths in matches
            ]
        )
        # Long matches link all occurrences of a substring into a chain. Find each chain's root by pointer jumping.
        active = np.flatnonzero(parents >= 0)
        roots = np.arange(self._size)
        roots[active] = parents[active]
        while len(active := active[parents[roots[active]] >= 0]):
            roots[active] = roots[roots[active]]
        earliest = np.full(self._size, self._size)
        np.minimum.at(earliest, roots[eligible], np.flatnonzero(eligible))
        return eligible & (earliest[roots] < np.arange(self._size))

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, enough: int
    ) -> np.ndarray:
        limits = np.minimum(self._size - np.maximum(left, right), enough)
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for offset in range(0, enough, 8):
            difference = (
                self._blocks[left[active] + offset]
                ^ self._blocks[right[active] + offset]
            )
            lengths[active] = offset + (
                np.bitwise_count(~difference & (difference - 1)) >> 3
            ).astype(np.int64)
            active = active[(difference == 0) & (limits[active] > offset + 8)]
        return np.minimum(lengths, limits)
