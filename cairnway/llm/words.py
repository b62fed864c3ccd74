"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cairnway.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    change_mask,
    uint64_windows,
    flatten_bytes,
    mix64,
    hash_multipliers,
    concat_ranges,
    row_sums,
    sliding_extreme,
)

# Lookup tables of word bytes: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Long words are split at local hash minima, compared against this many positions on each side.
_BOUNDARY_CONTEXT_BYTES = 3


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word i is `data[starts[i]:ends[i]]`. `bounds` and `byte_bounds` are the text offsets in words and in bytes.
    """

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    def column(self) -> pa.Array:
        return binary_column(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def subdivided(self, max_bytes: int = 64) -> Words:
        """Split words longer than `max_bytes` into chunks of about seven bytes, e.g. for scripts without spaces.

        Uses content-defined chunking at character boundaries, so duplicate text is split identically.
        """
        is_long = self.ends - self.starts > max_bytes
        if not is_long.any():
            return self
        candidates = concat_ranges(
            self.starts[is_long] + _BOUNDARY_CONTEXT_BYTES,
            self.ends[is_long] - self.starts[is_long] - 2 * _BOUNDARY_CONTEXT_BYTES - 3,
        )
        is_char_start = self.data & 0xC0 != 0x80
        hashes = np.where(
            is_char_start,
            mix64(uint64_windows(self.data)[:-1] & _BYTE_PREFIX_MASKS[4]),
            _BYTE_PREFIX_MASKS[8],
        )
        window_min = sliding_extreme(np.minimum, hashes, _BOUNDARY_CONTEXT_BYTES)
        split_points = candidates[
            hashes[candidates]
            < np.minimum(
                window_min[candidates - _BOUNDARY_CONTEXT_BYTES],
                window_min[candidates + 1],
            )
        ]
        starts, ends = (
            np.sort(np.concatenate([boundaries, split_points]))
            for boundaries in (self.starts, self.ends)
        )
        return replace(
            self,
            starts=starts,
            ends=ends,
            bounds=np.searchsorted(starts, self.byte_bounds),
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct hashes of each text's `width`-word shingles, and the per-text offsets.

        A text with at least one but fewer than `width` words produces a single shingle.
        """
        word_counts = np.diff(self.bounds)
        padded_starts = self.bounds[:-1] + np.arange(len(word_counts)) * (width - 1)
        padded = np.zeros(len(self.starts) + len(word_counts) * (width - 1), np.uint64)
        padded[concat_ranges(padded_starts, word_counts)] = self.hashes()
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        shingles = hash_windows(padded, width)[
            concat_ranges(padded_starts, shingle_counts)
        ]
        offsets = lengths_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = change_mask(shingles)
        is_first[offsets[:-1][shingle_counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def find_words(
    texts: pa.Array, word_bytes: bytes = NON_SPACE, fold_case: bool = True
) -> Words:
    """Find the maximal runs of `word_bytes` in each text. `fold_case` lowercases ASCII letters only."""
    data, byte_bounds = flatten_bytes(texts)
    raw = data.tobytes().lower() if fold_case else data.tobytes()
    in_word = np.frombuffer(b"\0" + raw.translate(word_bytes) + b"\0", bool)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = ~(prev_in_word & next_in_word)
    is_boundary[byte_bounds] = True
    starts = np.flatnonzero(next_in_word & is_boundary)
    ends = np.flatnonzero(prev_in_word & is_boundary)
    bounds = np.searchsorted(starts, byte_bounds)
    return Words(
        np.frombuffer(raw, np.uint8), in_word[1:-1], starts, ends, bounds, byte_bounds
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice, processing eight bytes at a time."""
    blocks = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_indices] - 1) // 8
    offsets = 8 * concat_ranges(1, block_counts)
    block_sizes = np.minimum(
        np.repeat(lengths[long_indices], block_counts) - offsets, 8
    )
    tail_hashes = mix64(
        blocks[np.repeat(starts[long_indices], block_counts) + offsets]
        & _BYTE_PREFIX_MASKS[block_sizes]
    )
    hashes[long_indices] += row_sums(
        mix64(tail_hashes + offsets.view(np.uint64)), lengths_to_offsets(block_counts)
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padded past the end."""
    combined = np.zeros(len(hashes), np.uint64)
    for offset, multiplier in enumerate(hash_multipliers(width)[: len(hashes)]):
        combined[: len(hashes) - offset] += hashes[offset:] * multiplier
    return mix64(combined)
