"""Succinct data structures built on bit vectors, with vectorized queries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cairnway.llm.arrays import mix64

_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(64)], np.uint64)


class BitVector:
    """Bits packed into little-endian 64-bit words, with rank and select queries."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._words = np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")
        self._ones_before = np.cumulative_sum(
            np.bitwise_count(self._words), dtype=np.int32, include_initial=True
        )

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        return cls(np.packbits(bits, bitorder="little").tobytes())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).astype(np.uint8) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks."""
        positions = 64 * (np.searchsorted(self._ones_before, ranks, side="right") - 1)
        for step in (32, 16, 8, 4, 2, 1):
            positions += step * (self.rank(positions + step) <= ranks)
        return positions


@dataclass(frozen=True)
class EliasFano:
    """Elias-Fano encoding of n sorted integers up to u in about 2 + log2(u / n) bits each, with random access.

    The low bits of each value are stored verbatim. Value i sets bit i + (its high part) of `high`.
    """

    low_bits: int
    low: BitVector
    high: BitVector

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing array of unsigned integers."""
        values = values.astype("<u8")
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        low = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        high_positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        high = np.zeros(high_positions[-1] + 1, bool)
        high[high_positions] = True
        return cls(low_bits, BitVector.of(low.ravel()), BitVector.of(high))

    def at(self, indices: np.ndarray) -> np.ndarray:
        values = (self.high.select(indices) - indices).astype(np.uint64)
        for bit in reversed(range(self.low_bits)):
            values = values << 1 | self.low.at(indices * self.low_bits + bit)
        return values

    def to_bytes(self) -> bytes:
        return bytes([self.low_bits]) + self.low.packed + self.high.packed

    @classmethod
    def from_bytes(cls, data: bytes, count: int) -> EliasFano:
        high_start = 1 + (count * data[0] + 7) // 8
        return cls(data[0], BitVector(data[1:high_start]), BitVector(data[high_start:]))


@dataclass(frozen=True)
class PerfectHash:
    """Minimal perfect hash of n distinct keys onto [0, n), in about 3.3 bits per key (Limasset et al., SEA 2017).

    Keys are rows of 64-bit words. Each level hashes the remaining keys into twice as many bits and
    sets the bit of every key that has no collision. A key's slot is the rank of its bit.
    """

    level_sizes: list[int]
    placed: BitVector

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = [np.zeros(0, bool)]
        while len(keys):
            positions = _hash_to_slots(keys, len(levels), 2 * len(keys))
            levels.append(np.bincount(positions, minlength=2 * len(keys)) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels[1:]], BitVector.of(np.concatenate(levels))
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes, 1):
            positions = offset + _hash_to_slots(keys[pending], level, size)
            is_set = self.placed.at(positions)
            slots[pending[is_set]] = self.placed.rank(positions[is_set])
            pending, offset = pending[~is_set], offset + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level))
    for word in keys.T:
        hashes = mix64(hashes ^ word)
    return (hashes % size).astype(np.int64)
