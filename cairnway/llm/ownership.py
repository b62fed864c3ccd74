"""Classify hashed keys as single-owner or shared, at corpus scale.

A corpus has about as many shingles as words. Shuffling one row per shingle would cost several times
the size of the text, so keys are shuffled as packed arrays, four bytes per key, into buckets of
bounded size. Keys are deduplicated within each chunk of text before the shuffle.

A large corpus has more buckets than a chunk has keys, and a hot key appears in millions of
chunks. Each sender's fan-out is therefore capped: keys pass through intermediate merge stages, where
each receiver combines the keys of a subset of senders for a range of buckets. One intermediate stage
supports 16 million buckets, enough for the shingles of 200 TB.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cairnway.llm.arrays import (
    binary_column,
    change_mask,
    flatten_bytes,
    run_offsets,
    sort_with_indices,
)
from cairnway.llm.corpus import map_chunks
from cairnway.operators.skew import repartition_for_fanout
from cairnway.session import SHUFFLE_PARTITIONS_CONF

_KEYS_PER_BUCKET = 2**21
_MIN_BUCKETS = 64
_KEY_BITS = 31
_FAN_OUT_BITS = 12
_KEY_BATCH_SCHEMA = "receiver bigint, keys binary, owners binary, counts binary"


@dataclass(frozen=True)
class KeySpace:
    """Maps hashes to compact keys made of a bucket id and 31 hash bits.

    About one key in a thousand collides with another. A collision can make a key appear shared, never
    the reverse. Fan-out is capped at 2 ** `fan_out_bits` receivers per sender, which does not affect the result.
    """

    buckets: int
    fan_out_bits: int = _FAN_OUT_BITS

    @classmethod
    def for_about(cls, keys: int, spark: SparkSession) -> KeySpace:
        return cls(
            max(
                _MIN_BUCKETS,
                2 * int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
                keys // _KEYS_PER_BUCKET,
            )
        )

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        bucket = (hashes >> 32) * self.buckets >> 32
        return (bucket << _KEY_BITS | hashes & (2**_KEY_BITS - 1)).view(np.int64)

    def tally(
        self,
        texts: DataFrame,
        extract_hashes: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
        build_output: Callable[[np.ndarray, np.ndarray, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Aggregate by key the (hashes, owners) that `extract_hashes` returns for each chunk of `texts`.

        `build_output` receives a bucket's distinct keys, each key's minimum owner and whether it is shared,
        and returns the columns of `schema`.
        """
        # At each stage, 2 ** range_bits receivers share as many buckets. The final stage has one bucket per receiver.
        stage_range_bits = [
            *range(
                (self.buckets - 1).bit_length() - self.fan_out_bits,
                0,
                -self.fan_out_bits,
            ),
            0,
        ]

        def pack_chunk(chunk: pa.RecordBatch) -> dict:
            hashes, owners = extract_hashes(chunk)
            # A retried task may have different chunk boundaries, but must route each key to the same receiver.
            sender_id = TaskContext.get().partitionId()
            return _pack_key_batches(
                self.shorten(hashes),
                owners,
                np.zeros(len(owners), bool),
                sender_id,
                stage_range_bits[0],
            )

        def merge_batches(range_bits: int, parcels: pa.Table) -> pa.Table:
            return pa.table(
                _pack_key_batches(
                    *_unpack_key_batches(parcels, "<i8"),
                    parcels["receiver"][0].as_py(),
                    range_bits,
                )
            )

        def reduce_bucket(parcels: pa.Table) -> pa.Table:
            keys, owners, known_shared = _unpack_key_batches(parcels, "<u4")
            is_selected, is_shared = _mark_min_owners(keys, owners, known_shared)
            keys |= parcels["receiver"][0].as_py() << _KEY_BITS
            return pa.table(
                build_output(
                    keys[is_selected], owners[is_selected], is_shared[is_selected]
                )
            )

        key_batches = map_chunks(texts, pack_chunk, _KEY_BATCH_SCHEMA)
        for range_bits in stage_range_bits[1:]:
            key_batches = _deliver(
                key_batches, partial(merge_batches, range_bits), _KEY_BATCH_SCHEMA
            )
        return _deliver(key_batches, reduce_bucket, schema)


def _deliver(
    parcels: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return (
        repartition_for_fanout(parcels, "receiver")
        .groupBy("receiver")
        .applyInArrow(lambda group: work(group), schema)
    )


def _mark_min_owners(
    keys: np.ndarray, owners: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks that select one minimum-owner entry per distinct key and flag whether its key is shared."""
    keys, order = sort_with_indices(keys)
    is_first = change_mask(keys)
    repeated = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    order = order[repeated]
    offsets = run_offsets(keys[repeated])
    is_other_owner = owners[order] != np.repeat(
        np.minimum.reduceat(owners[order], offsets[:-1]), np.diff(offsets)
    )
    min_owner_indices = np.maximum.reduceat(
        np.where(is_other_owner, -1, order), offsets[:-1]
    )
    is_selected = np.ones(len(keys), bool)
    is_shared = known_shared.copy()
    is_selected[order] = False
    is_selected[min_owner_indices] = True
    is_shared[min_owner_indices] = np.logical_or.reduceat(
        is_other_owner | known_shared[order], offsets[:-1]
    )
    return is_selected, is_shared


def _pack_key_batches(
    keys: np.ndarray,
    owners: np.ndarray,
    known_shared: np.ndarray,
    sender_id: int,
    range_bits: int,
) -> dict:
    """Pack distinct keys and their owners into one row per range of 2 ** `range_bits` buckets.

    `sender_id` selects the receiver within the range. Owners are run-length encoded. A key's lowest
    bit is set if it is shared, and its bucket id is omitted once the receiver determines it.
    """
    is_selected, is_shared = _mark_min_owners(keys, owners, known_shared)
    packed = (keys << 1).astype("<i8" if range_bits else "<u4") | is_shared
    bucket_ranges, order = sort_with_indices(
        keys[is_selected] >> (_KEY_BITS + range_bits)
    )
    owners = owners[is_selected][order]
    range_offsets = run_offsets(bucket_ranges)
    owner_offsets = run_offsets(bucket_ranges, owners)
    runs_before = np.searchsorted(owner_offsets, range_offsets)
    return {
        "receiver": (bucket_ranges[range_offsets[:-1]] << range_bits)
        + sender_id % 2**range_bits,
        "keys": binary_column(
            packed[is_selected][order], packed.itemsize * range_offsets
        ),
        "owners": binary_column(
            owners[owner_offsets[:-1]].astype("<i8"), 8 * runs_before
        ),
        "counts": binary_column(np.diff(owner_offsets).astype("<u4"), 4 * runs_before),
    }


def _unpack_key_batches(
    parcels: pa.Table, key_dtype: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack key batches into keys, owners and a mask of the keys already flagged as shared upstream."""
    packed, owners, counts = (
        flatten_bytes(parcels[name].combine_chunks())[0].view(dtype)
        for name, dtype in (("keys", key_dtype), ("owners", "<i8"), ("counts", "<u4"))
    )
    return (packed >> 1).astype(np.int64), np.repeat(owners, counts), packed & 1 == 1
