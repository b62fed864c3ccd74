"""Helpers for running sequential algorithms that window functions cannot express on groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cairnway.operators.sequences import Sequences
from cairnway.schemas import TRACK_KEY
from cairnway.session import checkpoint
from cairnway.sources.filesystem import checkpoint_as_table

# Takes a table of complete, contiguous groups and the index of each group's first row.
GroupFunction = Callable[[pa.Table, np.ndarray], pa.Table]

# Start time of a track piece, which identifies the piece within its track.
PIECE = "piece"
PIECE_KEYS = (*TRACK_KEY, PIECE)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to batches of complete, sorted groups, so that it can vectorise across groups.

    Keys must not be null, and the caller must ensure that each group fits in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, keys):
            yield from func(groups, _find_group_starts(groups, keys)).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def _find_group_starts(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    key_changed = reduce(
        pc.or_, (pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys)
    )
    return np.append(0, np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        last_start = int(_find_group_starts(batch, keys)[-1])
        if last_start:
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, last_start)]
            ).combine_chunks()
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def to_micros(timestamps: pa.ChunkedArray) -> np.ndarray:
    """Convert timestamps to integer microseconds."""
    return timestamps.cast(pa.int64()).to_numpy()


def split_oversized_tracks(
    df: DataFrame,
    tracks: Sequences,
    choose_splits: Callable[[DataFrame], DataFrame],
    apply_splits: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Run the top levels of a divide-and-conquer algorithm in Spark, until each track piece fits in a task.

    `df` holds pieces of the hot tracks in `tracks`. `choose_splits` receives the rows of all oversized
    pieces and returns one row per piece to split. `apply_splits` receives those pieces' rows joined to
    that result and assigns their new `PIECE`. Returns the rows of the pieces that fit in a task and the
    rows of the oversized pieces that need no further splitting.
    """
    keys = list(PIECE_KEYS)
    small_pieces = []
    unsplit_pieces = [df.where("false")]
    while True:
        df = checkpoint_as_table(df)
        oversized_keys = checkpoint(
            df.groupBy(keys).count().where(f"count > {tracks.limit}").select(keys)
        )
        if oversized_keys.isEmpty():
            return reduce(DataFrame.unionByName, small_pieces, df), reduce(
                DataFrame.unionByName, unsplit_pieces
            )
        small_pieces.append(
            df.join(tracks.hot.per_block(oversized_keys), keys, "left_anti")
        )
        df = df.join(tracks.hot.per_block(oversized_keys), keys, "left_semi")
        splits = tracks.hot.per_block(checkpoint(choose_splits(df)))
        unsplit_pieces.append(df.join(splits, keys, "left_anti"))
        df = apply_splits(df.join(splits, keys)).select(df.columns)
