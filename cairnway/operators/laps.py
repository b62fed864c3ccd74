"""Batched Douglas-Peucker splits for hot tracks that form laps or spirals.

On such tracks, each split removes only a few points from one end of a piece, and the remainder is
re-evaluated against the same opposite endpoint. The splits form two chains: one forward from the first
fix and one backward from the last. A chain can enter a block only at one of the block's hull points (see
`hulls`), and its path through the block depends only on the block's own fixes and the hulls of all
preceding and following blocks. All blocks are therefore traversed in parallel from every hull point,
and the walks that the chains actually take are linked afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cairnway.operators.hulls import (
    to_complex_coords,
    find_hull_indices,
    iter_prefix_hulls,
    segment_distances,
)
from cairnway.operators.in_task import PIECE, PIECE_KEYS
from cairnway.operators.proximity import DISTANCE_TOLERANCE
from cairnway.operators.sequences import BLOCK
from cairnway.session import task_rows
from cairnway.sources.filesystem import checkpoint_as_table

# Block traversal is quadratic in hull size. Larger hulls come from smooth arcs, which a single split halves.
MAX_HULL_POINTS = 4096

_MIN_HULL_CAPACITY = 2**16
_CHUNK_SIZE = 1024
_BLOCK_KEYS = (*PIECE_KEYS, BLOCK)
_FORWARD, _BACKWARD = 1, -1


def block_rims(fixes: DataFrame) -> DataFrame:
    """Return the hull points (see `find_hull_indices`) of each block of each piece."""

    def select_hull_points(block: pa.Table) -> pa.Table:
        block = block.sort_by("time")
        return block.take(find_hull_indices(to_complex_coords(block)))

    return fixes.groupBy(*_BLOCK_KEYS).applyInArrow(select_hull_points, fixes.schema)


def split_along_chains(fixes: DataFrame, hulls: DataFrame, degrees: float) -> DataFrame:
    """Assign each fix its new `PIECE`. A split point appears in both the piece it ends and the piece it starts.

    In `fixes`, times are integer microseconds and `cut` is the time of the piece's farthest fix. `hulls` is
    the output of `block_rims`. A piece whose hulls do not fit in a task is split only at `cut`.
    """
    keys = list(PIECE_KEYS)
    capacity = max(task_rows(fixes.sparkSession), _MIN_HULL_CAPACITY)
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in fixes.select(*_BLOCK_KEYS).dtypes
    )
    small_hulls = hulls.join(
        hulls.groupBy(keys).count().where(f"count <= {capacity}"), keys, "left_semi"
    )
    context_hulls = small_hulls.groupBy(keys).applyInArrow(
        lambda piece: _compute_prefix_suffix_hulls(piece, capacity), small_hulls.schema
    )
    rows = fixes.unionByName(
        checkpoint_as_table(context_hulls), allowMissingColumns=True
    )
    rows = rows.withColumn("is_own", col("cut").isNotNull())

    walk_schema = f"{key_schema}, way bigint, entry bigint, exit bigint, latest bigint"
    walks = rows.groupBy(*_BLOCK_KEYS).applyInArrow(
        lambda block: _traverse_block_chains(block, degrees), walk_schema
    )
    entries = walks.groupBy(keys).applyInArrow(
        _link_block_chains,
        f"{key_schema}, forward bigint, backward bigint, opened bigint",
    )
    cogrouped = rows.groupBy(*_BLOCK_KEYS).cogroup(
        checkpoint_as_table(entries).groupBy(*_BLOCK_KEYS)
    )
    return cogrouped.applyInArrow(
        lambda block, links: _assign_pieces(block, links, degrees),
        rows.schema.toNullable(),
    )


def _compute_prefix_suffix_hulls(hulls: pa.Table, capacity: int) -> pa.Table:
    """Return the prefix and suffix hull for each block of a piece, or no rows if any hull is too large."""
    hulls = hulls.sort_by("time")
    coords = to_complex_coords(hulls)
    block_ids = hulls[BLOCK].to_numpy()
    chunks = np.split(np.arange(len(coords)), np.flatnonzero(np.diff(block_ids)) + 1)
    max_hull_size = min(MAX_HULL_POINTS, 2 * capacity // len(chunks))
    context_hulls = [
        hull
        for ordered_chunks in (chunks, chunks[::-1])
        for hull in takewhile(
            lambda hull: len(hull) <= max_hull_size,
            iter_prefix_hulls(coords, ordered_chunks),
        )
    ]
    if len(context_hulls) < 2 * len(chunks) or max(map(len, chunks)) > MAX_HULL_POINTS:
        return hulls.slice(0, 0)
    target_block_ids = np.repeat(
        [block_ids[chunk[0]] for chunk in chunks + chunks[::-1]],
        list(map(len, context_hulls)),
    )
    return _replace_column(
        hulls.take(np.concatenate(context_hulls)), BLOCK, target_block_ids
    )


def _make_chain_traverser(
    rows: pa.Table, direction: int, degrees: float
) -> Callable[[int], tuple[list[int], int | None]]:
    """Build a function that maps a chain's entry row to its splits in the block and its next row outside it, if any."""
    coords = to_complex_coords(rows)
    is_own = rows["is_own"].to_numpy()
    chunks = np.split(
        np.arange(len(coords)), range(_CHUNK_SIZE, len(coords), _CHUNK_SIZE)
    )
    remaining_hulls = list(iter_prefix_hulls(coords, chunks[::-direction]))[
        ::-direction
    ]

    @cache
    def find_next_split(vertex: int) -> int | None:
        chunk = chunks[vertex // _CHUNK_SIZE]
        remaining_hull = remaining_hulls[vertex // _CHUNK_SIZE]
        if direction == _FORWARD:
            start = vertex
            end = -1
            candidates = np.append(chunk[chunk >= vertex], remaining_hull)
        else:
            start = 0
            end = vertex
            candidates = np.append(remaining_hull, chunk[chunk <= vertex])
        offsets = coords[candidates] - coords[start]
        chord = coords[end] - coords[start]
        distances = segment_distances(
            offsets.real, offsets.imag, chord.real, chord.imag
        )
        if (max_distance := distances.max()) <= degrees + DISTANCE_TOLERANCE:
            return None
        return int(
            candidates[np.argmax(distances >= max_distance - DISTANCE_TOLERANCE)]
        )

    def traverse(vertex: int | None) -> tuple[list[int], int | None]:
        splits = []
        while vertex is not None and is_own[vertex]:
            splits.append(vertex)
            vertex = find_next_split(vertex)
        return splits, vertex

    return traverse


def _traverse_block_chains(rows: pa.Table, degrees: float) -> pa.Table:
    """For each direction and `entry`, return the times of the `latest` split in the block and the next split outside it."""
    rows = rows.sort_by("time")
    times = rows["time"].to_pylist()
    own_indices = np.flatnonzero(rows["is_own"].to_numpy())
    walks = []
    if 0 < len(own_indices) < rows.num_rows:
        entries = own_indices[
            find_hull_indices(to_complex_coords(rows)[own_indices])
        ].tolist()
        for direction in (_FORWARD, _BACKWARD):
            for splits, exit_index in map(
                _make_chain_traverser(rows, direction, degrees), entries
            ):
                walks.append(
                    (
                        direction,
                        times[splits[0]],
                        None if exit_index is None else times[exit_index],
                        times[max(splits)],
                    )
                )
    return _build_keyed_table(
        rows.take(np.zeros(len(walks), int)), ("way", "entry", "exit", "latest"), walks
    )


def _link_block_chains(walks: pa.Table) -> pa.Table:
    """Follow both chains of a piece and return, per block, their entry times and the last split before the block."""
    walks = walks.sort_by("entry")
    directions, entries, exits, latest_splits, block_ids = (
        walks[c].to_pylist() for c in ("way", "entry", "exit", "latest", BLOCK)
    )
    row_by_entry = {
        key: row for row, key in enumerate(zip(directions, entries, strict=True))
    }
    selected_rows = {}
    for direction, time in ((_FORWARD, entries[0]), (_BACKWARD, entries[-1])):
        while time is not None:
            row = row_by_entry[direction, time]
            selected_rows[direction, block_ids[row]], time = row, exits[row]

    block_starts = np.append(0, np.flatnonzero(np.diff(block_ids)) + 1)
    piece_start = entries[0]
    links = []
    for block_start in block_starts:
        chain_rows = [
            selected_rows.get((direction, block_ids[block_start]))
            for direction in (_FORWARD, _BACKWARD)
        ]
        links.append(
            (
                *(None if row is None else entries[row] for row in chain_rows),
                piece_start,
            )
        )
        piece_start = max(
            [
                piece_start,
                *(latest_splits[row] for row in chain_rows if row is not None),
            ]
        )
    return _build_keyed_table(
        walks.take(block_starts), ("forward", "backward", "opened"), links
    )


def _assign_pieces(rows: pa.Table, links: pa.Table, degrees: float) -> pa.Table:
    rows = rows.sort_by("time")
    times = rows["time"].to_numpy()
    own_indices = np.flatnonzero(rows["is_own"].to_numpy())
    if not len(own_indices):
        return rows.slice(0, 0)
    if links.num_rows:
        link, splits = links.to_pylist()[0], set()
        for direction, entry in (
            (_FORWARD, link["forward"]),
            (_BACKWARD, link["backward"]),
        ):
            if entry is not None:
                splits.update(
                    _make_chain_traverser(rows, direction, degrees)(
                        int(times.searchsorted(entry))
                    )[0]
                )
        splits = np.array(sorted(splits - {0, len(times) - 1}), int)
        piece_start = link["opened"]
    else:
        split_time = rows["cut"][0].as_py()
        parent_start = rows[PIECE][0].as_py()
        splits = np.flatnonzero(times == split_time)
        piece_start = split_time if split_time < times[0] else parent_start
    start_times = np.append(piece_start, times[splits])
    return _replace_column(
        rows.take(np.append(own_indices, splits)),
        PIECE,
        np.append(start_times[splits.searchsorted(own_indices)], start_times[1:]),
    )


def _replace_column(table: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    return table.set_column(
        table.column_names.index(name), name, pa.array(values, table[name].type)
    )


def _build_keyed_table(
    blocks: pa.Table, column_names: tuple[str, ...], values: list[tuple]
) -> pa.Table:
    """Build a table from the key columns of `blocks` and one tuple of integer `values` per row."""
    columns = {
        name: pa.array([row[i] for row in values], pa.int64())
        for i, name in enumerate(column_names)
    }
    return pa.table({key: blocks[key] for key in _BLOCK_KEYS} | columns)
