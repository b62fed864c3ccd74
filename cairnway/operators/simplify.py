"""Track simplification with the Douglas-Peucker algorithm."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros, unix_micros

from cairnway.functions import named_columns
from cairnway.operators.hulls import segment_distances
from cairnway.operators.in_task import (
    PIECE,
    PIECE_KEYS,
    split_oversized_tracks,
    map_groups,
)
from cairnway.operators.laps import block_rims, split_along_chains
from cairnway.operators.movement import get_track_fixes
from cairnway.operators.proximity import DISTANCE_TOLERANCE
from cairnway.operators.sequences import (
    BLOCK,
    HotGroups,
    Sequences,
    group_min,
    running_count,
)
from cairnway.schemas import TRACK_KEY
from cairnway.sources.filesystem import checkpoint_as_table

_FIX_COLUMNS = ("time", "point_id", "lat", "lon")


def simplify_tracks(points: DataFrame, degrees: float = 0.00005) -> DataFrame:
    """Return the fixes that approximate each track's path within `degrees`, with a 0-based `vertex_no`.

    Distances are planar point-to-segment distances in degrees. Ties between equally distant fixes
    are broken by earliest time.
    """

    def simplify_groups(fixes: DataFrame, keys: list[str]) -> DataFrame:
        fixes = fixes.select(*keys, *_FIX_COLUMNS)
        return map_groups(
            fixes,
            keys,
            ("time",),
            partial(_douglas_peucker, degrees=degrees),
            fixes.schema,
        ).select(*TRACK_KEY, *_FIX_COLUMNS)

    tracks = get_track_fixes(points)
    vertices = simplify_groups(tracks.ordinary_groups.frame, tracks.block_keys)
    if tracks.is_cut:
        hot_fixes = tracks.hot_groups.scan(**{PIECE: group_min("time")}).frame.select(
            *PIECE_KEYS, BLOCK, *_FIX_COLUMNS
        )
        # Pass epoch microseconds to the tasks to avoid session time zone conversion.
        hot_fixes = hot_fixes.withColumns(
            {name: unix_micros(name) for name in (PIECE, "time")}
        )
        splitter = _PieceSplitter(degrees, tracks.hot)
        small_pieces, straight_pieces = split_oversized_tracks(
            hot_fixes, tracks, splitter.choose_cuts, splitter.apply_cuts
        )
        straight_endpoints = _ends(straight_pieces).selectExpr(
            *TRACK_KEY, "inline(array(a, b))"
        )
        hot_vertices = (
            simplify_groups(small_pieces, list(PIECE_KEYS))
            .unionByName(straight_endpoints)
            .distinct()
        )
        vertices = vertices.unionByName(
            hot_vertices.withColumn("time", timestamp_micros("time"))
        )
    numbered = Sequences.of(vertices, TRACK_KEY, ("time",), tracks.size).scan(
        vertex_no=running_count()
    )
    return numbered.with_columns(vertex_no="vertex_no - 1").rows


class _PieceSplitter:
    """Splits oversized pieces, limiting the farthest-fix search to each block's outer fixes (`block_rims`)."""

    def __init__(self, degrees: float, hot: HotGroups):
        self._degrees = degrees
        self._hot = hot
        self._rims = None

    def choose_cuts(self, fixes: DataFrame) -> DataFrame:
        self._rims = checkpoint_as_table(block_rims(fixes))
        return _farthest_fixes(self._rims, self._degrees, self._hot)

    def apply_cuts(self, fixes: DataFrame) -> DataFrame:
        return split_along_chains(fixes, self._rims, self._degrees)


def _ends(fixes: DataFrame) -> DataFrame:
    fix_sql = f"struct({', '.join(_FIX_COLUMNS)})"
    return fixes.groupBy(*PIECE_KEYS).agg(
        *named_columns(a=f"min({fix_sql})", b=f"max({fix_sql})")
    )


def _farthest_fixes(fixes: DataFrame, degrees: float, hot: HotGroups) -> DataFrame:
    """Return the time of each oversized piece's next vertex: its farthest fix, if that exceeds the tolerance."""
    projection_sql = (
        "try_divide((lon - a.lon) * dx + (lat - a.lat) * dy, dx * dx + dy * dy)"
    )
    distances = (
        fixes.join(hot.per_block(_ends(fixes)), list(PIECE_KEYS))
        .selectExpr("*", "b.lon - a.lon AS dx", "b.lat - a.lat AS dy")
        .selectExpr("*", f"least(greatest({projection_sql}, 0), 1) AS along")
        .selectExpr(
            "*", "hypot(lon - a.lon - along * dx, lat - a.lat - along * dy) AS distance"
        )
    )
    max_distances = distances.groupBy(*PIECE_KEYS).agg(F.max("distance").alias("peak"))
    return (
        distances.join(
            hot.per_block(
                max_distances.where(f"peak > {degrees + DISTANCE_TOLERANCE}D")
            ),
            list(PIECE_KEYS),
        )
        .where(f"distance >= peak - {DISTANCE_TOLERANCE}")
        .groupBy(*PIECE_KEYS)
        .agg(F.min("time").alias("cut"))
    )


def _douglas_peucker(fixes: pa.Table, starts: np.ndarray, degrees: float) -> pa.Table:
    """Run Douglas-Peucker vectorized over the pending segments of all tracks, one recursion level per iteration."""
    x = fixes["lon"].to_numpy()
    y = fixes["lat"].to_numpy()
    ends = np.append(starts[1:], len(x)) - 1
    is_vertex = np.zeros(len(x), bool)
    is_vertex[starts] = is_vertex[ends] = True
    # Indices of the remaining candidate fixes, each with its previous vertex `a` and next vertex `b`.
    candidates = np.flatnonzero(~is_vertex)
    track_idx = np.searchsorted(starts, candidates) - 1
    a, b = starts[track_idx], ends[track_idx]
    while len(candidates):
        distance = segment_distances(
            x[candidates] - x[a], y[candidates] - y[a], x[b] - x[a], y[b] - y[a]
        )

        is_segment_start = np.diff(a, prepend=-1) != 0
        segment_starts = np.flatnonzero(is_segment_start)
        segment_idx = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distance, segment_starts)[segment_idx]
        split_idx = np.minimum.reduceat(
            np.where(distance >= max_distance - DISTANCE_TOLERANCE, candidates, len(x)),
            segment_starts,
        )[segment_idx]
        should_split = max_distance > degrees + DISTANCE_TOLERANCE
        is_vertex[split_idx[should_split]] = True

        is_pending = should_split & (candidates != split_idx)
        a = np.where(candidates > split_idx, split_idx, a)[is_pending]
        b = np.where(candidates < split_idx, split_idx, b)[is_pending]
        candidates = candidates[is_pending]
    return fixes.filter(is_vertex)
