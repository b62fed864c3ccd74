"""Speed-based filtering of position spikes that keeps the valid fix after each spike."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, struct, when

from cairnway.functions.geodesy import MEAN_RADIUS_M, haversine_m
from cairnway.functions.times import seconds_between
from cairnway.operators.in_task import map_groups, to_micros
from cairnway.operators.movement import MAX_SPEED_KMH, get_track_fixes
from cairnway.operators.sequences import BLOCK, Sequences, before, group_min
from cairnway.schemas import TRACK_KEY
from cairnway.session import checkpoint
from cairnway.sources.filesystem import checkpoint_as_table

_FIX_COLUMNS = ("time", "point_id", "lat", "lon")
_TRACK_BLOCK_KEYS = [*TRACK_KEY, BLOCK]


def flag_speed_spikes(points: DataFrame, max_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Flag each fix on a track's path as `accepted` if its speed from the last accepted fix is at most `max_kmh`.

    `from_point_id` is that reference fix and `speed_kmh` the speed from it. A track's first fix is accepted.
    """
    tracks = get_track_fixes(points)
    ordinary_flagged = _apply_speed_filter(
        tracks.ordinary_groups.frame.select(*tracks.block_keys, *_FIX_COLUMNS),
        tracks.block_keys,
        max_kmh,
    )
    if not tracks.is_cut:
        return ordinary_flagged
    hot_fixes = checkpoint(
        tracks.hot_groups.frame.select(*_TRACK_BLOCK_KEYS, *_FIX_COLUMNS)
    )
    return ordinary_flagged.unionByName(
        _walk_from(hot_fixes, _resolve_entry_fixes(hot_fixes, tracks, max_kmh), max_kmh)
    ).drop(BLOCK)


def _resolve_entry_fixes(
    fixes: DataFrame, tracks: Sequences, max_kmh: float
) -> DataFrame:
    """Return the entry fix (the last accepted fix before it) for each block of a hot track except the first.

    All blocks are filtered in parallel, assuming that the fix just before each is accepted. Blocks where that
    is wrong are reprocessed. Nearly all converge then, because the filter stops depending on the entry fix
    after the next accepted fix. A run of rejected fixes takes one more pass, however many blocks it spans.
    """
    exit_fixes = _get_last_fix_per_block(fixes)
    entry_fixes = checkpoint(_derive_entry_fixes(exit_fixes, tracks))
    pending_fixes = fixes
    while True:
        last_accepted = _get_last_fix_per_block(
            _walk_from(pending_fixes, entry_fixes, max_kmh), "accepted"
        )
        exit_fixes = checkpoint(
            _upsert_entry_fixes(exit_fixes, checkpoint(last_accepted))
        )
        corrected_entries = checkpoint(
            _derive_entry_fixes(exit_fixes, tracks).join(
                entry_fixes, [*_TRACK_BLOCK_KEYS, "time"], "left_anti"
            )
        )
        if corrected_entries.isEmpty():
            return entry_fixes
        updates = checkpoint(
            _upsert_entry_fixes(
                corrected_entries,
                checkpoint(
                    _propagate_entry_fixes(fixes, corrected_entries, tracks, max_kmh)
                ),
            )
        )
        entry_fixes = checkpoint_as_table(_upsert_entry_fixes(entry_fixes, updates))
        pending_fixes = fixes.join(
            tracks.hot.per_block(updates), _TRACK_BLOCK_KEYS, "left_semi"
        )


def _upsert_entry_fixes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return updates.unionByName(existing.join(updates, _TRACK_BLOCK_KEYS, "left_anti"))


def _propagate_entry_fixes(
    fixes: DataFrame, corrected_entries: DataFrame, tracks: Sequences, max_kmh: float
) -> DataFrame:
    """Forward-fill each track's first corrected entry fix through the first block with a fix reachable from it."""
    first_entries = corrected_entries.groupBy(*TRACK_KEY).agg(
        F.min(struct(BLOCK, *_FIX_COLUMNS)).alias("entry")
    )
    metres = haversine_m("entry.lat", "entry.lon", "lat", "lon")
    seconds = seconds_between("entry.time", "time")
    blocks = (
        fixes.join(tracks.hot.per_block(first_entries), list(TRACK_KEY))
        .where(f"{BLOCK} >= entry.{BLOCK}")
        .groupBy(*_TRACK_BLOCK_KEYS, "entry")
        .agg(
            when(bool_or(3.6 * metres <= max_kmh * seconds), col(BLOCK)).alias(
                "reached_block"
            )
        )
    )
    return (
        tracks.scan_blocks(blocks, reached_block=group_min("reached_block"))
        .where(f"({BLOCK} > reached_block) IS NOT TRUE")
        .select(*_TRACK_BLOCK_KEYS, *(f"entry.{name}" for name in _FIX_COLUMNS))
    )


def _get_last_fix_per_block(fixes: DataFrame, condition: str = "true") -> DataFrame:
    return fixes.groupBy(*_TRACK_BLOCK_KEYS).agg(
        expr(f"max(if({condition}, struct({', '.join(_FIX_COLUMNS)}), NULL)) AS fix")
    )


def _derive_entry_fixes(exit_fixes: DataFrame, tracks: Sequences) -> DataFrame:
    return (
        tracks.scan_blocks(exit_fixes, fix=before("fix"))
        .where("fix IS NOT NULL")
        .select(*_TRACK_BLOCK_KEYS, "fix.*")
    )


def _walk_from(blocks: DataFrame, entry_fixes: DataFrame, max_kmh: float) -> DataFrame:
    fixes = blocks.withColumn("_entry", lit(False)).unionByName(
        entry_fixes.withColumn("_entry", lit(True))
    )
    return (
        _apply_speed_filter(fixes, _TRACK_BLOCK_KEYS, max_kmh)
        .where("NOT _entry")
        .drop("_entry")
    )


def _apply_speed_filter(fixes: DataFrame, keys: list[str], max_kmh: float) -> DataFrame:
    result_cols = [
        "boolean(NULL) AS accepted",
        "bigint(NULL) AS from_point_id",
        "double(NULL) AS speed_kmh",
    ]
    schema = fixes.selectExpr("*", *result_cols).schema
    return map_groups(
        fixes, keys, ("time",), partial(_flag_spikes_in_batch, max_kmh=max_kmh), schema
    )


def _flag_spikes_in_batch(
    fixes: pa.Table, starts: np.ndarray, max_kmh: float
) -> pa.Table:
    """Compute speeds between consecutive fixes, then recompute those after each spike from the last accepted fix."""
    times = to_micros(fixes["time"])
    lat = fixes["lat"].to_numpy()
    lon = fixes["lon"].to_numpy()
    cos_lat = np.cos(np.radians(lat))

    def compute_speed_kmh(a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        sin_half_dlat = np.sin(np.radians(lat[b] - lat[a]) / 2)
        sin_half_dlon = np.sin(np.radians(lon[b] - lon[a]) / 2)
        haversine = np.minimum(
            sin_half_dlat**2 + cos_lat[a] * cos_lat[b] * sin_half_dlon**2, 1
        )
        metres = (
            2 * MEAN_RADIUS_M * np.arctan2(np.sqrt(haversine), np.sqrt(1 - haversine))
        )
        return 3.6 * metres / (np.maximum(times[b] - times[a], 1) / 1e6)

    indices = np.arange(len(times))
    reference_idx = indices - 1
    reference_idx[starts] = starts
    group_ends = np.append(starts[1:], len(times))
    cursor = 0
    for spike_idx in np.flatnonzero(
        compute_speed_kmh(reference_idx, indices) > max_kmh
    ):
        if spike_idx < cursor:
            continue
        end = group_ends[np.searchsorted(group_ends, spike_idx, side="right")]
        cursor, lookahead = spike_idx + 1, 8
        while cursor < end:
            candidates = indices[cursor : min(cursor + lookahead, end)]
            reachable = candidates[
                compute_speed_kmh(spike_idx - 1, candidates) <= max_kmh
            ]
            if len(reachable):
                cursor = reachable[0] + 1
                break
            cursor = candidates[-1] + 1
            lookahead = 4 * lookahead
        reference_idx[spike_idx:cursor] = spike_idx - 1

    speeds = compute_speed_kmh(reference_idx, indices)
    is_first = reference_idx == indices
    return (
        fixes.append_column("accepted", pa.array(speeds <= max_kmh))
        .append_column(
            "from_point_id",
            pa.array(fixes["point_id"].to_numpy()[reference_idx], mask=is_first),
        )
        .append_column("speed_kmh", pa.array(speeds, mask=is_first))
    )
