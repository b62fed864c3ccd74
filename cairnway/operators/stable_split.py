"""Recursive track splitting, until no piece contains a time gap that is an outlier for that piece."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from cairnway.functions import named_columns
from cairnway.operators.in_task import (
    PIECE,
    PIECE_KEYS,
    split_oversized_tracks,
    map_groups,
    to_micros,
)
from cairnway.operators.movement import sequence_by_track
from cairnway.operators.quantiles import compute_quantiles_from_counts
from cairnway.operators.segments import MAX_GAP_S, OUTLIER_GAP_FACTOR, PIECE_AGGREGATES
from cairnway.operators.sequences import (
    Sequences,
    after,
    before,
    group_min,
    group_sum,
    running_count,
    running_sum,
)
from cairnway.schemas import TRACK_KEY

_PIECE_SCHEMA = "archive_id bigint, track_uid string, start_time timestamp, end_time timestamp, points bigint"


def compute_stable_segments(
    points: DataFrame, max_gap_s: float = MAX_GAP_S, factor: float = OUTLIER_GAP_FACTOR
) -> DataFrame:
    """Return one row per final piece of each track: 0-based `segment_id`, `start_time`, `end_time`, `points`.

    Tracks are split at every gap over `max_gap_s`. Any piece whose largest gap exceeds `factor` times
    its own median gap is then split at that gap (the earliest on ties), and both sides are checked recursively.
    """
    max_gap = round(max_gap_s * 1e6)

    def split_groups(fixes: DataFrame, keys: Sequence[str]) -> DataFrame:
        split_batch = partial(_split, max_gap=max_gap, factor=factor)
        return map_groups(
            fixes.select(*keys, "time"), keys, ("time",), split_batch, _PIECE_SCHEMA
        )

    tracks = sequence_by_track(points).scan(earlier=before("time"))
    tracks = tracks.with_columns(gap="unix_micros(time) - unix_micros(earlier)").where(
        "NOT gap <=> 0"
    )
    pieces = split_groups(tracks.ordinary_groups.frame, tracks.block_keys)
    if tracks.is_cut:
        piece_start_sql = f"if(gap <= {max_gap}, NULL, time)"
        hot_fixes = tracks.hot_groups.scan(opened=before(piece_start_sql)).rows
        small_pieces, stable_pieces = split_oversized_tracks(
            hot_fixes.selectExpr(
                *TRACK_KEY,
                f"coalesce({piece_start_sql}, opened) AS {PIECE}",
                "time",
                "gap",
            ),
            tracks,
            partial(_outsized_gaps, factor=factor, size=tracks.size),
            partial(_split_at_guaranteed_cuts, factor=factor),
        )
        stable_pieces = (
            stable_pieces.groupBy(*PIECE_KEYS)
            .agg(*named_columns(**PIECE_AGGREGATES))
            .drop(PIECE)
        )
        pieces = pieces.unionByName(split_groups(small_pieces, PIECE_KEYS)).unionByName(
            stable_pieces
        )
    numbered = (
        Sequences.of(pieces, TRACK_KEY, ("start_time",), tracks.size)
        .scan(number=running_count())
        .rows
    )
    return numbered.selectExpr(
        *TRACK_KEY, "number - 1 AS segment_id", *PIECE_AGGREGATES
    )


def _outsized_gaps(fixes: DataFrame, factor: float, size: int) -> DataFrame:
    """Return the pieces whose `largest` gap is an outlier, with their 75th percentile gap as `usual`."""
    gap_counts = (
        fixes.where(f"time > {PIECE}")
        .groupBy(*PIECE_KEYS, col("gap").alias("value"))
        .count()
    )
    gap_quantiles = compute_quantiles_from_counts(
        gap_counts, PIECE_KEYS, {"median": 0.5, "usual": 0.75, "largest": 1.0}, size
    )
    return gap_quantiles.where(f"largest > {factor} * median").drop("median")


def _split_at_guaranteed_cuts(fixes: DataFrame, factor: float) -> DataFrame:
    """Split each piece at its earliest maximum gap and at every other gap where the recursion is guaranteed to split.

    A track may have very many outlier gaps, and handling one per iteration might split off only a few fixes each time.
    """
    pieces = Sequences.of(fixes, PIECE_KEYS, ("time",))
    return (
        _mark_dominant_gaps(_mark_equal_gaps(pieces, factor), factor)
        .with_columns(opened="if(is_equal_cut OR is_towering_cut, time, NULL)")
        .scan(opened_before=before("opened"))
        .rows.withColumn(PIECE, coalesce("opened", "opened_before", PIECE))
    )


def _mark_equal_gaps(pieces: Sequences, factor: float) -> Sequences:
    """Flag successive tied maximum gaps as splits while most remaining gaps, and hence their median, are small."""
    vote_sql = f"if({factor} * gap < largest, 1, -1)"
    return (
        pieces.with_columns(is_largest=f"time > {PIECE} AND gap = largest")
        .scan(votes_so_far=running_sum(vote_sql), votes=group_sum(vote_sql))
        .scan(
            last_sure_cut=group_min(
                "if(is_largest AND votes <= votes_so_far, time, NULL)"
            )
        )
        .with_columns(is_equal_cut="is_largest AND (time > last_sure_cut) IS NOT TRUE")
    )


def _mark_dominant_gaps(pieces: Sequences, factor: float) -> Sequences:
    """Flag the dominant gaps (over `factor` times `usual`, the 75th percentile) that are guaranteed splits.

    Once all larger gaps are split, a dominant gap is split in any piece where most gaps are at most `usual`.
    Such a piece consists of whole runs between dominant gaps, so it is sufficient that the surplus of gaps
    at most `usual` in the preceding run exceeds the combined shortfall of all runs.
    """
    majority_sql = "lead_so_far - coalesce(lead_before, 0) + int(towers)"
    shortfall_sql = (
        "if(towers OR is_last, greatest(1 - majority, 0), 0) + int(towers AND is_last)"
    )
    return (
        pieces.with_columns(towers=f"time > {PIECE} AND gap > {factor} * usual")
        .scan(
            lead_so_far=running_sum(f"if(time = {PIECE}, 0, if(gap <= usual, 1, -1))"),
            next_time=after("time"),
        )
        .scan(lead_before=before("if(towers, lead_so_far, NULL)"))
        .with_columns(majority=majority_sql, is_last="next_time IS NULL")
        .scan(shortfalls=group_sum(shortfall_sql))
        .scan(doubtful=group_min("if(towers AND majority <= shortfalls, -gap, 0)"))
        .with_columns(is_towering_cut="towers AND gap > -doubtful")
    )


def _split(
    fixes: pa.Table, starts: np.ndarray, max_gap: int, factor: float
) -> pa.Table:
    """Run the full recursive split on tracks or pieces that fit in memory."""
    gaps = np.diff(to_micros(fixes["time"]))
    piece_starts = np.union1d(starts, np.flatnonzero(gaps > max_gap) + 1)
    pending_ranges = list(
        zip(piece_starts, np.append(piece_starts[1:] - 1, len(gaps)), strict=True)
    )
    stable_ranges = []
    while pending_ranges:
        first, last = pending_ranges.pop()
        piece_gaps = gaps[first:last]
        # Check the minimum first: it is a lower bound on the median and far cheaper to compute.
        if (
            len(piece_gaps)
            and piece_gaps.max() > factor * piece_gaps.min()
            and piece_gaps.max() > factor * np.median(piece_gaps)
        ):
            split_idx = first + piece_gaps.argmax()
            pending_ranges += [(first, split_idx), (split_idx + 1, last)]
        else:
            stable_ranges.append((first, last))
    first, last = np.array(stable_ranges).T
    pieces = {
        "start_time": fixes["time"].take(first),
        "end_time": fixes["time"].take(last),
        "points": last - first + 1,
    }
    return pa.table({key: fixes[key].take(first) for key in TRACK_KEY} | pieces)
