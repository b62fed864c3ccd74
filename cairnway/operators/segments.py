"""Split tracks into segments at time gaps and position jumps, and detect stops."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairnway.functions import named_columns
from cairnway.functions.geodesy import geodesic_m
from cairnway.functions.times import seconds_between
from cairnway.operators.movement import (
    sequence_by_track,
    deduplicate_timestamps,
    compute_track_steps,
    with_steps,
)
from cairnway.operators.sequences import Sequences, group_sum, running_count
from cairnway.schemas import TRACK_KEY

# A time gap or step distance above these thresholds separates two trips.
MAX_GAP_S = 3600
MAX_JUMP_M = 5000
# A gap this many times a track's median gap is an outlier.
OUTLIER_GAP_FACTOR = 1000

# The ID of the original track that a segment was split from.
UNSPLIT_UID = "substring_index(track_uid, '_seg', 1)"

PIECE_AGGREGATES = {
    "start_time": "min(time)",
    "end_time": "max(time)",
    "points": "count(*)",
}


def split_at_gaps(tracks: Sequences, max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """Split tracks at time gaps, keeping one fix per track and timestamp.

    `track_uid` gets a segment suffix (`_seg1` onwards) only if the track is split. `time_delta` and
    `distance_delta` (on the ellipsoid) are relative to the previous fix, even across a split, and are
    computed before timestamps are deduplicated. `is_split` marks the first fix after a gap.
    """
    steps = with_steps(tracks, geodesic_m).where("NOT previous_time <=> time")
    numbered = steps.with_columns(is_split=f"(time_delta > {max_gap_s}) IS TRUE").scan(
        splits_so_far=running_count("is_split"), splits=group_sum("int(is_split)")
    )
    segment_uid_expr = "if(splits > 0, track_uid || '_seg' || (splits_so_far + 1), track_uid) AS track_uid"
    columns = [
        segment_uid_expr if name == "track_uid" else f"`{name}`"
        for name in tracks.rows.columns
    ]
    return numbered.rows.selectExpr(
        *columns, "time_delta", "distance_m AS distance_delta", "is_split"
    )


def segment_at_gaps_and_jumps(
    points: DataFrame, max_gap_s: float = MAX_GAP_S, max_jump_m: float = MAX_JUMP_M
) -> DataFrame:
    """Return one row per track segment between time gaps and position jumps, with the `cause` that started it."""
    is_gap = f"time_delta > {max_gap_s}"
    is_jump = f"distance_m > {max_jump_m}"
    steps = with_steps(deduplicate_timestamps(sequence_by_track(points))).with_columns(
        cause=f"CASE WHEN {is_gap} AND {is_jump} THEN 'both' WHEN {is_gap} THEN 'gap' WHEN {is_jump} THEN 'jump' END"
    )
    return (
        steps.scan(segment_id=running_count("cause IS NOT NULL"))
        .rows.groupBy(*TRACK_KEY, "segment_id")
        .agg(*named_columns(cause="coalesce(max(cause), 'start')", **PIECE_AGGREGATES))
    )


def find_stops(
    points: DataFrame,
    speed_threshold_kmh: float = 1,
    min_duration_s: float = 300,
    max_gap_s: float = MAX_GAP_S,
) -> DataFrame:
    """Return one row per run of steps slower than `speed_threshold_kmh` that lasts over `min_duration_s`.

    A gap longer than `max_gap_s` is not a stop, because movement during it is unknown. The position
    of a stop is that of its first fix.
    """
    steps = compute_track_steps(points).with_columns(
        still=f"(time_delta <= {max_gap_s} AND speed_kmh < {speed_threshold_kmh}) IS TRUE"
    )
    return (
        steps.scan(run=running_count("NOT still"))
        .rows.where("still")
        .groupBy(*TRACK_KEY, "run")
        .agg(
            *named_columns(
                start_time="min(previous_time)",
                end_time="max(time)",
                duration_s=seconds_between("min(previous_time)", "max(time)"),
                points="count(*) + 1",
                lat="min_by(previous.lat, time)",
                lon="min_by(previous.lon, time)",
            )
        )
        .where(f"duration_s > {min_duration_s}")
        .drop("run")
    )
