"""Per-track movement features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairnway.functions.times import seconds_between
from cairnway.operators.movement import compute_track_steps
from cairnway.operators.points import normalize_activity
from cairnway.operators.quantiles import aggregate_with_quantiles
from cairnway.schemas import TRACK_KEY
from cairnway.session import checkpoint

# Tracks with fewer points do not give reliable features.
MIN_POINTS = 10


def track_features(points: DataFrame, *columns: str) -> DataFrame:
    """Return one row of features per track with at least `MIN_POINTS` points.

    `columns` selects from the speed and time gap statistics, the totals and `label`.
    """
    tracks = aggregate_with_quantiles(
        compute_track_steps(points),
        {
            "speed_kmh": {
                "slow_kmh": 0.25,
                "median_kmh": 0.5,
                "brisk_kmh": 0.75,
                "fast_kmh": 0.9,
            },
            "time_delta": {"median_gap_s": 0.5},
        },
        points="count(*)",
        max_kmh="max(speed_kmh)",
        max_gap_s="max(time_delta)",
        distance_m="sum(distance_m)",
        duration_s=seconds_between("min(time)", "max(time)"),
        label=normalize_activity("min_by(track_type, point_id)"),
    )
    return checkpoint(
        tracks.where(f"points >= {MIN_POINTS}").select(*TRACK_KEY, *columns)
    )


def uniform_hash_sql(*seeds: int | str) -> str:
    """Return SQL for a uniform pseudorandom number in (0, 1] that depends only on the track key and the seeds.

    Sampling this way keeps training deterministic regardless of how the tracks are partitioned.
    """
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, (*TRACK_KEY, *seeds)))}), 11) + 1) / {2**53}D)"
