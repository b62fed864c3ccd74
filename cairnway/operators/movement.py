"""Step metrics: elapsed time, distance and elevation change between consecutive fixes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from cairnway.functions.geodesy import geodesic_m, haversine_m
from cairnway.functions.times import seconds_between
from cairnway.operators.points import drop_incomplete, ensure_track_uid
from cairnway.operators.sequences import Sequences, after, before
from cairnway.schemas import ARCHIVE_KEY, TIME_ORDER, HAS_TIME, TRACK_KEY

DistanceMetric = Callable[[str, str, str, str], Column]

# Maximum plausible speed for the archived tracks; faster steps are treated as positioning errors.
MAX_SPEED_KMH = 120


def sequence_by_track(points: DataFrame, source_rows: int | None = None) -> Sequences:
    """Group timestamped points by track, ordered by time."""
    return Sequences.of(
        ensure_track_uid(points.where(HAS_TIME)), TRACK_KEY, TIME_ORDER, source_rows
    )


def sequence_by_archive(points: DataFrame, source_rows: int | None = None) -> Sequences:
    """Group timestamped points by archive, ordered by time across all files and tracks."""
    return Sequences.of(points.where(HAS_TIME), ARCHIVE_KEY, TIME_ORDER, source_rows)


def deduplicate_timestamps(fixes: Sequences) -> Sequences:
    """Keep the first fix for each timestamp in a sequence."""
    return (
        fixes.scan(_earlier=before("time"))
        .where("NOT _earlier <=> time")
        .drop("_earlier")
    )


def get_track_fixes(points: DataFrame) -> Sequences:
    """Return each track's points that have a time and position, deduplicated by timestamp."""
    return deduplicate_timestamps(sequence_by_track(drop_incomplete(points)))


def with_steps(fixes: Sequences, metric: DistanceMetric = haversine_m) -> Sequences:
    """Add metrics for the step from the previous fix. All values are null on a sequence's first fix.

    Adds `previous_time`, `previous` (the previous position), `time_delta` in seconds, `distance_m`,
    `speed_kmh` (null if the time delta is zero), `ele_change` and `slope` (null if the distance is zero).
    Spark prunes any of these columns that are unused.
    """
    return (
        fixes.scan(
            previous_time=before("time"),
            previous=before("struct(lat, lon)"),
            _height=before("struct(ele)"),
        )
        .with_columns(
            time_delta=seconds_between("previous_time", "time"),
            distance_m=metric("previous.lat", "previous.lon", "lat", "lon"),
            ele_change="ele - _height.ele",
        )
        .with_columns(
            speed_kmh="try_divide(3.6D * distance_m, time_delta)",
            slope="try_divide(ele_change, distance_m)",
        )
        .drop("_height")
    )


def compute_track_steps(
    points: DataFrame, metric: DistanceMetric = haversine_m
) -> Sequences:
    """Return each track's fixes with their step metrics."""
    return with_steps(get_track_fixes(points), metric)


def compute_speed_and_slope(points: DataFrame) -> DataFrame:
    """Return each track's fixes with `distance_m`, `speed_ms`, `ele_change` and `slope`.

    Distances are geodesic (on the ellipsoid). A track's first fix gets distance 0 and the second fix's speed.
    """
    steps = compute_track_steps(points, geodesic_m).with_columns(
        speed_ms="distance_m / time_delta"
    )
    return (
        steps.scan(_next_speed=after("speed_ms"))
        .with_columns(
            speed_ms="coalesce(speed_ms, _next_speed)",
            distance_m="coalesce(distance_m, 0)",
        )
        .rows.select(
            *ensure_track_uid(points).columns,
            "distance_m",
            "speed_ms",
            "ele_change",
            "slope",
        )
    )
