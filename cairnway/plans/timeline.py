"""Segment each archive's timeline into fine- or coarse-grained tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairnway.functions.numbers import round_half_away
from cairnway.operators.movement import sequence_by_archive
from cairnway.operators.points import drop_incomplete
from cairnway.operators.sequences import Sequences
from cairnway.operators.timeline import (
    COARSE_RULES,
    FINE_RULES,
    segment_timeline,
    merge_simultaneous_fixes,
)
from cairnway.schemas import ARCHIVE_KEY
from cairnway.session import estimate_num_partitions
from cairnway.sources.track_csv import write_track_csv
from cairnway.sources.warehouse import Warehouse, register_temp_view

_MEASURE_COLUMNS = ("lat", "lon", "ele", "distance_delta", "time_delta", "speed_kmh")


def compute_fine_tracks(points: DataFrame, keep_breaks: bool = False) -> DataFrame:
    """Return complete fixes in time order, with one `track_id` per segment of continuous movement."""
    fixes = drop_incomplete(points).select(
        "point_id", *ARCHIVE_KEY, "time", "lat", "lon", "ele"
    )
    timelines = sequence_by_archive(fixes)
    timelines = timelines.partitioned(
        estimate_num_partitions(points.sparkSession, timelines.size)
    )
    tracks = segment_timeline(timelines, FINE_RULES, keep_breaks=keep_breaks)
    tracks = tracks.with_columns(speed_kmh=round_half_away("speed_kmh", 2))
    return tracks.sorted_rows(
        "point_id", *ARCHIVE_KEY, "track_id", "time", *_MEASURE_COLUMNS
    )


def compute_coarse_tracks(points: DataFrame, keep_breaks: bool = False) -> DataFrame:
    """Merge fixes by archive and timestamp, drop stationary ones and assign one `track_id` per outing."""
    merged_fixes = Sequences.of(
        drop_incomplete(merge_simultaneous_fixes(points)),
        ARCHIVE_KEY,
        ("time",),
        points.count(),
    )
    tracks = segment_timeline(
        merged_fixes, COARSE_RULES, drop_stationary=True, keep_breaks=keep_breaks
    )
    return tracks.with_columns(speed_kmh=round_half_away("speed_kmh", 2)).rows.select(
        *ARCHIVE_KEY, "time", "track_id", *_MEASURE_COLUMNS
    )


def build_fine_timeline(points: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write `timeline_fine`. Reading its files in part number order yields each archive in time order."""
    return warehouse.store("timeline_fine", compute_fine_tracks(points))


def build_coarse_timeline(points: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write `timeline_coarse`, register it as a temporary view and export it as `timeline_csv`."""
    coarse_tracks = register_temp_view(
        warehouse.store("timeline_coarse", compute_coarse_tracks(points)),
        "timeline_coarse",
    )
    warehouse.export(
        "timeline_csv",
        lambda output_dir: write_track_csv(coarse_tracks, output_dir, "track_id"),
    )
    return coarse_tracks
