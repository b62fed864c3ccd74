"""Duplicate track detection and deduplication.

The same recording can be ingested into an archive under several names and in several formats.
Format conversions change coordinate precision, so duplicates are matched on timestamps.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions import named_columns
from cairnway.functions.identity import multiset_fingerprint
from cairnway.functions.numbers import grid_cell
from cairnway.operators.points import ensure_track_uid
from cairnway.operators.sequences import Sequences, group_min, group_sum, running_count
from cairnway.operators.skew import join_summary, skew_join
from cairnway.schemas import (
    ARCHIVE_KEY,
    CELL_KEY,
    HAS_POSITION,
    TIME_ORDER,
    HAS_TIME,
    TRACK_KEY,
)
from cairnway.session import checkpoint

DedupRule = Literal["times", "summary"]

# Deduplication keys within an archive: match on all timestamps, or only on time span and point count.
_DEDUP_KEYS_BY_RULE = {
    "times": ("start_time", "end_time", "points", "times_fingerprint"),
    "summary": ("start_time", "end_time", "points"),
}

# Shapes are compared at five decimal places (about one metre).
SHAPE_CELLS_PER_DEGREE = 100_000


def span_aggregates() -> dict[str, Column | str]:
    """Return the aggregates over a track's timestamped points used by the deduplication and containment rules."""
    return {
        "points": "count(time)",
        "start_time": "min(time)",
        "end_time": "max(time)",
        "times_fingerprint": multiset_fingerprint("time"),
    }


def compute_track_spans(points: DataFrame) -> DataFrame:
    """Aggregate timestamped points into one row per track: point count, time span and timestamp fingerprint."""
    return (
        ensure_track_uid(points.where(HAS_TIME))
        .groupBy(*TRACK_KEY)
        .agg(*named_columns(**span_aggregates()))
    )


def deduplicate_spans(spans: DataFrame, rule: DedupRule = "times") -> DataFrame:
    """Keep the track with the smallest id in each duplicate group."""
    return spans.groupBy(*ARCHIVE_KEY, *_DEDUP_KEYS_BY_RULE[rule]).agg(
        F.min("track_uid").alias("track_uid")
    )


def with_canonical_track(
    spans: DataFrame, rule: DedupRule = "times", source_rows: int | None = None
) -> DataFrame:
    """Add `keeper_by_<rule>` (the canonical track's id) and `copies_by_<rule>` (the duplicate group's size)."""
    duplicate_groups = Sequences.of(
        spans, (*ARCHIVE_KEY, *_DEDUP_KEYS_BY_RULE[rule]), ("track_uid",), source_rows
    )
    return duplicate_groups.scan(
        **{
            f"keeper_by_{rule}": group_min("track_uid"),
            f"copies_by_{rule}": group_sum("1"),
        }
    ).rows


def deduplicate_tracks(points: DataFrame, rule: DedupRule = "times") -> DataFrame:
    """Return the timestamped points of the canonical track in each duplicate group."""
    timed_points = ensure_track_uid(points.where(HAS_TIME))
    canonical_tracks = deduplicate_spans(
        compute_track_spans(timed_points), rule
    ).select(*TRACK_KEY)
    return join_summary(timed_points, canonical_tracks, TRACK_KEY, "left_semi").select(
        timed_points.columns
    )


def duplicate_tracks(points: DataFrame) -> DataFrame:
    """Return each track with its canonical track and duplicate group size under both rules."""
    row_count = points.count()
    spans = with_canonical_track(
        with_canonical_track(compute_track_spans(points), "summary", row_count),
        "times",
        row_count,
    )
    return spans.select(
        *TRACK_KEY,
        "points",
        "keeper_by_times",
        "copies_by_times",
        "keeper_by_summary",
        "copies_by_summary",
    )


def find_same_shape_tracks(points: DataFrame) -> DataFrame:
    """Find tracks that visit the same positions in the same order, regardless of archive or time.

    `group_id` is the lowest point id among the group's shapes; `tracks` and `archives` are counts per group.
    """
    vertices = ensure_track_uid(points.where(HAS_POSITION)).withColumns(
        grid_cell(SHAPE_CELLS_PER_DEGREE)
    )
    ordered = Sequences.of(vertices, TRACK_KEY, ("time IS NULL", *TIME_ORDER)).scan(
        vertex_no=running_count()
    )
    shapes = checkpoint(
        ordered.rows.groupBy(*TRACK_KEY)
        .agg(
            *named_columns(
                points="count(*)",
                shape=multiset_fingerprint("vertex_no", *CELL_KEY),
                first_id="min(point_id)",
            )
        )
        .where("points >= 2")
    )
    groups = (
        shapes.groupBy("shape", "points")
        .agg(
            *named_columns(
                group_id="min(first_id)",
                tracks="count(*)",
                archives="count(DISTINCT archive_id)",
            )
        )
        .where("tracks > 1")
    )
    members = skew_join(
        shapes, groups, ("shape", "points"), "inner", spread_by=("first_id",)
    )
    return members.select(*TRACK_KEY, "group_id", "tracks", "archives", "points")
