"""Operators that order an archive's fixes by time and segment them into tracks, regardless of source file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from cairnway.functions import named_columns
from cairnway.functions.geodesy import geodesic_m
from cairnway.functions.numbers import round_to_integer
from cairnway.operators.movement import MAX_SPEED_KMH, with_steps
from cairnway.operators.sequences import Sequences, after, running_count, running_sum
from cairnway.schemas import ARCHIVE_KEY, TIME_ORDER, HAS_TIME
from cairnway.session import estimate_num_partitions

# Steps below this distance are rounding noise and are treated as stationary.
_STATIONARY_THRESHOLD_M = 0.001


@dataclass(frozen=True)
class TimelineRules:
    """Thresholds for segmenting a timeline into tracks.

    A step exceeding `gap_s` or `jump_m` starts a new track. A step exceeding `unmeasured_s` gets zero distance.
    """

    gap_s: float
    jump_m: float
    unmeasured_s: float
    max_kmh: float = MAX_SPEED_KMH


# Fine rules produce segments of continuous movement; coarse rules produce whole outings.
FINE_RULES = TimelineRules(gap_s=300, jump_m=100, unmeasured_s=10_800)
COARSE_RULES = TimelineRules(gap_s=28_800, jump_m=1000, unmeasured_s=28_800)


def merge_simultaneous_fixes(points: DataFrame) -> DataFrame:
    """Average position and elevation per archive and timestamp, rounding elevations to whole metres first."""
    aggregates = named_columns(
        lat="avg(lat)", lon="avg(lon)", ele=avg(round_to_integer("ele"))
    )
    return points.where(HAS_TIME).groupBy(*ARCHIVE_KEY, "time").agg(*aggregates)


def with_timeline_steps(timeline: Sequences, rules: TimelineRules) -> Sequences:
    """Add non-null `time_delta`, `distance_delta` and `speed_kmh` columns and an `is_start` flag."""
    is_measurable = f"time_delta <= {rules.unmeasured_s} AND distance_m >= {_STATIONARY_THRESHOLD_M}D"
    return (
        with_steps(timeline, geodesic_m)
        # explode() is an optimizer barrier: it stops later filters from inlining and recomputing the geodesic.
        .with_columns(distance_m="explode(array(distance_m))")
        .with_columns(
            distance_delta=f"if({is_measurable}, distance_m, 0)",
            time_delta="coalesce(time_delta, 0)",
        )
        .with_columns(
            speed_kmh="if(time_delta > 0, 3.6D * distance_delta / time_delta, 0)",
            is_start=f"previous_time IS NULL OR distance_delta > {rules.jump_m} OR time_delta > {rules.gap_s}",
        )
    )


def assign_track_ids(steps: Sequences) -> Sequences:
    """Add `track_id`, the running count of track starts. Fixes with the same timestamp share an ID."""
    if steps.order == ("time",):
        return steps.scan(track_id=running_count("is_start"))
    return (
        steps.scan(_starts=running_count("is_start"), _next_time=after("time"))
        .with_columns(_at_instant_end="if(_next_time <=> time, NULL, _starts)")
        .scan(_later=after("_at_instant_end"))
        .with_columns(track_id="coalesce(_at_instant_end, _later)")
        .drop("_starts", "_next_time", "_at_instant_end", "_later")
    )


def segment_timeline(
    timeline: Sequences,
    rules: TimelineRules,
    drop_stationary: bool = False,
    keep_breaks: bool = False,
) -> Sequences:
    """Compute step metrics, drop speed outliers and assign track IDs.

    Steps are not recomputed after filtering, so the fix following a GPS spike is dropped too. A track start
    dropped as a speed outlier only begins a new track if `keep_breaks` is set. `drop_stationary` also drops
    fixes that have not moved.
    """
    predicate = f"speed_kmh <= {rules.max_kmh}"
    if drop_stationary:
        predicate += " AND (is_start OR distance_delta > 0)"
    steps = with_timeline_steps(timeline, rules)
    return (
        assign_track_ids(steps).where(predicate)
        if keep_breaks
        else assign_track_ids(steps.where(predicate))
    )


def compute_track_totals(
    timeline: Sequences, rules: TimelineRules = FINE_RULES
) -> DataFrame:
    """Return totals per track. IDs are assigned before speed outliers are excluded and counted as `dropped`."""
    has_valid_speed = f"speed_kmh <= {rules.max_kmh}"
    is_valid_step = f"{has_valid_speed} AND NOT is_start"
    aggregates = named_columns(
        points=f"count_if({has_valid_speed})",
        dropped=f"count_if(NOT {has_valid_speed})",
        start_time=f"min(if({has_valid_speed}, time, NULL))",
        end_time=f"max(if({has_valid_speed}, time, NULL))",
        distance_m=f"sum(if({is_valid_step}, distance_delta, 0))",
        max_kmh=f"max(if({is_valid_step}, speed_kmh, 0))",
    )
    tracks = assign_track_ids(with_timeline_steps(timeline, rules)).rows.groupBy(
        *ARCHIVE_KEY, "track_id"
    )
    return tracks.agg(*aggregates).where("points > 0")


def with_row_numbers(points: DataFrame) -> DataFrame:
    """Add 1-based `row_no` and `archive_row_no`, ordered by archive, time (nulls last) and point ID."""
    timelines = Sequences.of(points, ARCHIVE_KEY, ("time IS NULL", *TIME_ORDER))
    archive_counts = Sequences.of_whole(
        points.groupBy(*ARCHIVE_KEY).count(), ARCHIVE_KEY
    ).scan(through=running_sum("count"))
    offsets = archive_counts.rows.selectExpr(
        *ARCHIVE_KEY, "through - count AS _rows_before"
    )
    timelines = timelines.partitioned(
        estimate_num_partitions(points.sparkSession, timelines.size)
    )
    numbered = timelines.scan(archive_row_no=running_count()).attach(offsets)
    return (
        numbered.with_columns(row_no="_rows_before + archive_row_no")
        .drop("_rows_before")
        .rows
    )
