"""Queries for track movement: step statistics, speeds, segmentation, stop detection and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.operators import segments, summaries
from cairnway.operators.movement import sequence_by_archive, compute_speed_and_slope
from cairnway.operators.points import drop_incomplete
from cairnway.operators.spikes import flag_speed_spikes
from cairnway.operators.stable_split import compute_stable_segments
from cairnway.operators.timeline import merge_simultaneous_fixes, compute_track_totals
from cairnway.plans import cleaning, exchange, timeline
from cairnway.queries import read_gps_points, get_warehouse
from cairnway.schemas import TRACK_KEY


def track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded track's point count, time range, distance and mean speed."""
    return summaries.summarise_tracks(read_gps_points(spark, data_dir))


def track_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling interval and step length statistics for each track."""
    return summaries.compute_track_step_stats(read_gps_points(spark, data_dir))


def step_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of all sampling intervals, step lengths and speeds to help tune thresholds."""
    return summaries.estimate_step_quantiles(read_gps_points(spark, data_dir))


def point_speed_and_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's distance, speed, elevation change and slope relative to the previous point."""
    metrics_df = compute_speed_and_slope(read_gps_points(spark, data_dir))
    return metrics_df.select(
        "point_id", *TRACK_KEY, "distance_m", "speed_ms", "ele_change", "slope"
    )


def gradient_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and duration by activity and gradient band."""
    return summaries.summarise_gradient_bands(read_gps_points(spark, data_dir))


def split_at_gaps_and_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks at time gaps over an hour and position jumps over five kilometres."""
    return segments.segment_at_gaps_and_jumps(read_gps_points(spark, data_dir))


def split_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks iteratively until no time gap is an outlier within its segment."""
    return compute_stable_segments(read_gps_points(spark, data_dir))


def detect_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stationary periods longer than five minutes in each track."""
    return segments.find_stops(read_gps_points(spark, data_dir))


def remove_speed_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each point as accepted or rejected based on its speed from the last accepted point."""
    flagged_df = flag_speed_spikes(read_gps_points(spark, data_dir))
    return flagged_df.select(
        "point_id", *TRACK_KEY, "accepted", "from_point_id", "speed_kmh"
    )


def simplify_track_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simplify each track's geometry with a tolerance of about five metres and export the lines."""
    vertices_df = exchange.export_simplified_lines(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )
    return vertices_df.select("point_id", *TRACK_KEY, "vertex_no", "lat", "lon")


def fuse_simultaneous_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average points from multiple devices or duplicate recordings that share an archive and timestamp."""
    return merge_simultaneous_fixes(read_gps_points(spark, data_dir))


def timeline_fine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each archive's timeline into segments of continuous movement, excluding implausible steps."""
    return timeline.build_fine_timeline(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )


def timeline_coarse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge simultaneous points, sessionise each archive's timeline and export the sessions as CSV."""
    return timeline.build_coarse_timeline(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )


def timeline_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per segment of continuous movement, also counting breaks at implausible steps."""
    return compute_track_totals(
        sequence_by_archive(drop_incomplete(read_gps_points(spark, data_dir)))
    )


def trip_climb_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned trip's total ascent and descent from repaired elevations."""
    return cleaning.compute_trip_climbs(read_gps_points(spark, data_dir))


def monthly_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each archive's cleaned trips into monthly, yearly and overall totals."""
    return summaries.compute_period_totals(
        cleaning.CleaningResult.of(read_gps_points(spark, data_dir), carry=()).points()
    )
