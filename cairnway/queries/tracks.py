"""Queries that identify tracks, detect duplicates and subtracks, and build trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cairnway.operators import containment, copies, digests
from cairnway.operators.areas import Box, area_visits
from cairnway.operators.overlaps import find_overlap_groups
from cairnway.operators.routes import find_similar_routes
from cairnway.plans import build, cleaning, tracks
from cairnway.plans.places import export_zordered_trips
from cairnway.queries import read_gps_points, get_warehouse
from cairnway.schemas import TRACK_KEY
from cairnway.session import checkpoint
from cairnway.sources.inputs import table_path
from cairnway.sources.warehouse import register_temp_view

DEFAULT_AREAS = {
    "town": Box(41.28, 41.33, -4.63, -4.58),
    "region": Box(40, 47, -5, 10),
    "island": Box(-16.85, -16.75, 179.98, -179.98),
}


def build_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each archive's deduplicated trips and their LineString geometries, storing every stage."""
    return tracks.build_tracks(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )


def split_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's points with the time and distance deltas from the previous point."""
    points = tracks.trip_points(read_gps_points(spark, data_dir))
    return points.select(
        "point_id", *TRACK_KEY, "time", "time_delta", "distance_delta", "is_split"
    )


def track_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each recorded track was kept or dropped when building trips."""
    return tracks.lineage(read_gps_points(spark, data_dir))


def build_all_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the trips and repaired points, skipping completed stages, and return counts per stage."""
    return build.build_all(
        table_path(data_dir, "gps_points"), get_warehouse(spark, output)
    )


def stage_height_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build all stages and return the row counts and elevation quality metrics recorded by each write."""
    warehouse = get_warehouse(spark, output)
    build.build_stages(table_path(data_dir, "gps_points"), warehouse)
    return build.get_recorded_counts(warehouse)


def find_area_visits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    areas: Mapping[str, Box] = DEFAULT_AREAS,
) -> DataFrame:
    """Write the trips in Z-order for spatial queries and return their entry and exit times for each named area."""
    return area_visits(
        export_zordered_trips(
            table_path(data_dir, "gps_points"), get_warehouse(spark, output)
        ),
        areas,
    )


def clean_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate timestamps and tracks, drop subtracks, and segment using fixed and adaptive gap thresholds."""
    cleaned = cleaning.clean_points(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )
    return cleaned.select(
        "point_id",
        *TRACK_KEY,
        "time",
        "time_delta",
        "distance_meters",
        "is_break",
        "segment_id",
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points and tracks removed by each cleaning rule, per archive."""
    return cleaning.CleaningResult.of(
        read_gps_points(spark, data_dir), carry=(), with_points=False
    ).audit()


def cleaned_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and step statistics for the tracks retained after cleaning."""
    result = cleaning.CleaningResult.of(
        read_gps_points(spark, data_dir), with_summary=True, carry=(), with_points=False
    )
    return result.summary().drop("times_fingerprint")


def track_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each recorded track with its IDs in the trip and cleaning pipelines."""
    return digests.get_track_identifiers(read_gps_points(spark, data_dir))


def track_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashes of each track's timestamps, time span and geometry."""
    return digests.compute_track_digests(read_gps_points(spark, data_dir))


def find_duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each track to its canonical copy, matching on timestamps and separately on time span and point count."""
    return copies.duplicate_tracks(read_gps_points(spark, data_dir))


def subtrack_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each track with every track in the same archive whose time span contains it."""
    points = read_gps_points(spark, data_dir)
    return containment.find_subtrack_pairs(
        copies.compute_track_spans(points), points.count()
    )


def flag_subtracks(
    spark: SparkSession, data_dir: str, ties: containment.TieRule = "keep"
) -> DataFrame:
    """Flag subtracks under each tie-breaking rule.

    The points retained under the `ties` rule are registered as the temp view `unflagged_points`.
    """
    points = read_gps_points(spark, data_dir)
    spans = copies.deduplicate_spans(copies.compute_track_spans(points))
    flagged = checkpoint(containment.flag_subtracks(spans, points.count()))
    register_temp_view(
        containment.drop_flagged_tracks(points, flagged, ties), "unflagged_points"
    )
    return flagged.select(
        *TRACK_KEY,
        "start_time",
        "end_time",
        "points",
        "sub_strict",
        "sub_by_uid",
        "sub_any",
    )


def same_geometry_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with the same geometry, regardless of archive or recording time."""
    return copies.find_same_shape_tracks(read_gps_points(spark, data_dir))


def group_overlapping_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trimmed and downsampled copies of each recording and flag the most complete one."""
    return find_overlap_groups(read_gps_points(spark, data_dir))


def similar_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tracks that follow nearly the same route."""
    return find_similar_routes(read_gps_points(spark, data_dir))
