"""Queries for elevation imputation, repair and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.operators import calibration, grid, proximity
from cairnway.operators.interpolation import interpolate
from cairnway.operators.movement import sequence_by_track
from cairnway.operators.points import drop_incomplete, ensure_track_uid
from cairnway.operators.quality import elevation_count_aggregates
from cairnway.operators.sequences import Sequences
from cairnway.plans import elevation
from cairnway.queries import read_gps_points, get_warehouse
from cairnway.schemas import TIME_ORDER, TRACK_KEY
from cairnway.sources.inputs import read_table
from cairnway.sources.warehouse import register_temp_view

_TIMELINE_COLUMNS = ("point_id", "archive_id", "time", "ele")
_TRACK_COLUMNS = ("point_id", *TRACK_KEY, "ele")


def elevation_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and store the mean recorded elevation per grid cell (about 11 metres across)."""
    return get_warehouse(spark, output).store(
        "elevation_grid", grid.build_elevation_grid(read_gps_points(spark, data_dir))
    )


def impute_elevation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing elevations with the grid cell mean. The temp view `grid_filled_points` has all columns."""
    imputed_df = register_temp_view(
        grid.fill_from_grid(read_gps_points(spark, data_dir), reused=True),
        "grid_filled_points",
    )
    elevation.report_heights(imputed_df, "the grid fill")
    return imputed_df.select("point_id", "ele", "filled")


def impute_elevation_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing elevations with the mean within five metres. The temp view `radius_filled_points` has all columns."""
    imputed_df = register_temp_view(
        proximity.fill_within_radius(read_gps_points(spark, data_dir)),
        "radius_filled_points",
    )
    return imputed_df.select("point_id", "ele", "donors")


def impute_elevation_nearest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing elevations from the nearest neighbour with a recorded elevation."""
    imputed_df = proximity.fill_from_nearest(read_gps_points(spark, data_dir)).select(
        "point_id", "ele", "donors"
    )
    return _store_with_elevation_counts(imputed_df, "nearest_filled", output)


def impute_elevation_terrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing elevations from the terrain model, with a status explaining any failed lookup."""
    imputed_df = grid.fill_from_terrain(
        read_gps_points(spark, data_dir), read_table(spark, data_dir, "terrain_cells")
    )
    return imputed_df.select("point_id", "ele", "status")


def compare_imputation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare grid, radius, nearest-neighbour and terrain imputation by coverage and deviation from the grid values."""
    return elevation.compare_spatial_fills(
        read_gps_points(spark, data_dir), read_table(spark, data_dir, "terrain_cells")
    )


def grid_imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-track-out error of grid imputation at three cell sizes."""
    return grid.compute_grid_prediction_error(read_gps_points(spark, data_dir))


def spread_grid_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate elevations to neighbouring visited cells that have none, up to five cells away."""
    return grid.propagate_elevations(read_gps_points(spark, data_dir))


def repair_elevation_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing elevations from the grid, then interpolate negative values along each archive's timeline."""
    repaired_df = elevation.build_repaired_points(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )
    return repaired_df.select(*_TIMELINE_COLUMNS)


def repair_elevation_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute out-of-range and missing elevations from the grid, falling back to interpolation within the track."""
    return elevation.repair_tracks(read_gps_points(spark, data_dir)).rows.select(
        *_TRACK_COLUMNS, "method"
    )


def repair_elevation_midpoint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing elevations from the grid, then replace invalid values with the mean of their track neighbours."""
    return elevation.build_midpoint_repair(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    ).select(*_TRACK_COLUMNS)


def repair_elevation_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair elevations by interpolation, falling back to forward or backward fill and then to the terrain model."""
    points_df = ensure_track_uid(read_gps_points(spark, data_dir)).select(
        *TRACK_KEY, *TIME_ORDER, "lat", "lon", "ele"
    )
    repaired_df = elevation.repair_with_fallbacks(
        points_df, read_table(spark, data_dir, "terrain_cells")
    )
    return repaired_df.select(*_TRACK_COLUMNS, "method")


def fix_negative_by_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate points by archive and timestamp, then interpolate negative elevations by time."""
    repaired_df = elevation.fix_negatives_by_time(read_gps_points(spark, data_dir))
    return _store_with_elevation_counts(
        repaired_df.select(*_TIMELINE_COLUMNS, "was_negative"), "fixed_by_time", output
    )


def fix_negative_by_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate points by archive and timestamp, then interpolate negative elevations by row position."""
    repaired_df = elevation.fix_negatives_by_position(read_gps_points(spark, data_dir))
    return _store_with_elevation_counts(
        repaired_df.select(*_TIMELINE_COLUMNS, "was_negative"),
        "fixed_by_position",
        output,
    )


def fix_negative_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative elevations using only values from the same recorded segment."""
    return elevation.fix_negatives_per_segment(read_gps_points(spark, data_dir)).select(
        "point_id", "ele", "was_negative"
    )


def interpolate_timeline_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate negative and missing elevations along each archive's timeline, keeping every point."""
    return elevation.interpolate_timeline(read_gps_points(spark, data_dir)).select(
        *_TIMELINE_COLUMNS
    )


def fill_elevation_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate invalid elevations within each track by elapsed time, leaving leading and trailing gaps null."""
    tracks = sequence_by_track(read_gps_points(spark, data_dir))
    return _with_filled_flag(
        interpolate(tracks, axis="time", leading="empty", trailing="empty")
    )


def fill_elevation_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate invalid elevations within each track by distance, filling the ends with the nearest valid value."""
    return _with_filled_flag(
        interpolate(
            sequence_by_track(drop_incomplete(read_gps_points(spark, data_dir))),
            axis="distance",
        )
    )


def fill_elevation_extrapolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate invalid elevations within each track, extrapolating linearly at both ends."""
    return _with_filled_flag(
        interpolate(
            sequence_by_track(read_gps_points(spark, data_dir)),
            leading="extend",
            trailing="extend",
        )
    )


def track_elevation_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's elevation bias relative to the terrain model."""
    return calibration.compute_terrain_bias(
        read_gps_points(spark, data_dir), read_table(spark, data_dir, "terrain_cells")
    )


def level_track_elevations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each track's altimeter offset from the grid cells it shares with other tracks."""
    return calibration.estimate_track_offsets(read_gps_points(spark, data_dir))


def _with_filled_flag(tracks: Sequences) -> DataFrame:
    return tracks.rows.selectExpr(
        *_TRACK_COLUMNS, "method IN ('interpolated', 'edge') AS filled"
    )


def _store_with_elevation_counts(
    points: DataFrame, name: str, output: str | None
) -> DataFrame:
    return get_warehouse(points.sparkSession, output).store(
        name, points, counted=elevation_count_aggregates()
    )
