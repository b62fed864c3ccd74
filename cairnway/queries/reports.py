"""Extracts, data quality checks, column profiles and density maps for the GPS points table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cairnway.operators import density, points, quality
from cairnway.operators.points import TimeRange
from cairnway.plans.build import check_repair
from cairnway.plans.ingest import export_points
from cairnway.queries import read_gps_points, get_warehouse
from cairnway.schemas import FIX_TYPES
from cairnway.sources.filesystem import compute_table_fingerprint
from cairnway.sources.inputs import read_points, table_path
from cairnway.sources.periods import PeriodUnit
from cairnway.sources.warehouse import register_temp_view

DEFAULT_RANGES = {
    "day": TimeRange(datetime(2013, 1, 9), datetime(2013, 1, 10)),
    "stretch": TimeRange(
        datetime(2013, 1, 9, 11, 55, 30),
        datetime(2013, 1, 9, 14, 52),
        include_start=False,
    ),
    "year": TimeRange(datetime(2010, 1, 1), datetime(2011, 1, 1)),
}

_FIX_COLUMNS = ("time", "lat", "lon", "ele")


def extract_time_ranges(
    spark: SparkSession, data_dir: str, ranges: Mapping[str, TimeRange] = DEFAULT_RANGES
) -> DataFrame:
    """Extract the points within each named time range."""
    extracted = points.extract_time_ranges(read_gps_points(spark, data_dir), ranges)
    return extracted.select("range_name", "point_id", "archive_id", *_FIX_COLUMNS)


def extract_from_dated_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranges: Mapping[str, TimeRange] = DEFAULT_RANGES,
    period: PeriodUnit = "month",
) -> DataFrame:
    """Write the points partitioned by period if needed, then extract the time ranges using partition pruning."""
    source_path = table_path(data_dir, "gps_points")
    warehouse = get_warehouse(spark, output).labelled(
        f"{compute_table_fingerprint(spark, source_path)} by {period}"
    )
    if not warehouse.is_finished("points"):
        export_points(read_points(spark, source_path), warehouse, period)
    pruned = read_points(
        spark, warehouse.table("points").location, during=ranges.values()
    )
    return points.extract_time_ranges(pruned, ranges).select(
        "range_name", "point_id", "archive_id", *_FIX_COLUMNS
    )


def filter_by_track_type(
    spark: SparkSession,
    data_dir: str,
    column: str = "track_type",
    value: object = "cycling",
) -> DataFrame:
    """Return the points where `column` equals `value` and register them as the temp view `selected_points`."""
    selected = register_temp_view(
        points.filter_equals(read_gps_points(spark, data_dir), column, value),
        "selected_points",
    )
    return selected.select(
        "point_id", "archive_id", "source_file", "track_name", *_FIX_COLUMNS
    )


def check_repaired_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks before and after elevation repair.

    Failing rows are registered as temp views named `failing_<dataset>_<check>`.
    """
    results = check_repair(read_gps_points(spark, data_dir))
    for dataset, check in product(results.datasets, results.checks):
        register_temp_view(
            results.failing_rows(dataset, check.name), f"failing_{dataset}_{check.name}"
        )
    return results.report


def elevation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null, null and out-of-range elevations per archive and overall."""
    return quality.elevation_quality(read_gps_points(spark, data_dir))


def find_repeated_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps within each archive."""
    return quality.find_duplicate_timestamps(read_gps_points(spark, data_dir))


def profile_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each GPS fix column using exact statistics."""
    return quality.profile_columns(read_gps_points(spark, data_dir), list(FIX_TYPES))


def profile_points_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each GPS fix column in a single scan, using approximate distinct counts and quartiles."""
    return quality.profile_columns_approx(
        read_gps_points(spark, data_dir), list(FIX_TYPES)
    )


def cell_visit_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points, tracks and archives per grid cell at three resolutions."""
    return density.compute_visit_density(read_gps_points(spark, data_dir))


def busiest_cells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which 1 km grid cells contain at least 0.1% of all points."""
    return density.find_busiest_cells(read_gps_points(spark, data_dir))


def cells_covered_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct cell counts per archive and year, and overall, from stored sketches."""
    sketches = density.build_coverage_sketches(read_gps_points(spark, data_dir))
    return density.estimate_coverage_totals(
        get_warehouse(spark, output).store("coverage_sketches", sketches)
    )


def find_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the places, such as homes and trailheads, where many tracks start or end."""
    return density.frequent_places(read_gps_points(spark, data_dir))
