"""Queries for ingesting recordings and for importing and exporting interchange formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.operators.points import union_sources
from cairnway.plans import exchange, ingest
from cairnway.queries import read_gps_points, get_warehouse
from cairnway.sources.filesystem import create_scratch_folder
from cairnway.sources.folders import RecordingFolder, build_unpack_catalog, unpack_files
from cairnway.sources.inputs import read_recording_files, read_table
from cairnway.sources.recordings import audit_files


def _restore_folder(spark: SparkSession, data_dir: str) -> RecordingFolder:
    files_df = read_recording_files(spark, data_dir)
    root_dir = create_scratch_folder(spark, "recordings")
    unpack_files(files_df, root_dir)
    return RecordingFolder(spark, root_dir, catalog=build_unpack_catalog(files_df))


def ingest_recordings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the stored files into a directory tree and ingest the GPX and FIT recordings as points."""
    warehouse = get_warehouse(spark, output)
    ingest.ingest(_restore_folder(spark, data_dir), warehouse)
    return warehouse.read("points").drop("point_id")


def files_to_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from recording files to line geometries of deduplicated trips."""
    return ingest.files_to_tracks(
        _restore_folder(spark, data_dir), get_warehouse(spark, output)
    )


def audit_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's expected ingestion status and flag file name collisions."""
    return audit_files(read_recording_files(spark, data_dir))


def slope_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily slope statistics for each GPX file."""
    return ingest.build_slope_report(
        read_recording_files(spark, data_dir), get_warehouse(spark, output)
    )


def stage_csv_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse track CSV lines into typed columns, with a status giving the rejection reason for invalid lines."""
    valid_df, rejected_df = exchange.stage_csv(
        read_table(spark, data_dir, "csv_lines"), get_warehouse(spark, output)
    )
    return union_sources(valid_df, rejected_df.drop("line_text"))


def csv_to_daily_gpx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert track CSV files to GPX with one track per label and day, and list the written tracks."""
    return exchange.csv_to_daily_gpx(
        read_table(spark, data_dir, "csv_lines"), get_warehouse(spark, output)
    )


def export_deduplicated_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate tracks by time range and point count, export them as CSV and read the export back."""
    return exchange.export_deduplicated_csv(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )


def write_sorted_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the points as GeoParquet sorted by archive and time, and return their global and per-archive row numbers."""
    sorted_df = exchange.export_sorted_points(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )
    return sorted_df.select(
        "point_id", "archive_id", "time", "row_no", "archive_row_no"
    )
