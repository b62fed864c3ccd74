"""Jobs that import points from CSV and export them as CSV, GPX and GeoParquet."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cairnway.functions import named_columns
from cairnway.operators.copies import deduplicate_spans, compute_track_spans
from cairnway.operators.digests import summary_digest
from cairnway.operators.lines import track_lines
from cairnway.operators.movement import sequence_by_track
from cairnway.operators.points import ensure_track_uid
from cairnway.operators.simplify import simplify_tracks
from cairnway.operators.skew import join_summary
from cairnway.operators.timeline import with_row_numbers
from cairnway.schemas import ARCHIVE_KEY, HAS_TIME, TRACK_KEY
from cairnway.session import checkpoint, estimate_num_partitions
from cairnway.sources.geoparquet import write_geoparquet
from cairnway.sources.gpx_export import read_daily_gpx, write_daily_gpx
from cairnway.sources.track_csv import parse_lines, read_track_csv, write_track_csv
from cairnway.sources.warehouse import Warehouse


def stage_csv(lines: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Write and return `csv_points` (valid lines as typed rows) and `csv_quarantine` (the rest as raw text)."""
    parsed_df = checkpoint(parse_lines(lines))
    valid_df = warehouse.store(
        "csv_points", parsed_df.where("status = 'ok'").drop("line_text")
    )
    quarantined_df = warehouse.store(
        "csv_quarantine",
        parsed_df.where("status != 'ok'").select(*lines.columns, "status"),
    )
    return valid_df, quarantined_df


def csv_to_daily_gpx(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Export each CSV file as GPX in `daily_gpx`, and summarise each track from the written files."""
    points, _ = stage_csv(lines, warehouse)
    warehouse.export(
        "daily_gpx", lambda output_dir: write_daily_gpx(points, output_dir)
    )
    exported_points = read_daily_gpx(
        warehouse.spark, warehouse.table("daily_gpx").location
    )
    return exported_points.groupBy(*ARCHIVE_KEY, "file_name", "track", "title").agg(
        *named_columns(
            points="count(*)",
            points_with_ele="count(ele)",
            start_time="min(time)",
            end_time="max(time)",
            start_lat="min_by(lat, point_no)",
            start_lon="min_by(lon, point_no)",
        )
    )


def export_deduplicated_csv(points: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate tracks by time span and point count, export them as CSV and read the export back.

    The `unique_points` table holds the retained points, with their track's digest as `track_hash`.
    """
    timed_points = ensure_track_uid(points.where(HAS_TIME))
    unique_tracks = deduplicate_spans(
        compute_track_spans(timed_points), "summary"
    ).select(*TRACK_KEY, summary_digest().alias("track_hash"))
    unique_points = join_summary(
        timed_points, unique_tracks, TRACK_KEY, "inner"
    ).select(*timed_points.columns, "track_hash")
    unique_points = warehouse.store("unique_points", unique_points)
    warehouse.export(
        "tracks_csv",
        lambda output_dir: write_track_csv(unique_points, output_dir, "track_uid"),
    )
    return read_track_csv(warehouse.spark, warehouse.table("tracks_csv").location)


def export_sorted_points(points: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add row numbers and export `sorted_points` as GeoParquet files whose names sort in row order."""
    spark = warehouse.spark
    num_rows = max(points.count(), 1)
    num_files = max(
        spark.sparkContext.defaultParallelism, estimate_num_partitions(spark, num_rows)
    )
    # Derive the partition from the row number to avoid the sampling pass of range partitioning.
    partition_id = expr(f"int((row_no - 1) DIV {math.ceil(num_rows / num_files)})")
    sorted_points = (
        with_row_numbers(points)
        .repartitionById(num_files, partition_id)
        .sortWithinPartitions("row_no")
    )
    warehouse.export(
        "sorted_points",
        lambda output_dir: write_geoparquet(sorted_points, output_dir, "Point"),
    )
    return warehouse.read("sorted_points")


def export_simplified_lines(points: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the simplified tracks as `line_vertices`, and export their lines as `simplified_lines`."""
    vertices = warehouse.store("line_vertices", simplify_tracks(points))
    lines = track_lines(sequence_by_track(vertices))
    warehouse.export(
        "simplified_lines",
        lambda output_dir: write_geoparquet(lines, output_dir, "LineString"),
    )
    return vertices
