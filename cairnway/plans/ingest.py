"""Ingest folders of recordings into the point table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cairnway.operators.summaries import summarise_daily_slopes
from cairnway.plans.tracks import build_tracks
from cairnway.session import checkpoint
from cairnway.sources.decoded import BadRecording
from cairnway.sources.folders import RecordingFolder
from cairnway.sources.geoparquet import write_geoparquet
from cairnway.sources.periods import PERIOD_COLUMN, PeriodUnit, rebalance_by_period
from cairnway.sources.recordings import (
    FILE_FORMAT,
    POINT_ID,
    to_loaded_points,
    get_invalid_files,
    decode_files,
    extract_points,
)
from cairnway.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest(
    folder: RecordingFolder,
    warehouse: Warehouse,
    strict: bool = False,
    full_paths: bool = False,
    period: PeriodUnit | None = None,
) -> int:
    """Write the points from all recordings to the `points` GeoParquet export and return the row count.

    Invalid files are written to the `quarantine` table with their path and failure reason. With `strict`, the
    first invalid file fails the job instead, before anything is written. `source_file` is the file name, so
    files with the same name may be merged into one track; with `full_paths` it is the path within the archive.
    See `export_points` for `period`.
    """
    return _load(folder.decode(folder.listing()), warehouse, strict, full_paths, period)


def _load(
    decoded_files: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    full_paths: bool = False,
    period: PeriodUnit | None = None,
) -> int:
    decoded_files = checkpoint(decoded_files)
    invalid_files = get_invalid_files(decoded_files)
    if strict and (failure := invalid_files.orderBy("file_id").first()):
        raise BadRecording(
            f"Cannot read {failure.path} of archive {failure.archive_id}: {failure.reason}"
        )
    warehouse.store("quarantine", invalid_files)
    points = extract_points(decoded_files)
    if full_paths:
        points = points.withColumn("source_file", col("path"))
    return export_points(to_loaded_points(points, expr(POINT_ID)), warehouse, period)


def export_points(
    points: DataFrame, warehouse: Warehouse, period: PeriodUnit | None = None
) -> int:
    """Write the `points` GeoParquet export and return the row count.

    If `period` is set, the output is shuffled and partitioned by period, so `read_points` can prune
    partitions outside the requested time range.
    """
    table = warehouse.table("points")
    partition_column = period and PERIOD_COLUMN
    points = rebalance_by_period(points, "time", period) if period else points
    rows_written = table.export(
        lambda output_dir: write_geoparquet(
            points, output_dir, "Point", folders_by=partition_column
        ),
        warehouse.label,
    )
    log.info("Wrote %d points to %s", rows_written, table.location)
    return rows_written


def files_to_tracks(folder: RecordingFolder, warehouse: Warehouse) -> DataFrame:
    """Load the recordings and build their trips.

    If the folder is unchanged, a rerun skips reading the files and resumes after the last
    completed stage.
    """
    listing = folder.listing()
    warehouse = warehouse.labelled(folder.signature(listing))
    if not warehouse.is_finished("points"):
        _load(folder.decode(listing), warehouse)
    return build_tracks(warehouse.read("points"), warehouse)


def build_slope_report(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the slope distribution per GPX file and day. Invalid files are listed in the `skipped_files` table."""
    gpx_files = files.where(f"{FILE_FORMAT} = 'GPX'").select(
        "file_id", "archive_id", "path", "content"
    )
    decoded_files = checkpoint(decode_files(gpx_files))
    warehouse.store("skipped_files", get_invalid_files(decoded_files))
    return summarise_daily_slopes(extract_points(decoded_files))
