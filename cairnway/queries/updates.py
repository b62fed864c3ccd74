"""Incremental and streaming jobs, backfilled from the stored feeds. Each returns its final table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cairnway.functions import named_columns
from cairnway.operators.grid import GRID_TILE, build_elevation_grid
from cairnway.operators.points import mask_elevation
from cairnway.plans import file_updates, incremental
from cairnway.plans.cleaning import finalize_points
from cairnway.plans.releases import Publisher
from cairnway.queries import REPLAY_BATCHES, read_gps_points, get_warehouse
from cairnway.schemas import FILE_VERSIONS_SCHEMA, FIX_TYPES, TRACK_KEY
from cairnway.session import checkpoint
from cairnway.sources.appended import AppendedTable
from cairnway.sources.filesystem import Folder
from cairnway.sources.folders import RecordingFolder, build_unpack_catalog, unpack_files
from cairnway.sources.geoparquet import write_geoparquet
from cairnway.sources.inputs import read_recording_files, read_table
from cairnway.sources.keyed import KeyedTable
from cairnway.sources.replay import cut_at, in_any_order, in_time_order
from cairnway.sources.warehouse import Warehouse
from cairnway.streaming import fixes, lateness, recordings, tracks
from cairnway.streaming.runner import backfill

RELEASE_DATES = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (4, 7, 10))


def _read_arrival_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return in_time_order(
        read_table(spark, data_dir, "point_arrivals"), REPLAY_BATCHES, "received_at"
    )


def _stream(
    warehouse: Warehouse,
    data_dir: str,
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Warehouse:
    """Replay the stored arrivals through a streaming job and return its warehouse."""
    inbox_path = warehouse.path(f"_inbox/{job.__name__}")
    backfill(
        _read_arrival_batches(warehouse.spark, data_dir),
        inbox_path,
        lambda arrivals: job(arrivals, warehouse),
    )
    return warehouse


def _replay_folder_ingest(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Unpack the stored files into a watched folder in batches, ingest each batch, and return the loaded points."""
    files = read_table(warehouse.spark, data_dir, "recording_files")
    folder = RecordingFolder(
        warehouse.spark,
        warehouse.path("_inbox/recordings"),
        catalog=build_unpack_catalog(files),
    )
    Folder(warehouse.spark, folder.root).create()
    for batch in in_any_order(files, REPLAY_BATCHES, "file_id"):
        unpack_files(batch, folder.root)
        recordings.load_recordings(folder, warehouse)
    return warehouse.read("streamed_points")


def sync_changed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the stored recordings, then apply file write, move and delete notifications."""
    warehouse = get_warehouse(spark, output)
    file_updates.apply_file_versions(
        file_updates.files_to_versions(read_recording_files(spark, data_dir)), warehouse
    )
    for notifications in in_any_order(
        read_table(spark, data_dir, "file_changes"), REPLAY_BATCHES, "change_id"
    ):
        file_updates.apply_file_versions(
            file_updates.notifications_to_versions(notifications), warehouse
        )
    warehouse.store("file_quarantine", file_updates.get_quarantined_files(warehouse))
    columns = (
        "archive_id",
        "path",
        "point_no",
        "version_at",
        "source",
        "track_fid",
        "time",
        "lat",
        "lon",
        "ele",
    )
    return warehouse.read("file_points").select(*columns)


def sync_files_to_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each archive's deduplicated trips as its recordings are created, modified, moved and deleted."""
    warehouse = get_warehouse(spark, output)
    snapshot = file_updates.files_to_versions(
        read_table(spark, data_dir, "recording_files")
    )
    versions = snapshot.union(
        file_updates.notifications_to_versions(
            read_table(spark, data_dir, "file_changes")
        )
    )
    backfill(
        in_any_order(versions, REPLAY_BATCHES, "path", "change_id"),
        warehouse.path("_inbox/file_versions"),
        lambda version_stream: recordings.sync_file_versions(version_stream, warehouse),
        FILE_VERSIONS_SCHEMA,
    )
    warehouse.store("file_quarantine", file_updates.get_quarantined_files(warehouse))
    trips = warehouse.read("file_trips")
    warehouse.export(
        "file_trips_geoparquet",
        lambda folder: write_geoparquet(trips, folder, "LineString"),
    )
    return trips


def upsert_point_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected GPS fixes into a stored copy of the points table."""
    warehouse = get_warehouse(spark, output)
    incremental.seed_points(read_gps_points(spark, data_dir), warehouse)
    for arrivals in _read_arrival_batches(spark, data_dir):
        incremental.merge_arrivals(arrivals, warehouse)
    return warehouse.read("live_points").select(
        "point_id", "archive_id", *FIX_TYPES, "status", "arrival_id"
    )


def refresh_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored trips from the arrivals and compare each trip with the initial build."""
    warehouse = get_warehouse(spark, output)
    incremental.seed_points(read_gps_points(spark, data_dir), warehouse)
    incremental.keep_trips(warehouse)
    initial_trips = warehouse.labelled("the first build").stage(
        "first_trips", lambda: warehouse.read("live_trips")
    )
    incremental.merge_arrivals(read_table(spark, data_dir, "point_arrivals"), warehouse)
    return incremental.compare_trips(initial_trips, warehouse.read("live_trips")).drop(
        "geometry"
    )


def publish_current_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    points_name: str = "current_points",
    trips_name: str = "current_trips",
    release_dates: Sequence[datetime] = RELEASE_DATES,
) -> DataFrame:
    """Publish points and trips to SQL, upsert each release's arrivals, and return archive totals per release."""
    publisher = Publisher(get_warehouse(spark, output), points_name, trips_name)
    totals = AppendedTable(publisher.warehouse, "release_totals")

    def append_totals(release_no: int) -> None:
        totals.append(
            publisher.archive_totals().selectExpr(f"{release_no} AS release_no", "*"),
            release_no,
        )

    publisher.start(read_gps_points(spark, data_dir))
    append_totals(0)
    releases = cut_at(
        read_table(spark, data_dir, "point_arrivals"), "received_at", release_dates
    )
    for release_no, arrivals in enumerate(releases, 1):
        if not totals.has_batch(release_no):
            publisher.release(arrivals)
            append_totals(release_no)
    return totals.read()


def refresh_elevation_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored elevation grid from the arrivals, retracting superseded elevations."""
    warehouse = get_warehouse(spark, output)
    incremental.seed_points(read_gps_points(spark, data_dir), warehouse)
    incremental.keep_grid(warehouse)
    for arrivals in _read_arrival_batches(spark, data_dir):
        incremental.merge_arrivals(arrivals, warehouse)
    return warehouse.read("live_grid")


def stream_ingest_recordings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest recordings as they arrive in a watched folder and summarise each loaded track."""
    group_keys = (
        "file_id",
        expr("coalesce(track_fid, 0) AS track_no"),
        "archive_id",
        "source",
    )
    aggregations = named_columns(
        points="count(*)",
        timed_points="count(time)",
        points_with_ele="count(ele)",
        start_time="min(time)",
        end_time="max(time)",
    )
    return (
        _replay_folder_ingest(get_warehouse(spark, output), data_dir)
        .groupBy(*group_keys)
        .agg(*aggregations)
    )


def files_to_repaired_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest recordings as they arrive, then clean them, split them into trips and repair their elevations."""
    warehouse = get_warehouse(spark, output)
    columns = ("time", "lat", "lon", "ele", "method", "time_delta", "distance_meters")
    return finalize_points(
        _replay_folder_ingest(warehouse, data_dir), warehouse
    ).select("file_id", "point_no", *TRACK_KEY, *columns)


def stream_first_fix_per_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream by archive and timestamp, keeping the first GPS fix received."""
    deduplicated = _stream(
        get_warehouse(spark, output), data_dir, fixes.keep_first_fixes
    ).read("first_fixes")
    return deduplicated.select(
        "archive_id", "time", "arrival_id", "point_id", "lat", "lon", "ele"
    )


def stream_trip_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise the stream into trips, merging sessions when a late-arriving fix closes a gap."""
    return _stream(
        get_warehouse(spark, output), data_dir, tracks.maintain_sessions
    ).read("trip_sessions")


def stream_speed_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on implausible speeds in the stream, retracting alerts invalidated by late-arriving fixes."""
    return _stream(
        get_warehouse(spark, output), data_dir, tracks.raise_speed_alerts
    ).read("speed_alerts")


def stream_fill_elevation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair elevations in the stream using the stored grid, falling back to the terrain model."""
    warehouse = get_warehouse(spark, output)
    grid = KeyedTable(warehouse, "plausible_grid", GRID_TILE)
    grid.start(
        checkpoint(
            build_elevation_grid(mask_elevation(read_gps_points(spark, data_dir)))
        )
    )
    terrain = read_table(spark, data_dir, "terrain_cells")

    def repair_heights(arrivals: DataFrame, target: Warehouse) -> StreamingQuery:
        return fixes.repair_elevations(arrivals, grid, terrain, target)

    repaired = _stream(warehouse, data_dir, repair_heights).read("repaired_fixes")
    return repaired.select("arrival_id", "point_id", "archive_id", "ele", "method")


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count null and out-of-range values in the stream by source and arrival hour."""
    return _stream(get_warehouse(spark, output), data_dir, fixes.monitor_quality).read(
        "hourly_quality"
    )


def stream_late_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route fixes that are more than an hour behind their archive's latest event time to `late_fixes`."""
    late_fixes = _stream(
        get_warehouse(spark, output), data_dir, lateness.separate_late_fixes
    ).read("late_fixes")
    return late_fixes.select(
        "arrival_id",
        "archive_id",
        "point_id",
        "received_at",
        "time",
        "newest_time",
        "behind_s",
    )
