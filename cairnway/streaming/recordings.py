"""Incremental ingestion of recordings from a watched folder or a change feed.

Spark's file sources skip empty files and names that start with a dot or an underscore. To include them,
this module lists the directory tree itself, appends new files to a manifest and streams from that manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cairnway.plans.file_updates import apply_file_versions
from cairnway.session import checkpoint
from cairnway.sources.appended import AppendedTable
from cairnway.sources.filesystem import Folder
from cairnway.sources.folders import LISTING_SCHEMA, RecordingFolder
from cairnway.sources.recordings import (
    POINT_ID,
    to_loaded_points,
    get_invalid_files,
    extract_points,
)
from cairnway.sources.warehouse import Warehouse
from cairnway.streaming.runner import start_query


def load_recordings(
    folder: RecordingFolder, warehouse: Warehouse, every: str | None = None
) -> None:
    """Ingest each recording in the directory tree exactly once, polling for new files if `every` is set.

    Points are appended to `streamed_points`, partitioned by period, and invalid files to `streamed_quarantine`.
    Files must be complete when they appear and never change. Otherwise, see `plans.folder_watch`.
    """
    spark = warehouse.spark
    manifest_path = warehouse.path("found_recordings")
    points = AppendedTable(warehouse, "streamed_points", "time")
    quarantine = AppendedTable(warehouse, "streamed_quarantine")

    def update_manifest() -> None:
        new_files = folder.listing(
            known=spark.read.schema(LISTING_SCHEMA).parquet(manifest_path)
        )
        if not (points.exists and new_files.isEmpty()):
            new_files.write.mode("append").parquet(manifest_path)

    def commit_batch(files: DataFrame, batch: int) -> None:
        decoded = checkpoint(folder.decode(files))
        quarantine.append(get_invalid_files(decoded), batch)
        points.append(to_loaded_points(extract_points(decoded), expr(POINT_ID)), batch)

    Folder(spark, manifest_path).create()
    update_manifest()
    query = start_query(
        spark.readStream.schema(LISTING_SCHEMA).parquet(manifest_path),
        warehouse,
        "recordings",
        commit_batch,
        every,
    )
    if every is None:
        query.awaitTermination()
        return
    poll_interval = spark.sql(f"SELECT INTERVAL {every}").first()[0]
    try:
        while not query.awaitTermination(poll_interval.total_seconds()):
            update_manifest()
    finally:
        query.stop()


def sync_file_versions(
    versions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update `file_points` and the derived `file_trips` from a change feed matching `schemas.FILE_VERSIONS_SCHEMA`."""

    def commit_batch(batch_df: DataFrame, _: int) -> None:
        apply_file_versions(batch_df, warehouse, with_trips=True)

    return start_query(versions, warehouse, "file_versions", commit_batch, every)
