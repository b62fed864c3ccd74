"""Poll a directory tree for recordings that are added, modified, moved or deleted without change notifications.

Each scan lists the tree and compares path, size and modification time with the previous snapshot. Only
added and modified files are read. The following tables are maintained:

    watched_changes      change feed with one row per `scan_no` and changed path
    watched_versions     latest change for each path, with its decoding outcome
    watched_points       points from the files currently in the tree
    watched_trips        trips for those points, matching a full reload of the tree
    watched_quarantine   invalid files currently in the tree, with the failure reason
"""

from __future__ import annotations

import logging
import threading
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from cairnway.plans.file_updates import FileTables
from cairnway.schemas import FILE_KEY
from cairnway.session import checkpoint, row_count
from cairnway.sources.appended import AppendedTable
from cairnway.sources.folders import (
    FILE_NOT_FOUND_REASON,
    RecordingFolder,
    diff_snapshots,
)
from cairnway.sources.recordings import get_file_outcomes
from cairnway.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def scan_folder(
    folder: RecordingFolder,
    warehouse: Warehouse,
    with_trips: bool = True,
    scan_no: int | None = None,
) -> DataFrame:
    """Sync the tables with the directory tree and return the detected changes.

    `change_type` is 'added', 'modified' or 'deleted'; a move appears as a deletion and an addition. `bytes`,
    `modified_at` and `points` are null for deleted files. Scans that detect changes are numbered from 0,
    unless a higher `scan_no` is given. After the first scan, one with no changes writes nothing. An interrupted
    scan is completed first. A missing root folder raises an error instead of marking all files as deleted.
    """
    tables = FileTables(warehouse, "watched")
    change_feed = AppendedTable(warehouse, "watched_changes")

    def commit_pending_scan() -> None:
        tables.finish()
        if tables.last_batch.exists and not change_feed.has_batch(
            last_scan_no := int(tables.last_batch.head.label)
        ):
            warehouse.store("watched_quarantine", tables.quarantined())
            change_feed.append(_get_last_changes(tables), last_scan_no)

    commit_pending_scan()
    scan_no = max(scan_no or 0, change_feed.head.batch + 1 if change_feed.exists else 0)
    changes = checkpoint(diff_snapshots(_get_last_snapshot(tables), folder.snapshot()))
    log.info("%d recordings have changed in %s", row_count(changes), folder.uri)
    if row_count(changes) or not change_feed.exists:
        version_at = expr(
            "timestamp_micros((modified_ns - pmod(modified_ns, 1000)) DIV 1000)"
        )
        tables.load(
            folder.decode(changes.withColumn("version_at", version_at)),
            label=str(scan_no),
        )
        commit_pending_scan()
    if with_trips:
        tables.keep_trips()
    return _get_last_changes(tables).where(f"scan_no = {scan_no}")


def watch_folder(
    folder: RecordingFolder,
    warehouse: Warehouse,
    poll_interval: timedelta,
    stop_event: threading.Event | None = None,
) -> None:
    """Poll the directory tree, waiting `poll_interval` between scans, until `stop_event` is set."""
    stop_event = stop_event or threading.Event()
    scan_folder(folder, warehouse)
    while not stop_event.wait(poll_interval.total_seconds()):
        scan_folder(folder, warehouse)


def _get_last_snapshot(tables: FileTables) -> DataFrame | None:
    """Return the files present at the last scan, or None before the first scan.

    A file that disappeared between listing and reading gets a null size, so it is read if it reappears.
    """
    if not tables.versions.exists:
        return None
    active_files = tables.versions.read().where("change_type != 'deleted'")
    return active_files.withColumn(
        "bytes", when(~col("problem").eqNullSafe(FILE_NOT_FOUND_REASON), col("bytes"))
    )


def _get_last_changes(tables: FileTables) -> DataFrame:
    files = get_file_outcomes(tables.last_batch.read())
    scan_no = tables.last_batch.head.label
    change_columns = (
        "change_type",
        "bytes",
        "version_at AS modified_at",
        "if(bytes IS NULL, NULL, points) AS points",
    )
    return files.selectExpr(f"int({scan_no}) AS scan_no", *FILE_KEY, *change_columns)
