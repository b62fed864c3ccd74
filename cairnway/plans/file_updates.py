"""Incrementally update loaded points and their trips as recording files change.

Each batch of files is decoded and staged before any target table is modified, and the file versions table
is updated last. After an interruption, the next call completes that batch, even if the files have changed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairnway.functions import named_columns
from cairnway.operators.points import with_geometry
from cairnway.operators.sequences import Sequences, running_count
from cairnway.operators.skew import join_summary, last_per_key
from cairnway.plans.incremental import newer_than_stored
from cairnway.plans.trip_upkeep import NAMESAKES, TripUpkeep
from cairnway.schemas import FILE_KEY, FIX_TYPES
from cairnway.session import checkpoint
from cairnway.sources.keyed import KeyedTable
from cairnway.sources.recordings import (
    FILE_NAME,
    POINT_ID,
    decode_files,
    get_file_outcomes,
    extract_points,
)
from cairnway.sources.warehouse import Warehouse

# Break timestamp ties by path and position in the file, so results are independent of load order.
POINT_SORT_KEY = "struct(path, point_no)"

_VERSION_ORDER = ("version_at", "is_stored", "change_id")


class FileTables:
    """Manages `<prefix>_versions` (one row per path), `<prefix>_points` and, optionally, `<prefix>_trips`.

    Point IDs are unique, increase within a file and are stable as long as the file is unchanged.
    """

    def __init__(self, warehouse: Warehouse, prefix: str):
        self.versions = KeyedTable(warehouse, f"{prefix}_versions", FILE_KEY)
        self.last_batch = warehouse.table(f"{prefix}_batch")
        self._points = KeyedTable(warehouse, f"{prefix}_points", NAMESAKES)
        self._trips = TripUpkeep(warehouse, prefix, self._points, POINT_SORT_KEY)

    def load(self, decoded_files: DataFrame, label: str | None = None) -> None:
        """Replace the points of each path in `decoded_files`, the output of `decode_files` with a `version_at` column."""
        self.finish()
        # The tables use the last assigned file number as their batch ID.
        last_file_no = self.versions.head.batch if self.versions.exists else 0
        self.last_batch.replace(
            decoded_files,
            label,
            last_file_no,
            counted=named_columns(files="count(points)"),
        )
        self.finish()

    def finish(self) -> None:
        """Apply the last staged batch if it has not been applied yet."""
        if (head := self.last_batch.head) is None or self.versions.has_batch(
            head.batch + head.counts["files"]
        ):
            return
        decoded_files = self.last_batch.read()
        num_files = head.counts["files"]
        batch_id = head.batch + head.counts["files"]
        files = get_file_outcomes(decoded_files)
        file_numbers = Sequences.of_whole(
            files.select(*FILE_KEY), FILE_KEY, num_files
        ).scan(file_no=running_count())
        file_numbers = file_numbers.with_columns(file_no=f"file_no + {head.batch}").rows
        points = extract_points(
            join_summary(
                decoded_files,
                file_numbers,
                FILE_KEY,
                "inner",
                ("before_in_file",),
                num_files,
            )
        )
        points = with_geometry(points).selectExpr(
            POINT_ID, *FILE_KEY, "point_no", "version_at", *FIX_TYPES, "geometry"
        )
        replaced_keys = files.select(*FILE_KEY, *named_columns(source_file=FILE_NAME))
        if self._trips.exists:
            self._trips.replace_points(
                self._points.matching(replaced_keys, FILE_KEY),
                points,
                batch_id,
                FILE_KEY,
            )
        else:
            self._points.merge(points, FILE_KEY, replaced_keys, batch_id)
        self.versions.merge(files, FILE_KEY, batch=batch_id)

    def keep_trips(self) -> None:
        """Build the trips table if it does not exist. Subsequent batches update it incrementally."""
        if not self._trips.exists:
            self._trips.build()

    def quarantined(self) -> DataFrame:
        """Return the paths whose current version is invalid, with the failure `reason`."""
        return (
            self.versions.read()
            .where("problem IS NOT NULL")
            .selectExpr(*FILE_KEY, "version_at", "problem AS reason")
        )


def files_to_versions(files: DataFrame) -> DataFrame:
    """Convert stored recordings to file versions. They take precedence over notifications with the same timestamp."""
    return files.selectExpr(
        *FILE_KEY,
        "modified_at AS version_at",
        "true AS is_stored",
        "0L AS change_id",
        "content",
    )


def notifications_to_versions(notifications: DataFrame) -> DataFrame:
    """Convert change notifications to file versions. A deletion becomes a tombstone with null content."""
    content_expr = "if(is_deleted, NULL, content) AS content"
    return notifications.selectExpr(
        *FILE_KEY,
        "changed_at AS version_at",
        "false AS is_stored",
        "change_id",
        content_expr,
    )


def apply_file_versions(
    versions: DataFrame, warehouse: Warehouse, with_trips: bool = False
) -> None:
    """Replace or delete the points in `file_points` for each path that has a newer version.

    Batches are idempotent and may arrive out of order. Tombstones are retained, so an older notification
    cannot restore a deleted file. After any call with `with_trips` set, `file_trips` is maintained too.
    """
    tables = FileTables(warehouse, "file")
    tables.finish()
    latest_versions = checkpoint(last_per_key(versions, FILE_KEY, _VERSION_ORDER))
    tables.load(
        decode_files(
            newer_than_stored(
                latest_versions, tables.versions, FILE_KEY, _VERSION_ORDER
            ).select(versions.columns)
        )
    )
    if with_trips:
        tables.keep_trips()


def get_quarantined_files(warehouse: Warehouse) -> DataFrame:
    """Return the files whose latest version processed by `apply_file_versions` is invalid."""
    return FileTables(warehouse, "file").quarantined()
