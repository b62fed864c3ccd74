"""Input table schemas, and the keys and filter conditions shared by all jobs."""

# An archive is one owner's collection of recordings. Timestamps are only compared within an archive.
ARCHIVE_KEY = ("archive_id",)
TRACK_KEY = ("archive_id", "track_uid")
FILE_KEY = ("archive_id", "path")
CELL_KEY = ("lat_cell", "lon_cell")
# Load order breaks ties between GPS fixes with the same timestamp.
TIME_ORDER = ("time", "point_id")

# Elevations outside this range, in metres, are treated as sensor errors.
MIN_ELEVATION_M = 0
MAX_ELEVATION_M = 4000

HAS_TIME = "time IS NOT NULL"
HAS_POSITION = "lat IS NOT NULL AND lon IS NOT NULL"
HAS_VALID_ELEVATION = f"ele >= {MIN_ELEVATION_M} AND ele <= {MAX_ELEVATION_M}"

# Column types for a single GPS fix in a recording.
FIX_TYPES = {
    "source": "string",
    "track_name": "string",
    "track_type": "string",
    "track_fid": "int",
    "track_seg_id": "int",
    "track_seg_point_id": "int",
    "time": "timestamp",
    "lat": "double",
    "lon": "double",
    "ele": "double",
    "source_file": "string",
}
_FIX_COLUMNS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in FIX_TYPES.items()
)

POINTS = f"point_id bigint, archive_id bigint, {_FIX_COLUMNS_DDL}, geometry binary"
# Points loaded from recordings also carry their source file ID and their position in that file.
LOADED_POINTS_SCHEMA = f"file_id bigint, point_no bigint, archive_id bigint, {_FIX_COLUMNS_DDL}, geometry binary"
ARRIVALS_SCHEMA = f"arrival_id bigint, received_at timestamp, point_id bigint, archive_id bigint, {_FIX_COLUMNS_DDL}"
RECORDING_FILES_SCHEMA = "file_id bigint, archive_id bigint, path string, modified_at timestamp, content binary"
FILE_CHANGES_SCHEMA = (
    "change_id bigint, archive_id bigint, path string, changed_at timestamp, is_deleted boolean, "
    "content binary"
)
# One version of a path, from either a stored file or a change event. Deletions have no content.
FILE_VERSIONS_SCHEMA = "archive_id bigint, path string, version_at timestamp, is_stored boolean, change_id bigint, content binary"
CSV_LINES_SCHEMA = (
    "line_id bigint, archive_id bigint, file_name string, line_text string"
)
TERRAIN_CELLS_SCHEMA = "lat_cell bigint, lon_cell bigint, ele double"

TABLE_SCHEMAS = {
    "gps_points": POINTS,
    "point_arrivals": ARRIVALS_SCHEMA,
    "recording_files": RECORDING_FILES_SCHEMA,
    "file_changes": FILE_CHANGES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "terrain_cells": TERRAIN_CELLS_SCHEMA,
}
