"""Decode a DataFrame of recording files (`path`, `content` and any other columns) into points."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, timestamp_seconds
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cairnway.functions import named_columns
from cairnway.functions.times import parse_iso_time
from cairnway.operators.points import with_geometry
from cairnway.operators.sequences import Sequences, group_sum
from cairnway.schemas import ARCHIVE_KEY, LOADED_POINTS_SCHEMA
from cairnway.sources.decoded import (
    FIX_TYPE,
    BadRecording,
    Fixes,
    SegmentChunk,
    build_fixes_array,
)
from cairnway.sources.fit import read_fit
from cairnway.sources.gpx import read_gpx

# The format is determined by the file extension only.
FILE_FORMAT = (
    "CASE lower(right(path, 4)) WHEN '.gpx' THEN 'GPX' WHEN '.fit' THEN 'FIT' END"
)
IS_RECORDING = f"{FILE_FORMAT} IS NOT NULL"
FILE_NAME = "substring_index(path, '/', -1)"
# Unique as long as `file_no` is unique, and monotonically increasing within a file.
POINT_ID = "shiftleft(file_no, 30) + point_no AS point_id"

# Approximate limit on the points buffered per task. Larger files are read twice, the first time for validation.
HELD_POINTS = 2**17

_READERS = {"GPX": read_gpx, "FIT": read_fit}
_DETAILS_ARROW_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "points": pa.int64(),
        "tracks": pa.int64(),
        "track": pa.struct(dict.fromkeys(("name", "type", "desc", "src"), pa.string())),
        "track_no": pa.int32(),
        "segment_no": pa.int32(),
        "before_in_segment": pa.int32(),
        "before_in_file": pa.int64(),
    }
)
_DECODED_ARROW_SCHEMA = _DETAILS_ARROW_SCHEMA.append(
    pa.field("fixes", pa.list_(FIX_TYPE))
)
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _open_bytes(content: pa.Scalar) -> BinaryIO:
    return pa.BufferReader(content.as_buffer())


def decode_files(
    files: DataFrame,
    open_content: Callable[[pa.Scalar], BinaryIO] = _open_bytes,
    with_points: bool = True,
) -> DataFrame:
    """Decode each file's `content` into a summary row (see `get_file_outcomes`) and one row per chunk of points.

    Invalid and unsupported files produce no chunks. Pass a custom `open_content` to treat `content` as a path.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_columns = batch.drop_columns(["content", "_format"])
            buffered_rows = []
            buffered_point_count = 0
            for row_index, (file_format, content) in enumerate(
                zip(batch["_format"].to_pylist(), batch["content"], strict=True)
            ):
                for details, fixes in _decode_file_rows(
                    _READERS.get(file_format), content, open_content, with_points
                ):
                    buffered_rows.append((row_index, details, fixes))
                    if (
                        buffered_point_count := buffered_point_count + len(fixes["lat"])
                    ) >= HELD_POINTS:
                        yield _to_record_batch(file_columns, buffered_rows)
                        buffered_rows, buffered_point_count = [], 0
            if buffered_rows:
                yield _to_record_batch(file_columns, buffered_rows)

    schema = StructType(
        [*files.drop("content").schema, *from_arrow_schema(_DECODED_ARROW_SCHEMA)]
    )
    return files.withColumn("_format", expr(FILE_FORMAT)).mapInArrow(
        decode_batches, schema
    )


def _decode_file_rows(
    reader: Callable[[BinaryIO], Iterator[SegmentChunk]] | None,
    content: pa.Scalar,
    open_content: Callable[[pa.Scalar], BinaryIO],
    with_points: bool,
) -> Iterator[tuple[dict, Fixes]]:
    def read_chunks() -> Iterator[SegmentChunk]:
        if reader and content.is_valid:
            with open_content(content) as stream:
                yield from reader(stream)

    chunks = []
    metadata_by_track = {}
    point_count = 0
    empty_fixes = {"lat": []}
    try:
        for chunk in read_chunks():
            metadata_by_track[chunk.track_no] = chunk.about
            if (point_count := point_count + len(chunk.fixes["lat"])) <= HELD_POINTS:
                chunks.append(chunk)
    except BadRecording as error:
        yield {"problem": str(error), "points": 0, "tracks": 0}, empty_fixes
        return
    yield {"points": point_count, "tracks": len(metadata_by_track)}, empty_fixes
    if not with_points:
        return

    point_offset = 0
    current_segment = None
    segment_start = 0
    for track_no, segment_no, _, fixes in (
        chunks if point_count <= HELD_POINTS else read_chunks()
    ):
        if current_segment != (track_no, segment_no):
            current_segment = (track_no, segment_no)
            segment_start = point_offset
        chunk_position = {
            "track_no": track_no,
            "segment_no": segment_no,
            "before_in_segment": point_offset - segment_start,
        }
        yield {
            "track": metadata_by_track[track_no],
            "before_in_file": point_offset,
            **chunk_position,
        }, fixes
        point_offset += len(fixes["lat"])


def _to_record_batch(
    files: pa.RecordBatch, decoded_rows: list[tuple[int, dict, Fixes]]
) -> pa.RecordBatch:
    row_indexes, details, fixes = zip(*decoded_rows, strict=True)
    columns = [
        *files.take(list(row_indexes)).columns,
        *pa.RecordBatch.from_pylist(list(details), _DETAILS_ARROW_SCHEMA).columns,
    ]
    return pa.record_batch(
        [*columns, build_fixes_array(fixes)],
        [*files.schema.names, *_DECODED_ARROW_SCHEMA.names],
    )


def _get_file_columns(decoded_df: DataFrame) -> list[str]:
    return [
        name for name in decoded_df.columns if name not in _DECODED_ARROW_SCHEMA.names
    ]


def get_file_outcomes(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with any decoding error (`problem`) and its counts of `points` and non-empty `tracks`."""
    return decoded_df.where("points IS NOT NULL").select(
        *_get_file_columns(decoded_df), "problem", "points", "tracks"
    )


def get_invalid_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with their path and the failure `reason`."""
    return decoded_df.where("problem IS NOT NULL").selectExpr(
        "file_id", *ARCHIVE_KEY, "path", "problem AS reason"
    )


def extract_points(decoded_df: DataFrame, **extra_track_exprs: str) -> DataFrame:
    """Explode chunks into one row per point, with the file columns, a per-file `point_no` and the point columns.

    Empty tracks and segments leave gaps in the numbering. `extra_track_exprs` adds columns derived from `track`.
    """
    segment_offset_sql = "before_in_segment + fix_no"
    gpx_id_exprs = {
        "track_fid": "track_no",
        "track_seg_id": "segment_no",
        "track_seg_point_id": segment_offset_sql,
    }
    track_exprs = {
        "source": FILE_FORMAT,
        "track_name": "track.name",
        "track_type": "track.type",
        **extra_track_exprs,
    }
    parsed_ele_sql = f"if(fix.ele_text RLIKE r'{_NUMBER_PATTERN}', try_cast(fix.ele_text AS double), NULL)"
    return (
        decoded_df.select("*", *named_columns(**track_exprs, source_file=FILE_NAME))
        .selectExpr("*", "posexplode(fixes) AS (fix_no, fix)")
        .select(
            "*",
            *named_columns(
                height=f"coalesce(fix.ele, {parsed_ele_sql})",
                clock=r"btrim(fix.time_text, ' \t\r\n')",
            ),
        )
        .select(
            *_get_file_columns(decoded_df),
            expr("before_in_file + fix_no AS point_no"),
            *track_exprs,
            *named_columns(
                **{
                    name: f"if(source = 'GPX', {id_sql}, NULL)"
                    for name, id_sql in gpx_id_exprs.items()
                },
                time=coalesce(
                    timestamp_seconds("fix.unix_seconds"), parse_iso_time("clock")
                ),
                lat="fix.lat",
                lon="fix.lon",
                ele="if(abs(height) < double('Infinity'), height, NULL)",
            ),
            "source_file",
        )
    )


def to_loaded_points(points: DataFrame, *extra_columns: Column) -> DataFrame:
    """Add geometry to `points` and cast them to `LOADED_POINTS_SCHEMA`, prepending any `extra_columns`."""
    schema_columns = (
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(LOADED_POINTS_SCHEMA)
    )
    return with_geometry(points).select(*extra_columns, *schema_columns)


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's format, `status`, size in bytes, point and track counts, and how many files share its name.

    The status is 'ignored' (not a recording), 'bad', 'empty' (no points) or 'ok'. Duplicate names matter
    because files with the same name in an archive are grouped into one track.
    """
    decoded_df = decode_files(
        files.withColumn("bytes", expr("bigint(length(content))")), with_points=False
    )
    status_sql = f"""CASE WHEN NOT {IS_RECORDING} THEN 'ignored' WHEN problem IS NOT NULL THEN 'bad'
                      WHEN points > 0 THEN 'ok' ELSE 'empty' END"""
    audit_columns = named_columns(
        file_format=FILE_FORMAT, status=status_sql, name=FILE_NAME
    )
    audit_df = decoded_df.select(
        "file_id", *ARCHIVE_KEY, *audit_columns, "bytes", "points", "tracks"
    )
    files_by_name = Sequences.of(
        audit_df, (*ARCHIVE_KEY, "name"), ("file_id",), files.count()
    )
    return files_by_name.scan(same_name_files=group_sum("1")).rows.drop("name")
