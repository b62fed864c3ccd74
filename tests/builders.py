"""Builders for small test tables and files. All data is synthetic, including the corrupt files."""

from __future__ import annotations

import math
import struct
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cairnway import schemas

START = datetime(2020, 6, 1, 8, tzinfo=UTC)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def seconds_since_start(time: datetime | None) -> float | None:
    return None if time is None else (time - START).total_seconds()


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_track(file: str, seconds, **columns) -> list[dict]:
    """Build a track with one fix per entry in `seconds`. Each column is a scalar or a list with one value per fix."""
    defaults = {
        "archive_id": 1,
        "source": "GPX",
        "source_file": file,
        "track_fid": 0,
        "lat": 40.0,
        "lon": 3.0,
    }
    return [
        defaults
        | {"time": at(second)}
        | {name: v[i] if isinstance(v, list) else v for name, v in columns.items()}
        for i, second in enumerate(seconds)
    ]


def assign_point_ids(*tracks: list[dict]) -> list[dict]:
    fixes = (fix for track in tracks for fix in track)
    return [{"point_id": i} | fix for i, fix in enumerate(fixes, 1)]


def points(spark: SparkSession, *tracks: list[dict]) -> DataFrame:
    return frame(spark, assign_point_ids(*tracks), schemas.POINTS)


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def column(df: DataFrame, name: str, order_by: str = "point_id") -> list:
    return [row[name] for row in collect_rows(df, order_by)]


def gpx(*tracks: str, root: str = "gpx") -> bytes:
    return f'<?xml version="1.0" encoding="UTF-8"?><{root} xmlns="urn:test">{"".join(tracks)}</{root}>'.encode()


def trk(*segments: str, about: str = "") -> str:
    return f"<trk>{about}{''.join(f'<trkseg>{segment}</trkseg>' for segment in segments)}</trk>"


def trkpt(
    second: float | None, lat: float = 40, lon: float = 3, ele: float | None = None
) -> str:
    ele_xml = "" if ele is None else f"<ele>{ele}</ele>"
    time_xml = "" if second is None else f"<time>{at(second).isoformat()}</time>"
    return f'<trkpt lat="{lat}" lon="{lon}">{ele_xml}{time_xml}</trkpt>'


def make_simple_gpx(*seconds: float) -> bytes:
    return gpx(trk("".join(trkpt(second, lat=40 + second / 1e5) for second in seconds)))


FIT_START = int(START.timestamp()) - 631_065_600


def make_fit_definition(
    local_type: int,
    message_num: int,
    field_sizes: dict[int, int],
    big_endian=False,
    developer_bytes=0,
) -> bytes:
    header = bytes(
        [0x40 | (0x20 if developer_bytes else 0) | local_type, 0, big_endian]
    )
    fields = b"".join(
        bytes([field_num, size, 0]) for field_num, size in field_sizes.items()
    )
    developer_fields = bytes([1, 0, developer_bytes, 0]) if developer_bytes else b""
    return (
        header
        + message_num.to_bytes(2, "big" if big_endian else "little")
        + bytes([len(field_sizes)])
        + fields
        + developer_fields
    )


def make_fit_file(data: bytes, header_length: int = 14) -> bytes:
    body = (struct.pack("<BBHI", header_length, 16, 2000, len(data)) + b".FIT\0\0")[
        :header_length
    ] + data
    crc = 0
    for byte in body:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0xA001 if crc & 1 else crc >> 1
    return body + struct.pack("<H", crc)


def make_simple_fit(*seconds: int) -> bytes:
    records = (
        b"\0" + struct.pack("<Iii", FIT_START + second, 2**29 + second, 2**28)
        for second in seconds
    )
    return make_fit_file(
        make_fit_definition(0, 20, {253: 4, 0: 4, 1: 4}) + b"".join(records)
    )


def write_tree(root, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
