"""Little-endian WKB encoders. These use Arrow UDFs because Spark has no double-to-bytes function."""

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, expr, lit
from pyspark.sql.types import BinaryType

# Byte order mark and geometry type.
POINT_HEADER = struct.pack("<BI", 1, 1)
LINE_HEADER = struct.pack("<BI", 1, 2)
VERTEX_BYTES = 16


def _pack_coordinates(lon: pa.Array, lat: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Pack interleaved coordinates into one binary value per pair of consecutive offsets."""
    pairs = np.column_stack(
        [axis.to_numpy(zero_copy_only=False) for axis in (lon, lat)]
    ).astype("<f8")
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * VERTEX_BYTES),
        pa.py_buffer(pairs.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@arrow_udf(BinaryType())
def _pack_vertex(lon: pa.Array, lat: pa.Array) -> pa.Array:
    has_coordinates = pc.and_(lon.is_valid(), lat.is_valid())
    return pc.if_else(
        has_coordinates, _pack_coordinates(lon, lat, np.arange(len(lon) + 1)), None
    )


@arrow_udf(BinaryType())
def pack_vertices(vertices: pa.Array) -> pa.Array:
    """Pack an array of structs with `lon` and `lat` into coordinate bytes, without a WKB header."""
    flattened = vertices.flatten()
    offsets = vertices.offsets.to_numpy()
    return _pack_coordinates(
        flattened.field("lon"), flattened.field("lat"), offsets - offsets[0]
    )


def point_wkb(lon: str = "lon", lat: str = "lat") -> Column:
    """Encode Point(lon, lat) as WKB, or return null if either coordinate is null."""
    return concat(lit(POINT_HEADER), _pack_vertex(lon, lat))


def line_wkb(packed: str) -> Column:
    """Encode `pack_vertices` output as a WKB LineString, or return null for fewer than two vertices."""
    vertex_count = f"(length({packed}) DIV {VERTEX_BYTES})"
    count_bytes = ", ".join(
        f"unhex(hex(shiftright({vertex_count}, {shift}) & 255))"
        for shift in (0, 8, 16, 24)
    )
    return expr(
        f"if({vertex_count} >= 2, concat(X'{LINE_HEADER.hex()}', {count_bytes}, {packed}), NULL)"
    )
