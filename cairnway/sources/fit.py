"""Extract position records from a FIT file.

A message's length depends on its definition, so messages must be located with a sequential scan.
Field decoding and the checksum are vectorized.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO

import numpy as np

from cairnway.sources.decoded import BadRecording, SegmentChunk

# The required subset of the FIT profile: the record message and its field numbers and types.
# A type's maximum value is the sentinel for a missing value.
RECORD_MESSAGE_NUM = 20
LATITUDE = 0
LONGITUDE = 1
ALTITUDE = 2
ENHANCED_ALTITUDE = 78
TIMESTAMP = 253
_FIELDS = {
    LATITUDE: np.dtype("<i4"),
    LONGITUDE: np.dtype("<i4"),
    ALTITUDE: np.dtype("<u2"),
    ENHANCED_ALTITUDE: np.dtype("<u4"),
    TIMESTAMP: np.dtype("<u4"),
}
# FIT timestamps are seconds since 1989-12-31 00:00 UTC.
FIT_EPOCH = 631_065_600
DEGREES_PER_SEMICIRCLE = 180 / 2**31

_COMPRESSED_TIME = 0x80
_DEFINITION = 0x40
_DEVELOPER_FIELDS = 0x20
_CHUNK_POINTS = 2**14

_CRC_TABLE = np.array(
    [
        reduce(lambda crc, _: crc >> 1 ^ (0xA001 if crc & 1 else 0), range(8), byte)
        for byte in range(256)
    ],
    np.uint16,
)


def _advance_crcs(crcs: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return tables[0].take(crcs & 0xFF) ^ tables[1].take(crcs >> 8)


# Entry n holds the low-byte and high-byte lookup tables that advance a CRC by 2**n zero bytes.
_CRC_SHIFT_TABLES = [np.stack([_CRC_TABLE, np.arange(256, dtype=np.uint16)])]
while len(_CRC_SHIFT_TABLES) <= 32:
    _CRC_SHIFT_TABLES.append(
        _advance_crcs(_CRC_SHIFT_TABLES[-1], _CRC_SHIFT_TABLES[-1])
    )


def crc16(data: bytes) -> int:
    """Compute CRC-16/ARC. The CRC is linear, so per-byte checksums can be combined in a pairwise tree reduction."""
    crcs = _CRC_TABLE[
        np.frombuffer(data.rjust(2 ** len(data).bit_length(), b"\0"), np.uint8)
    ]
    for tables in _CRC_SHIFT_TABLES[: len(data).bit_length()]:
        crcs = _advance_crcs(crcs[::2], tables) ^ crcs[1::2]
    return int(crcs[0])


def read_fit(stream: BinaryIO) -> Iterator[SegmentChunk]:
    """Yield the records that have both coordinates, as chunks of a single track with one segment."""
    data = _extract_validated_payload(stream.read())
    try:
        message_offsets, (message_nums, big_endian, *field_offsets) = _find_messages(
            data
        )
    except struct.error as error:
        raise BadRecording("a message is cut off") from error

    def decode_field(offset: np.ndarray, dtype: np.dtype) -> np.ndarray:
        values = np.ndarray(
            len(data), dtype, data + bytes(dtype.itemsize), strides=(1,)
        )[message_offsets + offset]
        values = np.where(big_endian, values.byteswap(), values)
        return np.where((offset > 0) & (values != np.iinfo(dtype).max), values, np.nan)

    lat, lon, altitude, enhanced_altitude, timestamps = map(
        decode_field, field_offsets, _FIELDS.values()
    )
    columns = {
        "lat": lat * DEGREES_PER_SEMICIRCLE,
        "lon": lon * DEGREES_PER_SEMICIRCLE,
        "ele": np.where(np.isnan(enhanced_altitude), altitude, enhanced_altitude) / 5
        - 500,
        "unix_seconds": _resolve_compressed_timestamps(
            timestamps, np.frombuffer(data, np.uint8)[message_offsets]
        )
        + FIT_EPOCH,
    }
    point_indices = np.flatnonzero(
        (message_nums == RECORD_MESSAGE_NUM) & ~np.isnan(lat + lon)
    )
    for start in range(0, len(point_indices), _CHUNK_POINTS):
        chunk_indices = point_indices[start : start + _CHUNK_POINTS]
        yield SegmentChunk(
            0, 0, {}, {name: values[chunk_indices] for name, values in columns.items()}
        )


def _extract_validated_payload(content: bytes) -> bytes:
    if content[8:12] != b".FIT" or content[0] not in (12, 14):
        raise BadRecording("there is no FIT header")
    if len(content) != content[0] + int.from_bytes(content[4:8], "little") + 2:
        raise BadRecording("the length differs from what the header says")
    if crc16(content[:-2]) != int.from_bytes(content[-2:], "little"):
        raise BadRecording("the checksum is wrong")
    return content[content[0] : -2]


def _find_messages(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of the data messages and their layouts in columnar form (see `_definition`)."""
    size_by_header = [0] * 256
    layout_id_by_header = [0] * 256
    layouts = [[0] * (2 + len(_FIELDS))]
    message_offsets = array("q")
    layout_ids = array("q")
    pos = 0
    end = len(data)
    while pos < end:
        header = data[pos]
        if size := size_by_header[header]:
            message_offsets.append(pos)
            layout_ids.append(layout_id_by_header[header])
            pos += size
        elif header & (_COMPRESSED_TIME | _DEFINITION) == _DEFINITION:
            layout, size, pos = _definition(
                data, pos + 1, bool(header & _DEVELOPER_FIELDS)
            )
            local_type = header & 15
            compressed_headers = range(_COMPRESSED_TIME, 256)[
                32 * local_type : 32 * local_type + 32
            ]
            for data_header in (
                *range(local_type, _DEFINITION, 16),
                *compressed_headers,
            ):
                size_by_header[data_header], layout_id_by_header[data_header] = (
                    size,
                    len(layouts),
                )
            layouts.append(layout)
        else:
            raise BadRecording("a message has no definition")
    if pos > end:
        raise BadRecording("a message is cut off")
    return (
        np.array(message_offsets),
        np.array(layouts, np.int32).T[:, np.array(layout_ids)],
    )


def _definition(
    data: bytes, pos: int, has_developer_fields: bool
) -> tuple[list[int], int, int]:
    """Parse a definition message and return the layout, the data message size and the definition's end offset.

    The layout holds the message number, a big-endian flag, and the offset of each of `_FIELDS` (0 if absent).
    """
    big_endian = struct.unpack_from("xB", data, pos) == (1,)
    (message_num,) = struct.unpack_from(">2xH" if big_endian else "<2xH", data, pos)
    native_fields, pos = _parse_field_sizes(data, pos + 4)
    developer_fields, pos = (
        _parse_field_sizes(data, pos) if has_developer_fields else ([], pos)
    )
    field_offsets = dict.fromkeys(_FIELDS, 0)
    length = 1
    for field_num, size in native_fields:
        if field_num in _FIELDS and size == _FIELDS[field_num].itemsize:
            field_offsets[field_num] = length
        length += size
    return (
        [message_num, big_endian, *field_offsets.values()],
        length + sum(size for _, size in developer_fields),
        pos,
    )


def _parse_field_sizes(data: bytes, pos: int) -> tuple[list[tuple[int, int]], int]:
    (num_fields,) = struct.unpack_from("B", data, pos)
    return [
        struct.unpack_from("BBx", data, pos + 1 + 3 * i) for i in range(num_fields)
    ], pos + 1 + 3 * num_fields


def _resolve_compressed_timestamps(
    timestamps: np.ndarray, headers: np.ndarray
) -> np.ndarray:
    """Fill in timestamps for messages with compressed timestamp headers.

    Each resolves to the first second, at or after the last known timestamp, whose low five bits match the header's.
    """
    has_timestamp = ~np.isnan(timestamps)
    is_relative = (headers >= _COMPRESSED_TIME) & (
        np.cumsum(has_timestamp) > has_timestamp
    )
    timed_indices = np.flatnonzero(has_timestamp | is_relative)
    is_relative = is_relative[timed_indices]
    raw_times = np.where(is_relative, headers[timed_indices], timestamps[timed_indices])
    elapsed = np.cumsum(is_relative * (np.diff(raw_times, prepend=0) % 32))
    base_indices = np.maximum.accumulate(np.arange(len(timed_indices)) * ~is_relative)
    resolved = timestamps.copy()
    resolved[timed_indices] = raw_times[base_indices] + elapsed - elapsed[base_indices]
    return resolved
