"""Tests for the GPX and FIT decoders. All input files, valid or corrupt, are synthetic."""

import struct
import tracemalloc
from io import BytesIO

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cairnway.sources import gpx as gpx_reader
from cairnway.sources.decoded import BadRecording, build_fixes_array
from cairnway.sources.fit import FIT_EPOCH, crc16, read_fit
from cairnway.sources.gpx import read_gpx
from tests.builders import (
    make_fit_definition,
    make_fit_file,
    gpx,
    make_simple_fit,
    trk,
    trkpt,
)


def extract_fixes(chunks, *fields):
    fixes = build_fixes_array([chunk.fixes for chunk in chunks]).flatten().to_pylist()
    return [tuple(fix[name] for name in fields) for fix in fixes]


@pytest.mark.parametrize("feed_bytes", [1, 50, 2**16])
def test_read_gpx_preserves_text_and_ignores_unrelated_elements(
    monkeypatch, feed_bytes
):
    monkeypatch.setattr(gpx_reader, "FEED_BYTES", feed_bytes)
    document = """﻿<?xml version="1.0"?><g:gpx xmlns:g="urn:a" xmlns:x="urn:b">
        <g:name>file</g:name><g:wpt lat="x" lon="y"/><g:rte><g:rtept lat="1" lon="1"/></g:rte>
        <g:trk/>
        <g:trk><g:name> A &amp; <![CDATA[<b>]]><!-- gone --> é </g:name><g:type></g:type>
          <g:trkseg/>
          <g:trkseg><g:trkpt lon='-2e0' lat=' 1.5'><g:ele>NaN</g:ele><g:name>point</g:name>
            <g:extensions><x:time>no</x:time><x:ele>9</x:ele></g:extensions></g:trkpt>
            <g:trkpt lat="0" lon="0"><g:time> soon </g:time><x:ele> -3 </x:ele><g:ele>4</g:ele></g:trkpt>
            <g:extensions><g:trkpt/></g:extensions></g:trkseg><g:desc>late</g:desc><g:name>second</g:name>
        </g:trk></g:gpx>"""
    chunks = list(read_gpx(BytesIO(document.encode())))
    assert all(
        chunk[:3] == (1, 1, {"name": " A & <b> é ", "type": None, "desc": "late"})
        for chunk in chunks
    )
    assert extract_fixes(chunks, "lat", "lon", "ele_text", "time_text") == [
        (1.5, -2, "NaN", None),
        (0, 0, " -3 ", " soon "),
    ]


def test_read_gpx_uses_bounded_memory():
    stream = BytesIO(gpx(trk(trkpt(0, ele=5) * 50_000)))
    tracemalloc.start()
    try:
        assert sum(len(chunk.fixes["lat"]) for chunk in read_gpx(stream)) == 50_000
        assert tracemalloc.get_traced_memory()[1] < 3 * 2**20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"\xff\xd8 a picture",
        gpx(trk(trkpt(0)))[:-3],
        gpx(trk(trkpt(0))) + b"<gpx/>",
        gpx(trk(trkpt(0)), root="kml"),
        gpx(trk(trkpt(0) + '<trkpt lta="1" lon="1"/>')),
        gpx(trk('<trkpt lat="nan" lon="1"/>')),
        gpx(trk('<trkpt lat="1_0" lon="1"/>')),
        b'<?xml version="1.0" encoding="nonsense"?><gpx/>',
    ],
)
def test_read_gpx_rejects_invalid_files(content):
    with pytest.raises(BadRecording):
        list(read_gpx(BytesIO(content)))


def test_crc_check_value():
    assert crc16(b"123456789") == 0xBB3D


@pytest.mark.parametrize("header_length", [12, 14])
def test_read_fit_decodes_records(header_length):
    messages = [
        make_fit_definition(0, 20, {253: 4, 3: 1, 0: 4, 1: 4, 2: 2, 78: 4}),
        b"\0" + struct.pack("<IBiiHI", 1000, 99, 2**30, -(2**31), 2600, 3000),
        b"\0" + struct.pack("<IBiiHI", 1001, 99, 0, 0, 2600, 0xFFFFFFFF),
        b"\0" + struct.pack("<IBiiHI", 1002, 99, 0x7FFFFFFF, 0, 2600, 3000),
        b"\0" + struct.pack("<IBiiHI", 0xFFFFFFFF, 99, 0, 0, 0xFFFF, 0xFFFFFFFF),
        # A non-record message produces no point, but it advances the reference timestamp.
        make_fit_definition(0, 21, {253: 4, 0: 4, 1: 4}),
        b"\0" + struct.pack("<Iii", 1022, 5, 5),
        make_fit_definition(1, 20, {0: 4, 1: 4}, big_endian=True, developer_bytes=3),
        *(
            bytes([0x80 | 1 << 5 | low_bits]) + struct.pack(">ii3x", 2**29, 0)
            for low_bits in (30, 2, 1)
        ),
    ]
    fixes = extract_fixes(
        read_fit(BytesIO(make_fit_file(b"".join(messages), header_length))),
        "lat",
        "lon",
        "ele",
        "unix_seconds",
    )
    assert [fix[:3] for fix in fixes[:4]] == [
        (90, -180, 100),
        (0, 0, 20),
        (0, 0, None),
        (45, 0, None),
    ]
    assert [fix[3] and fix[3] - FIT_EPOCH for fix in fixes] == [
        1000,
        1001,
        None,
        1022,
        1026,
        1057,
    ]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"", "no FIT header"),
        (make_simple_fit(1).replace(b".FIT", b".FAT"), "no FIT header"),
        (make_simple_fit(1)[:-1], "length"),
        (make_simple_fit(1) + b"\0", "length"),
        (make_simple_fit(1)[:-4] + b"\x55" + make_simple_fit(1)[-3:], "checksum"),
        (make_fit_file(b"\x03"), "no definition"),
        (make_fit_file(make_fit_definition(0, 20, {0: 4})[:-1]), "cut off"),
        (make_fit_file(make_fit_definition(0, 20, {0: 4}) + b"\0\1\2"), "cut off"),
    ],
)
def test_read_fit_rejects_invalid_files(content, reason):
    with pytest.raises(BadRecording, match=reason):
        list(read_fit(BytesIO(content)))


@settings(max_examples=300, derandomize=True, database=None, deadline=None)
@given(st.binary(max_size=60))
def test_arbitrary_fit_data_is_read_or_rejected_but_never_crashes(data):
    try:
        assert (
            len(
                list(
                    read_fit(
                        BytesIO(
                            make_fit_file(
                                make_fit_definition(0, 20, {0: 4, 1: 4}) + data
                            )
                        )
                    )
                )
            )
            <= 1
        )
    except BadRecording as exc:
        assert "message" in str(exc)
