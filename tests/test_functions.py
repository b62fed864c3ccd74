import hashlib
import math
import struct
import uuid
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from cairnway.functions.geodesy import geodesic_m, haversine_m
from cairnway.functions.geometry import line_wkb, pack_vertices, point_wkb
from cairnway.functions.identity import (
    TRACK_NAMESPACE,
    multiset_fingerprint,
    track_uid,
    track_uuid5,
)
from cairnway.functions.numbers import cell_index, round_half_away
from cairnway.functions.times import (
    format_iso_time,
    parse_time,
    utc_date,
    format_utc_time,
)


def evaluate(spark, schema, rows, *expressions):
    table = (
        spark.createDataFrame(rows, schema)
        .select(*(e.alias(f"c{i}") for i, e in enumerate(expressions)))
        .toArrow()
    )
    return [values.to_pylist() for values in table.columns]


ENDPOINTS_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"

# The nearly antipodal cases are worked examples from the literature on geodesics.
GEODESIC_DISTANCES = {
    (0.0, 0.0, 0.0, 1.0): 111_319.4908,
    (0.0, 0.0, 1.0, 0.0): 110_574.3886,
    (40.0, -3.7, 40.0, -3.7): 0,
    (40.0, -3.7, 40.00019, -3.69987): 23.8391,
    (0.0, 179.9999, 0.0, -179.9999): 22.2639,
    (90.0, 10.0, 90.0, -100.0): 0,
    (90.0, 0.0, -90.0, 0.0): 20_003_931.4586,
    (0.0, 0.0, 0.0, 180.0): 20_003_931.4586,
    (0.0, 0.0, 0.5, 179.5): 19_936_288.579,
    (0.0, 0.0, 0.5, 179.7): 19_944_127.421,
    (-30.0, 0.0, 29.9, 179.8): 19_989_832.8276,
}


def test_geodesic_distances(spark):
    rows_with_nulls = [(1.0, None, 50.0, 2.0), (None, 1.0, 2.0, 1.0)]
    (metres,) = evaluate(
        spark,
        ENDPOINTS_SCHEMA,
        [*rows_with_nulls, *GEODESIC_DISTANCES],
        geodesic_m("lat1", "lon1", "lat2", "lon2"),
    )
    assert metres[:2] == [None, None]
    assert metres[2:] == pytest.approx(
        list(GEODESIC_DISTANCES.values()), rel=1e-9, abs=1e-4
    )


def test_closed_form_geodesic_matches_iterative_solution_at_threshold(spark):
    endpoints = [
        (lat, 0.0, lat + 0.4, lon)
        for lat in (-80.0, 0.0, 45.0, 89.0)
        for lon in (0.5, 0.5 + 1e-13)
    ]
    (metres,) = evaluate(
        spark, ENDPOINTS_SCHEMA, endpoints, geodesic_m("lat1", "lon1", "lat2", "lon2")
    )
    assert metres[0::2] == pytest.approx(metres[1::2], rel=1e-9)


def test_haversine_distances(spark):
    endpoints = [
        (0.0, 0.0, 1.0, 0.0),
        (10.0, 20.0, -10.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
        (5.0, None, 5.0, 5.0),
    ]
    (metres,) = evaluate(
        spark, ENDPOINTS_SCHEMA, endpoints, haversine_m("lat1", "lon1", "lat2", "lon2")
    )
    assert metres == pytest.approx([111_194.9266, math.pi * 6_371_000, 0, None])


def test_track_ids_match_standard_library(spark):
    rows = [("GPX", f"día {i}.gpx", f" a::{i}", i) for i in range(80)] + [
        ("FIT", "a.fit", None, None)
    ]
    schema = "source string, source_file string, track_name string, track_fid int"
    md5_ids, uuid5_ids = evaluate(spark, schema, rows, track_uid(), track_uuid5())
    for (source, file, name, fid), md5_id, uuid5_id in zip(
        rows, md5_ids, uuid5_ids, strict=True
    ):
        digest = hashlib.md5(f"{source}::{file}::{name or ''}::{fid or 0}".encode())
        assert md5_id == str(uuid.UUID(digest.hexdigest()))
        assert uuid5_id == str(
            uuid.uuid5(
                TRACK_NAMESPACE, f"{source}::{file}::{'nan' if fid is None else fid}"
            )
        )


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    groups = {"a": [1, 2, 2], "b": [2, 1, 2], "c": [1, 1, 2], "d": [1], "e": [0, 2, 3]}
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, v long",
    )
    fingerprints = dict(df.groupBy("name").agg(multiset_fingerprint("v")).collect())
    assert fingerprints["a"] == fingerprints["b"]
    assert len(set(fingerprints.values())) == 4


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    values = [1.005, -1.005, 2.675 - 5e-10, 2.675 - 5e-9, -0.001, None]
    (result,) = evaluate(
        spark, "v double", [(value,) for value in values], round_half_away("v", 2)
    )
    assert result == [1.01, -1.01, 2.68, 2.67, 0.0, None]
    assert math.copysign(1, result[4]) == 1


def test_cell_index_breaks_ties_by_rounding_mode(spark):
    rows = [(value,) for value in (0.5, 1.5, 2.5, -2.5, math.nextafter(0.5, 0), None)]
    half_away, half_even = evaluate(
        spark, "v double", rows, cell_index("v", 1), cell_index("v", 1, half_even=True)
    )
    assert half_away == [1, 2, 3, -3, 0, None]
    assert half_even == [0, 2, 2, -2, 0, None]


def test_timestamps_are_parsed_and_formatted_in_utc(spark):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    texts = [
        "2021-03-14 02:30:00.1234567",
        "2021-03-14T00:30:00+02:00",
        "2021-02-29 00:00:00",
        "2021",
        "x",
        None,
    ]
    ts_expr = "timestamp_micros(1615689000123456)"
    parsed, *formatted = evaluate(
        spark,
        "t string",
        [(text,) for text in texts],
        parse_time("t"),
        format_utc_time(ts_expr),
        format_iso_time(ts_expr),
        utc_date(ts_expr),
    )
    assert parsed[:2] == [
        datetime(2021, 3, 14, 2, 30, 0, 123456, UTC),
        datetime(2021, 3, 13, 22, 30, tzinfo=UTC),
    ]
    assert parsed[2:] == [None] * 4
    assert [col[0] for col in formatted] == [
        "2021-03-14 02:30:00",
        "2021-03-14T02:30:00.123456Z",
        date(2021, 3, 14),
    ]


def test_wkb_points(spark):
    (points,) = evaluate(
        spark,
        "lon double, lat double",
        [(2.0, -1.5), (None, 1.0), (0.0, 0.0)],
        point_wkb(),
    )
    assert points == [
        struct.pack("<BIdd", 1, 1, 2, -1.5),
        None,
        struct.pack("<BIdd", 1, 1, 0, 0),
    ]


def test_wkb_lines(spark):
    lines = [[(float(i), -float(i)) for i in range(count)] for count in (0, 1, 2, 300)]
    df = spark.createDataFrame(
        [(line,) for line in lines], "v array<struct<lon: double, lat: double>>"
    )
    result = (
        df.withColumn("packed", pack_vertices(F.col("v")))
        .select(line_wkb("packed"))
        .toArrow()[0]
        .to_pylist()
    )
    expected = [
        struct.pack("<BII", 1, 2, len(line))
        + b"".join(struct.pack("<dd", *v) for v in line)
        for line in lines
    ]
    assert result == [None, None, *expected[2:]]
