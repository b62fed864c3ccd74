"""A synthetic dataset with skew on every key that can be skewed, and all kinds of edge-case rows."""

from __future__ import annotations

import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from cairnway import schemas
from tests.builders import make_arrow_table, at, assign_point_ids, make_track


def _make_random_track(
    rng: Random,
    file: str,
    seconds: list,
    lat: float,
    lon: float,
    step_deg: float = 6e-5,
    **columns,
):
    """Generate a random-walk track with null coordinates, null or invalid elevations, and position spikes."""
    fixes = make_track(file, seconds, **columns)
    heading = rng.uniform(0, 6)
    elevation = rng.uniform(5, 900)
    for fix in fixes:
        heading = heading + rng.gauss(0, 0.3)
        elevation = elevation + rng.gauss(0, 0.6)
        if rng.random() > 0.15:
            lat = lat + step_deg * math.cos(heading)
            lon = (lon + step_deg * math.sin(heading) + 180) % 360 - 180
        fix["lat"] = rng.choices(
            [round(lat, 6), None, round(lat + 0.02, 6)], [94, 3, 3]
        )[0]
        fix["lon"] = rng.choices([round(lon, 6), None], [98, 2])[0]
        fix["ele"] = rng.choices(
            [round(elevation, 1), None, -7.5, 4000.0, 4000.5, 0.0], [66, 20, 9, 1, 3, 1]
        )[0]
    return fixes


def _make_random_times(rng: Random, start: float, count: int) -> list:
    seconds = []
    for _ in range(count):
        start += rng.choices(
            [0, 0.25, 1, 2, 320, 2500, 3600, 3601], [6, 5, 65, 19, 2, 1, 1, 1]
        )[0]
        seconds.append(start if rng.random() > 0.02 else None)
    return seconds


def _points(rng: Random) -> list[dict]:
    long_track = _make_random_track(
        rng,
        "long.gpx",
        _make_random_times(rng, 0, 420),
        40,
        3,
        track_type=" Hiking ",
        track_seg_id=0,
    )
    for fix in long_track[:30] + long_track[150:230]:
        fix["ele"] = None
    steady_times = [90_000 + i + 1500 * (i > 70) + 1500 * (i > 170) for i in range(200)]
    original = _make_random_track(
        rng,
        "a.gpx",
        list(range(200_000, 200_080, 2)),
        40,
        3,
        9e-4,
        track_type="driving",
    )
    home_track = _make_random_track(
        rng, "home.gpx", list(range(0, 9000, 60)), 40.00005, 3.00005, 4e-6, archive_id=2
    )
    tracks = [
        long_track,
        home_track,
        original,
        _make_random_track(
            rng,
            "steady.gpx",
            steady_times,
            0.0004,
            179.9995,
            track_type="cycling",
            track_name="a::b é",
        ),
        _make_random_track(
            rng,
            "stuck.fit",
            [-9e8] * 90,
            -33.00005,
            -70,
            source="FIT",
            track_fid=None,
            archive_id=5,
        ),
        _make_random_track(rng, "untimed.gpx", [None] * 4, 40, 3, archive_id=3),
        make_track("no heights.gpx", [5, 6, 7], lat=[40.0, 40.002, 12.0], archive_id=5),
        make_track(
            "pole.gpx",
            [400_000, 400_010],
            lat=[89.99999, 90.0],
            lon=[10.0, -170.0],
            ele=[None, 3.0],
        ),
        make_track("single.gpx", [700_000], ele=-1.0),
        [fix | {"archive_id": 5} for fix in original],
    ]
    tracks += [
        [fix | {"source_file": f"copy {i}.gpx"} for fix in original] for i in range(3)
    ]
    tracks += [
        [fix | {"source_file": f"cut {i}.gpx"} for fix in original[i : i + 24]]
        for i in range(0, 18, 2)
    ]
    tracks += [
        [
            fix | {"source_file": f"thin {i}.gpx"}
            for fix in original[:i] + original[i + 1 :]
        ]
        for i in (5, 9)
    ]
    tracks += [
        make_track(f"twin {i}.gpx", [800_000, 800_001], lat=[41.0, 41.001], ele=9.0)
        for i in range(70)
    ]
    tracks += [
        _make_random_track(
            rng,
            f"other {i}.gpx",
            _make_random_times(rng, rng.randrange(9000), 16),
            40,
            3,
            archive_id=2 + i % 2 * 3,
        )
        for i in range(12)
    ]
    return assign_point_ids(*tracks)


def _make_arrivals(rng: Random, stored_points: list[dict]) -> list[dict]:
    live_track = _make_random_track(
        rng, "live.gpx", _make_random_times(rng, 900_000, 260), 40, 3
    )
    fixes = [fix | {"point_id": 10_000 + i} for i, fix in enumerate(live_track)]
    corrections = [
        {"ele": 77.7},
        {"ele": None},
        {"time": None},
        {"lat": 40.0001},
        {"archive_id": 2},
        {},
    ]
    fixes += [
        fix | rng.choice(corrections)
        for fix in rng.choices(stored_points[::9] + fixes[:20], k=90)
    ]
    arrival_ids = rng.sample(range(1000), len(fixes))
    rows = [
        fix
        | {
            "arrival_id": arrival_id,
            "received_at": at(rng.choice([1e6, 1e6 + 600 * rng.randrange(40)])),
        }
        for fix, arrival_id in zip(fixes, arrival_ids, strict=True)
    ]
    return rows + rng.sample(rows, 25)


_CSV_LINES = [
    None,
    "",
    "   ",
    "track,trackseg,latitude,longitude,altitude,time",
    " track,trackseg,latitude,longitude,altitude,time",
    "a,0,40.5,3,12,2020-06-01 23:59:59.1234567",
    "a,0,40.5,3,12,2020-06-01 23:59:59.1234567",
    "a,x, 4.05e1 , -1e-5 ,n/a, 2020-06-02T01:30:00+02:00 ",
    "a,0,+90,-180,,2020-06-02T00:00:00Z",
    ",0,1,2,NaN,2021-03-14 02:30:00",
    '" <b> & ""c"", 100% + \t",0,"1",2,3,2020-06-01 10:00:00-03:30',
    '"open,0,1,2,3,2020-06-01 10:00:00',
    'a"b,0,1,2,3,2020-06-01 10:00:00',
    "a,0,1,2,3",
    "a,0,1,2,3,2020-06-01 10:00:00,",
    "a,0,90.0001,2,3,2020-06-01 10:00:00",
    "a,0,1d,2,3,never",
    "a,0,Infinity,2,3,2020-06-01 10:00:00",
    "a,0,1,2,3,2021-02-29 10:00:00",
    "a,0,1,2,3,2020-06-01 24:00:00",
    "a,0,1,2,3,2020-06-01",
    "🚲\x01,0,1,2,3,2020-06-01 10:00:00",
    '"' + 'x""' * 20_000 + '",0,1,2,3,2020-06-01 10:00:00',
]


def write_tables(data_dir: Path) -> str:
    rng = Random(7)
    stored_points = _points(rng)
    lines = [
        (name, text) for name in ("día/a.csv", "DÍA/A.csv", "") for text in _CSV_LINES
    ]
    lines += [
        ("long.csv", f"{i % 2},0,{i / 9},2,,2020-06-{1 + i % 3:02d} 10:{i % 50:02d}:00")
        for i in range(200)
    ]
    tables = {
        "gps_points": rng.sample(stored_points, len(stored_points)),
        "point_arrivals": _make_arrivals(rng, stored_points),
        "csv_lines": [
            {"line_id": i, "archive_id": 1, "file_name": name, "line_text": text}
            for i, (name, text) in enumerate(lines)
        ],
        "terrain_cells": [
            {"lat_cell": 20_000, "lon_cell": 1500, "ele": -3.125},
            {"lat_cell": 20_001, "lon_cell": 1500, "ele": None},
            {"lat_cell": 19_999, "lon_cell": 1500, "ele": 410.0},
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
