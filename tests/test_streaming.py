"""Streaming job tests. Each delivery restarts the query, so the tests also cover resuming from a checkpoint."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from cairnway import schemas
from cairnway.plans.ingest import ingest
from cairnway.sources.folders import RecordingFolder
from cairnway.sources.keyed import KeyedTable
from cairnway.streaming.fixes import (
    keep_first_fixes,
    monitor_quality,
    repair_elevations,
)
from cairnway.streaming.lateness import separate_late_fixes
from cairnway.streaming.recordings import load_recordings
from cairnway.streaming.runner import backfill
from cairnway.streaming.tracks import maintain_sessions, raise_speed_alerts
from tests.builders import (
    METRES_PER_DEGREE,
    at,
    column,
    frame,
    collect_rows,
    seconds_since_start,
    make_simple_fit,
    make_simple_gpx,
    make_track,
    write_tree,
)
from tests.compare import assert_same_rows


def make_fix(arrival_id, event_offset_s, received=0, metres=0):
    lat = 40 + metres / METRES_PER_DEGREE
    return make_track(
        "live",
        [event_offset_s],
        arrival_id=arrival_id,
        point_id=arrival_id,
        received_at=at(received),
        lat=lat,
    )[0]


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    def run_job(job, *fixes):
        batch_df = frame(spark, list(fixes), schemas.ARRIVALS_SCHEMA)
        backfill(
            [batch_df],
            str(tmp_path / "inbox"),
            lambda arrivals_df: job(arrivals_df, warehouse),
        )

    return run_job


def collect_arrival_ids(warehouse, table_name):
    return column(warehouse.read(table_name), "arrival_id", "arrival_id")


def test_deduplication_keeps_earliest_received_fix_across_batches(deliver, warehouse):
    deliver(keep_first_fixes, make_fix(1, 0, received=50), make_fix(2, None))
    deliver(
        keep_first_fixes,
        make_fix(4, 0, received=10),
        make_fix(3, 0, received=10),
        make_fix(1, 0, received=50),
    )
    deliver(keep_first_fixes, make_fix(0, 0, received=11))
    assert collect_arrival_ids(warehouse, "first_fixes") == [3]
    assert not os.path.exists(warehouse.path("_streams/first_fixes/state"))


def test_late_fix_merges_two_sessions(deliver, warehouse):
    def collect_sessions():
        rows = collect_rows(warehouse.read("trip_sessions"), "start_time")
        return [
            (
                seconds_since_start(row["start_time"]),
                seconds_since_start(row["end_time"]),
                row["points"],
            )
            for row in rows
        ]

    deliver(maintain_sessions, make_fix(1, 0), make_fix(2, 7200), make_fix(3, 9e8))
    assert collect_sessions() == [(0, 0, 1), (7200, 7200, 1), (9e8, 9e8, 1)]
    deliver(maintain_sessions, make_fix(4, 3600), make_fix(5, 0))
    assert collect_sessions() == [(0, 7200, 3), (9e8, 9e8, 1)]


def test_late_fix_retracts_stale_alert_and_raises_new_alert(deliver, warehouse):
    deliver(
        raise_speed_alerts,
        make_fix(1, 0),
        make_fix(2, 10, metres=1000),
        make_fix(3, 20, metres=1010),
        make_fix(4, 21, metres=5000),
    )
    assert collect_arrival_ids(warehouse, "speed_alerts") == [2, 4]
    deliver(raise_speed_alerts, make_fix(5, 5, metres=990))
    assert collect_arrival_ids(warehouse, "speed_alerts") == [4, 5]


def test_receipt_time_can_span_batches_and_partial_commit_creates_no_duplicates(
    deliver, warehouse, monkeypatch
):
    original_merge = KeyedTable.merge

    def fail_on_watermark_merge(table, df, *args, **kwargs):
        if "newest_so_far" in df.columns:
            raise OSError("the executor is gone")
        original_merge(table, df, *args, **kwargs)

    deliver(
        separate_late_fixes,
        make_fix(1, 10_000, received=1),
        make_fix(2, 90_000, received=2),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", fail_on_watermark_merge)
        deliver(
            separate_late_fixes,
            make_fix(3, 6400, received=2),
            make_fix(4, 6399, received=2),
            make_fix(5, None, received=2),
        )
    deliver(
        separate_late_fixes,
        make_fix(6, 20_000, received=3),
        make_fix(4, 6399, received=2),
    )

    late_rows = collect_rows(warehouse.read("late_fixes"), "arrival_id")
    assert [(row["arrival_id"], row["behind_s"]) for row in late_rows] == [
        (4, 3601),
        (6, 70_000),
    ]
    assert collect_arrival_ids(warehouse, "timely_fixes") == [1, 2, 3, 5]


def test_hourly_counts_accumulate_across_batches_and_ignore_duplicates(
    deliver, warehouse
):
    duplicated_fix = make_fix(1, -5, received=0) | {"ele": 4000.0}
    deliver(
        monitor_quality,
        duplicated_fix,
        duplicated_fix,
        make_fix(2, None, received=3600) | {"ele": -0.5, "lon": None},
    )
    deliver(
        monitor_quality,
        duplicated_fix,
        make_fix(3, 9000, received=3599.9),
        make_fix(4, 10, received=1) | {"ele": 4001.0},
    )
    hourly_metrics = [
        tuple(row.values())
        for row in collect_rows(warehouse.read("hourly_quality"), "hour_start")
    ]
    assert hourly_metrics == [
        (at(0), "GPX", 3, 0, 0, 1, 1, 5),
        (at(3600), "GPX", 1, 1, 1, 0, 1, None),
    ]


def test_elevation_repair_uses_grid_then_falls_back_to_terrain(
    spark, deliver, warehouse
):
    grid_table = KeyedTable(warehouse, "grid", schemas.CELL_KEY)
    grid_table.start(
        spark.sql("SELECT 400000L AS lat_cell, 30000L AS lon_cell, 12.5D AS ele_mean")
    )
    terrain_df = spark.sql("SELECT 20000L AS lat_cell, 1500L AS lon_cell, -3D AS ele")

    def run_repair(arrivals_df, target_warehouse):
        return repair_elevations(arrivals_df, grid_table, terrain_df, target_warehouse)

    deliver(
        run_repair,
        make_fix(1, 0) | {"ele": 0.0},
        make_fix(2, None) | {"ele": 4000.5},
        make_fix(3, 0, metres=50),
    )
    deliver(
        run_repair,
        make_fix(3, 0, metres=50),
        make_fix(4, 0, metres=500),
        make_fix(5, 0) | {"ele": -1.0, "lon": None},
    )
    repaired = [
        (row["ele"], row["method"])
        for row in collect_rows(warehouse.read("repaired_fixes"), "arrival_id")
    ]
    assert repaired == [
        (0, "kept"),
        (12.5, "grid"),
        (-3, "terrain"),
        (None, "none"),
        (None, "none"),
    ]


def test_watched_folder_loads_each_file_once_and_matches_batch_ingest(
    spark, tmp_path, warehouse
):
    root = tmp_path / "watched é"
    folder = RecordingFolder(spark, write_tree(root, {"1/notes.txt": b"hello"}))
    load_recordings(folder, warehouse)
    assert warehouse.read("streamed_points").isEmpty()
    write_tree(
        root,
        {
            "1/a b/x[1].gpx": make_simple_gpx(1, 2),
            "1/_ride.gpx": make_simple_gpx(3),
            "3/.sync/c.gpx": make_simple_gpx(4),
        },
    )
    load_recordings(folder, warehouse)
    initial_rows = collect_rows(warehouse.read("streamed_points"), "point_id")
    # The two corrupt files are synthetic test data.
    write_tree(
        root,
        {
            "1/_old/x[1].gpx": make_simple_gpx(1),
            "2/old.FIT": make_simple_fit(1),
            "2/bad.gpx": b"<",
            "2/0.gpx": b"",
        },
    )
    os.utime(root / "2/old.FIT", (1e9, 1e9))
    for _ in range(2):
        load_recordings(folder, warehouse)

    final_rows = collect_rows(warehouse.read("streamed_points"), "point_id")
    assert (final_rows[:4], len({row["point_id"] for row in final_rows})) == (
        initial_rows,
        ingest(folder, warehouse),
    )
    for name in ("points", "quarantine"):
        assert_same_rows(
            *(
                warehouse.read(table).drop("point_id", "file_id")
                for table in (f"streamed_{name}", name)
            )
        )


def test_running_stream_picks_up_new_files(spark, tmp_path, warehouse):
    def wait_for_points(expected_count):
        deadline = time.monotonic() + 120
        while not (
            warehouse.table("streamed_points").exists
            and warehouse.read("streamed_points").count() == expected_count
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    folder = RecordingFolder(
        spark,
        write_tree(
            tmp_path / "in",
            {"1/a.gpx": make_simple_gpx(1), "1/b.part": make_simple_gpx(2)},
        ),
    )
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(load_recordings, folder, warehouse, "1 second")
        try:
            wait_for_points(1)
            (tmp_path / "in/1/b.part").rename(tmp_path / "in/1/b.gpx")
            wait_for_points(2)
        finally:
            for query in spark.streams.active:
                query.stop()
