"""Tests that incremental folder scans match a full load after any file change. The corrupt files are synthetic."""

import os
import threading
from datetime import timedelta
from pathlib import Path

import pytest

from cairnway.plans import folder_watch
from cairnway.plans.folder_watch import scan_folder, watch_folder
from cairnway.plans.ingest import files_to_tracks
from cairnway.sources.folders import RecordingFolder
from cairnway.sources.warehouse import Table
from tests.builders import (
    at,
    column,
    collect_rows,
    seconds_since_start,
    make_simple_fit,
    make_simple_gpx,
    write_tree,
)
from tests.compare import assert_same_rows


@pytest.fixture
def root(tmp_path):
    (tmp_path / "watched é").mkdir()
    return tmp_path / "watched é"


@pytest.fixture
def folder(spark, root):
    return RecordingFolder(spark, str(root))


def collect_changes(changes_df):
    return [
        (row["path"], row["change_type"], row["points"])
        for row in collect_rows(changes_df, "scan_no", "path")
    ]


def collect_trips(warehouse):
    rows = collect_rows(warehouse.read("watched_trips"), "archive_id", "start_time")
    return [(seconds_since_start(row["start_time"]), row["points"]) for row in rows]


def test_trips_match_full_load_after_edits_moves_and_deletions(
    root, folder, warehouse, limit_part_rows
):
    limit_part_rows(4)
    initial_files = {
        "1/_long.gpx": make_simple_gpx(0, 50, 100),
        "1/excerpt.fit": make_simple_fit(10, 20),
        "1/a/b/c/ride.gpx": make_simple_gpx(500, 510),
        "1/edited.gpx": make_simple_gpx(700, 701),
        "2/.sync/spoilt.GPX": make_simple_gpx(0, 1),
        "2/mended.gpx": b"<gpx",
        "2/notes.txt": b"hello",
    }
    write_tree(root, initial_files)
    assert {
        change[1] for change in collect_changes(scan_folder(folder, warehouse))
    } == {"added"}
    assert collect_trips(warehouse) == [(0, 3), (500, 2), (700, 2), (0, 2)]

    (root / "1/_long.gpx").unlink()
    (root / "1/a/b/c/ride.gpx").rename(root / "1/ride.gpx")
    write_tree(root / "1", {"edited.gpx": make_simple_gpx(800, 801)})
    write_tree(
        root / "2", {".sync/spoilt.GPX": b"", "mended.gpx": make_simple_gpx(5, 6)}
    )
    os.utime(root / "1/edited.gpx", (at(0).timestamp(),) * 2)
    assert collect_changes(changes_df := scan_folder(folder, warehouse)) == [
        (".sync/spoilt.GPX", "modified", 0),
        ("_long.gpx", "deleted", None),
        ("a/b/c/ride.gpx", "deleted", None),
        ("edited.gpx", "modified", 2),
        ("mended.gpx", "modified", 2),
        ("ride.gpx", "added", 2),
    ]
    assert column(changes_df, "modified_at", "path")[1:4] == [None, None, at(0)]
    assert collect_trips(warehouse) == [(10, 2), (500, 2), (800, 2), (5, 2)]
    assert_same_rows(
        warehouse.read("watched_trips"), files_to_tracks(folder, warehouse)
    )
    assert_same_rows(
        *(
            warehouse.read(name).select("path", "reason")
            for name in ("watched_quarantine", "quarantine")
        )
    )


def test_scan_skips_unchanged_files_and_writes_nothing(root, folder, warehouse):
    assert (
        collect_changes(scan_folder(folder, warehouse)),
        collect_trips(warehouse),
    ) == ([], [])
    write_tree(root, {"1/a.gpx": make_simple_gpx(0, 1)})
    scan_folder(folder, warehouse)
    paths_before = set(Path(warehouse.root).rglob("*"))
    file_stat = (root / "1/a.gpx").stat()
    (root / "1/a.gpx").write_bytes(b"?" * file_stat.st_size)
    os.utime(root / "1/a.gpx", ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert collect_changes(scan_folder(folder, warehouse)) == []
    assert (set(Path(warehouse.root).rglob("*")), collect_trips(warehouse)) == (
        paths_before,
        [(0, 2)],
    )

    root.rename(root.with_name("unmounted"))
    with pytest.raises(FileNotFoundError):
        scan_folder(folder, warehouse)


def test_scan_interrupted_before_each_commit_applies_changes_exactly_once(
    root, folder, warehouse, monkeypatch
):
    write_tree(root, {"1/short.gpx": make_simple_gpx(10, 20)})
    scan_folder(folder, warehouse)
    write_tree(root, {"1/long.gpx": make_simple_gpx(0, 30, 60)})
    publish = Table._publish
    failpoints = [
        "batch",
        "trips",
        "spans",
        "points",
        "versions",
        "quarantine",
        "changes",
    ]

    def interrupt_once_per_table(table, commit):
        if failpoints and table._uri.endswith(failpoints[0]):
            failpoints.pop(0)
            raise KeyboardInterrupt
        publish(table, commit)

    monkeypatch.setattr(Table, "_publish", interrupt_once_per_table)
    while failpoints:
        if failpoints[0] == "points":
            (root / "1/long.gpx").unlink()
        with pytest.raises(KeyboardInterrupt):
            scan_folder(folder, warehouse)
    scan_folder(folder, warehouse)
    expected = [
        ("short.gpx", "added", 2),
        ("long.gpx", "added", 3),
        ("long.gpx", "deleted", None),
    ]
    assert (
        collect_changes(warehouse.read("watched_changes")),
        collect_trips(warehouse),
    ) == (expected, [(10, 2)])
    assert column(warehouse.read("watched_points"), "path") == ["short.gpx"] * 2


def test_file_missing_during_decode_is_retried_once_restored(
    root, folder, warehouse, monkeypatch
):
    write_tree(root, {"1/a.gpx": make_simple_gpx(0, 1)})
    with monkeypatch.context() as patch:
        decode = RecordingFolder.decode
        patch.setattr(
            RecordingFolder,
            "decode",
            lambda *args: (root / "1/a.gpx").rename(root / "a") and decode(*args),
        )
        assert collect_changes(scan_folder(folder, warehouse, with_trips=False)) == [
            ("a.gpx", "added", 0)
        ]
    (root / "a").rename(root / "1/a.gpx")
    assert (
        collect_changes(scan_folder(folder, warehouse)),
        collect_trips(warehouse),
    ) == ([("a.gpx", "modified", 2)], [(0, 2)])


def test_watch_folder_polls_until_stopped(folder, warehouse, monkeypatch):
    stop_event, scan_calls = threading.Event(), []

    def fake_scan(*args):
        scan_calls.append(args)
        if len(scan_calls) == 3:
            stop_event.set()

    monkeypatch.setattr(folder_watch, "scan_folder", fake_scan)
    watch_folder(folder, warehouse, timedelta(milliseconds=1), stop_event)
    assert scan_calls == [(folder, warehouse)] * 3
