"""Incremental updates produce correct tables despite out-of-order batches and interrupted runs."""

import pytest

from cairnway import schemas
from cairnway.plans import file_updates
from cairnway.session import setting_held
from cairnway.sources.keyed import KeyedTable
from tests.builders import (
    at,
    frame,
    points,
    collect_rows,
    seconds_since_start,
    make_simple_gpx,
    make_track,
)
from tests.event_log import recorded

SECONDS_PER_YEAR = 365 * 86_400


def make_file_versions_df(spark, *changes):
    rows = [
        {
            "change_id": i,
            "archive_id": 1,
            "path": path,
            "changed_at": at(time),
            "is_deleted": not data,
            "content": data,
        }
        for i, path, time, data in changes
    ]
    return file_updates.notifications_to_versions(
        frame(spark, rows, schemas.FILE_CHANGES_SCHEMA)
    )


def make_arrival_df(spark, point_id, received_s, event_s, **columns):
    rows = make_track(
        "a",
        [event_s],
        point_id=point_id,
        arrival_id=received_s,
        received_at=at(received_s),
        **columns,
    )
    return frame(spark, rows * 2, schemas.ARRIVALS_SCHEMA)


def test_stale_notifications_are_ignored_and_interrupted_batch_can_be_replayed(
    spark, warehouse, monkeypatch
):
    file_rows = [
        {
            "file_id": i,
            "archive_id": 1,
            "path": f"{name}.gpx",
            "modified_at": at(100),
            "content": make_simple_gpx(1, 2),
        }
        for i, name in enumerate(["deleted", "rewritten", "spoilt", "tied"])
    ]
    files_df = frame(spark, file_rows, schemas.RECORDING_FILES_SCHEMA)
    file_updates.apply_file_versions(
        file_updates.files_to_versions(files_df), warehouse
    )
    unchanged_rows = collect_rows(
        warehouse.read("file_points").where("path = 'tied.gpx'"), "point_id"
    )
    changes_df = make_file_versions_df(
        spark,
        (1, "deleted.gpx", 300, None),
        (2, "rewritten.gpx", 300, make_simple_gpx(7)),
        (3, "spoilt.gpx", 300, b"made-up junk"),
        (4, "tied.gpx", 100, None),
    )
    original_merge = KeyedTable.merge

    def interrupt_before_ledger_merge(table, rows, *args, **kwargs):
        if "problem" in rows.columns:
            raise KeyboardInterrupt
        original_merge(table, rows, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "merge", interrupt_before_ledger_merge)
        file_updates.apply_file_versions(changes_df, warehouse)
    file_updates.apply_file_versions(changes_df, warehouse)
    file_updates.apply_file_versions(
        make_file_versions_df(spark, (9, "deleted.gpx", 200, make_simple_gpx(5))),
        warehouse,
    )

    actual = [
        (row["path"], seconds_since_start(row["time"]))
        for row in collect_rows(warehouse.read("file_points"), "path", "time")
    ]
    assert actual == [("rewritten.gpx", 7), ("tied.gpx", 1), ("tied.gpx", 2)]
    assert [
        row["path"]
        for row in collect_rows(file_updates.get_quarantined_files(warehouse))
    ] == ["spoilt.gpx"]
    sorted_rows = collect_rows(warehouse.read("file_points"), "point_id")
    assert sorted_rows[:2] == unchanged_rows
    assert [(row["point_no"], len(row["geometry"])) for row in sorted_rows] == [
        (0, 21),
        (1, 21),
        (0, 21),
    ]
    assert len({row["point_id"] for row in sorted_rows}) == 3


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so that small test tables are joined like large ones."""
    with setting_held(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_file_update_does_not_shuffle_points_from_other_files(
    spark, warehouse, tmp_path, as_if_large
):
    initial_df = make_file_versions_df(
        spark,
        (1, "long.gpx", 1, make_simple_gpx(*range(3000))),
        (2, "short.gpx", 1, make_simple_gpx(9000, 9001)),
    )
    file_updates.apply_file_versions(initial_df, warehouse, with_trips=True)
    with recorded(spark, tmp_path) as metrics:
        file_updates.apply_file_versions(
            make_file_versions_df(
                spark, (3, "short.gpx", 2, make_simple_gpx(9000, 9001, 9002))
            ),
            warehouse,
        )
    assert sorted(
        row["points"] for row in collect_rows(warehouse.read("file_trips"))
    ) == [3, 3000]
    assert metrics.shuffled + metrics.written < 1000


def test_file_is_deleted_by_path_without_shuffling_its_points(
    spark, warehouse, tmp_path, as_if_large
):
    initial_df = make_file_versions_df(
        spark,
        (1, "long.gpx", 1, make_simple_gpx(*range(3000))),
        (2, "excerpt.gpx", 1, make_simple_gpx(5, 6)),
    )
    file_updates.apply_file_versions(initial_df, warehouse, with_trips=True)
    with recorded(spark, tmp_path) as metrics:
        file_updates.apply_file_versions(
            make_file_versions_df(spark, (3, "long.gpx", 2, None)), warehouse
        )
    assert [row["points"] for row in collect_rows(warehouse.read("file_trips"))] == [2]
    assert (warehouse.read("file_points").count(), metrics.shuffled < 1000) == (2, True)
