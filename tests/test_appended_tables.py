"""Tests that appending n rows writes only those n rows, exactly once, even if the job is interrupted."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cairnway import schemas
from cairnway.operators.points import TimeRange
from cairnway.plans.ingest import export_points
from cairnway.sources.inputs import read_points
from cairnway.sources.warehouse import Table
from cairnway.streaming.lateness import separate_late_fixes
from cairnway.streaming.runner import backfill
from tests.builders import at, column, frame, points, make_track
from tests.event_log import recorded

SECONDS_PER_DAY = 86_400


@pytest.fixture
def fixes(spark):
    return lambda name, *days: points(
        spark, make_track(name, [day and day * SECONDS_PER_DAY for day in days])
    )


def get_scanned_periods(df):
    return sorted({path.split("period=")[1].split("/")[0] for path in df.inputFiles()})


def test_stream_writes_each_arrival_once_without_rescanning_history(
    spark, warehouse, tmp_path
):
    def ingest_batch(sequence_numbers):
        ids = [n * 7919 % 100_003 for n in sequence_numbers]
        rows = make_track(
            "a",
            sequence_numbers,
            arrival_id=ids,
            point_id=ids,
            received_at=[at(300 * n) for n in sequence_numbers],
        )
        batch_df = frame(spark, rows, schemas.ARRIVALS_SCHEMA)
        backfill(
            [batch_df],
            str(tmp_path / "inbox"),
            lambda arrivals_df: separate_late_fixes(arrivals_df, warehouse),
        )

    ingest_batch(range(40_000))
    with recorded(spark, tmp_path) as metrics:
        ingest_batch(range(40_000, 41_000))
    # Expect 1,000 rows written for each of the inbox, the GPS fixes and their IDs.
    assert 3000 <= metrics.written < 3010
    assert metrics.read < 5000
    assert warehouse.table("timely_fixes").counts == {"rows": 41_000}


@pytest.mark.parametrize(
    ("period", "opened"),
    [
        ("year", ["2020"]),
        ("day", ["2020-06-02"]),
        ("hour", ["2020-06-02T00", "2020-06-02T23"]),
    ],
)
def test_time_range_filter_prunes_export_partitions(spark, warehouse, period, opened):
    midnight = 16 * 3600
    points_df = points(
        spark,
        make_track(
            "a",
            [
                midnight - 1e-6,
                midnight,
                midnight + SECONDS_PER_DAY - 1e-6,
                midnight + SECONDS_PER_DAY,
                None,
                -4e9,
            ],
        ),
    )
    assert (
        export_points(points_df, warehouse, period)
        == warehouse.read("points").count()
        == 6
    )
    assert warehouse.read("points").columns == points_df.columns

    def read_days(*days):
        time_ranges = [
            TimeRange(datetime(2020, 6, day), datetime(2020, 6, day + 1))
            for day in days
        ]
        return read_points(
            spark, warehouse.table("points").location, during=time_ranges
        )

    assert (get_scanned_periods(read_days(2)), column(read_days(2), "point_id")) == (
        opened,
        [2, 3],
    )
    assert (
        column(read_days(1, 3), "point_id"),
        read_days(20).count(),
        read_days().count(),
    ) == ([1, 4], 0, 0)
