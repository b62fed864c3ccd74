"""Tests for the format and layout of exported files, as read by external tools."""

import csv
import json
from itertools import groupby
from pathlib import Path
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from cairnway import schemas
from cairnway.plans import exchange, timeline
from cairnway.queries import read_gps_points
from cairnway.sources import geoparquet
from cairnway.sources.geoparquet import write_geoparquet
from cairnway.sources.track_csv import HEADER, read_csv_lines, write_track_csv
from tests.builders import frame, points, collect_rows, make_track, write_tree
from tests.event_log import recorded


def list_table_files(warehouse, name, pattern):
    return sorted(
        Path(warehouse.table(name).location.removeprefix("file:")).glob(pattern)
    )


def test_csv_export_has_header_whole_seconds_and_empty_nulls_in_track_order(
    spark, warehouse
):
    points_df = points(
        spark,
        make_track(' b,"1"', [2.9, 1], ele=[None, 0.1 + 0.2]),
        make_track(" a", [5], lat=None),
        make_track("c", [0], archive_id=2),
    )
    warehouse.export(
        "csv", lambda folder: write_track_csv(points_df, folder, "source_file")
    )
    (file,) = list_table_files(warehouse, "csv", "archive_id=1/*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        HEADER.split(","),
        [" a", "0", "", "3.0", "", "2020-06-01 08:00:05"],
        [' b,"1"', "0", "40.0", "3.0", "0.30000000000000004", "2020-06-01 08:00:01"],
        [' b,"1"', "0", "40.0", "3.0", "", "2020-06-01 08:00:02"],
    ]


@pytest.mark.parametrize("split_bytes", [1, 4, 2**24])
def test_reads_all_csv_lines_regardless_of_file_name_or_split_size(
    spark, tmp_path, split_bytes
):
    names = [".sync/c.csv", "_old/b.CSV", "_ride.csv", "a.csv"]
    text = "\ufeffé,1\r\n\r\nlong line\rx\n\nlast".encode()
    root = write_tree(
        tmp_path, dict.fromkeys(names, text) | {"empty.csv": b"", "other.txt": text}
    )
    rows = collect_rows(read_csv_lines(spark, root, 1, split_bytes), "line_id")
    lines = [(row["file_name"], row["line_text"]) for row in rows]
    assert lines == [
        (name, line)
        for name in names
        for line in ("é,1", "", "long line", "x", "", "last")
    ]


def test_gpx_has_one_track_per_label_and_day(spark, warehouse):
    # All lines are synthetic, including the malformed one.
    lines = [
        "a&b,0,1,-1e-5,,2020-06-02 00:00:00.5",
        "a&b,0,2,0,7,2020-06-01 23:59:59",
        "nonsense",
    ]
    rows = [
        {"line_id": i, "archive_id": 4, "file_name": "../x.csv", "line_text": line}
        for i, line in enumerate(lines)
    ]
    exchange.csv_to_daily_gpx(frame(spark, rows, schemas.CSV_LINES_SCHEMA), warehouse)
    (file,) = list_table_files(warehouse, "daily_gpx", "4/*.gpx")
    tracks = [
        (
            trk.findtext("{*}name"),
            trk.findtext("{*}desc"),
            fix.attrib,
            fix.findtext("{*}ele"),
            fix.findtext("{*}time"),
        )
        for trk in ElementTree.parse(file).getroot()
        for fix in trk.iterfind("{*}trkseg/{*}trkpt")
    ]
    assert tracks == [
        (
            "20200601",
            "a&b",
            {"lat": "2.0", "lon": "0.0"},
            "7.0",
            "2020-06-01T23:59:59Z",
        ),
        (
            "20200602",
            "a&b",
            {"lat": "1.0", "lon": "-0.00001"},
            None,
            "2020-06-02T00:00:00.5Z",
        ),
    ]
    assert warehouse.read("csv_quarantine").select("line_text", "status").collect() == [
        ("nonsense", "bad_shape")
    ]


def test_sorted_export_file_name_order_matches_row_order(spark, data_dir, warehouse):
    source_df = read_gps_points(spark, data_dir)
    exchange.export_sorted_points(source_df, warehouse)
    parts = [
        pq.read_table(file)
        for file in list_table_files(warehouse, "sorted_points", "*.parquet")
    ]
    assert len(parts) > 1
    assert [row_no for part in parts for row_no in part["row_no"].to_pylist()] == list(
        range(1, source_df.count() + 1)
    )
    assert all(
        b"geo" in part.schema.metadata
        and set(source_df.columns) <= set(part.schema.names)
        for part in parts
    )


@pytest.mark.parametrize("limit", [2000, 10**6])
def test_stored_timeline_is_sorted_by_time_within_each_archive(
    spark, data_dir, warehouse, limit_task_rows, limit
):
    limit_task_rows(limit)
    timeline.build_fine_timeline(read_gps_points(spark, data_dir), warehouse)
    files = list_table_files(warehouse, "timeline_fine", "*.parquet")
    assert files == list_table_files(warehouse, "timeline_fine", "**/*.parquet")
    assert (len(files) < 15, {len(pq.read_schema(file)) for file in files}) == (
        True,
        {10},
    )
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    runs = [
        [row["time"] for row in run]
        for _, run in groupby(rows, lambda row: row["archive_id"])
    ]
    assert len(runs) == len({row["archive_id"] for row in rows})
    assert all(times == sorted(times) for times in runs)


def test_failed_task_attempt_leaves_no_partial_output(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")
            yield batch

    df = spark.range(0, 100_000, 1, 2).selectExpr("id", "binary(NULL) AS geometry")
    assert (
        write_geoparquet(
            df.mapInArrow(fail_on_first_attempt, df.schema), str(tmp_path), "Point"
        )
        == 100_000
    )
    assert sorted(pq.read_table(tmp_path)["id"].to_pylist()) == list(range(100_000))


def test_empty_geoparquet_is_readable(spark, tmp_path):
    assert write_geoparquet(points(spark), str(tmp_path / "none"), "Point") == 0
    schema = pq.read_table(tmp_path / "none").schema
    assert json.loads(schema.metadata[b"geo"])["primary_column"] in schema.names


def get_row_group_sizes(folder):
    footers = map(pq.read_metadata, sorted(folder.glob("*.parquet")))
    return [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]


def test_large_partition_is_written_in_size_bounded_row_groups(spark, tmp_path):
    df = spark.range(0, 200_000, 1, 1).selectExpr(
        "repeat('x', 300) AS note", "binary(NULL) AS geometry"
    )
    write_geoparquet(df, str(tmp_path / "wide"), "Point")
    row_group_sizes = get_row_group_sizes(tmp_path / "wide")
    assert (sum(row_group_sizes), max(row_group_sizes) * 300 < 20 * 2**20) == (
        200_000,
        True,
    )


def test_small_row_group_is_yielded_before_reading_more_batches():
    batches = (
        pa.record_batch({"id": range(start, start + 40)}) for start in range(0, 240, 40)
    )
    row_groups = geoparquet._iter_row_groups(batches, 50)
    assert [next(row_groups)["id"].to_pylist() for _ in range(2)] == [
        list(range(50)),
        list(range(50, 100)),
    ]
    assert len(list(batches)) == 3
    assert [group["id"].to_pylist() for group in row_groups] == [list(range(100, 120))]


def make_small_archives_df(spark, size):
    point_exprs = (
        "timestamp_seconds(id) AS time",
        "1D AS lat",
        "2D AS lon",
        "3D AS ele",
        "binary(NULL) AS geometry",
    )
    return spark.range(size).selectExpr(
        "id AS point_id", "id DIV 100 AS archive_id", *point_exprs
    )


def test_sort_task_size_is_bounded_with_few_shuffle_partitions(
    spark, warehouse, limit_task_rows, tmp_path
):
    limit_task_rows(20_000)
    with recorded(spark, tmp_path) as metrics:
        exchange.export_sorted_points(make_small_archives_df(spark, 300_000), warehouse)
    parts = [
        pq.read_table(file)["point_id"].to_pylist()
        for file in list_table_files(warehouse, "sorted_points", "*.parquet")
    ]
    assert [point_id for part in parts for point_id in part] == list(range(300_000))
    assert (max(map(len, parts)), metrics.most_in_a_window < 30_000) == (20_000, True)


def test_timeline_task_size_is_bounded_with_few_shuffle_partitions(
    spark, warehouse, limit_task_rows, tmp_path
):
    limit_task_rows(20_000)
    with recorded(spark, tmp_path) as metrics:
        timeline_df = timeline.build_fine_timeline(
            make_small_archives_df(spark, 150_000), warehouse
        )
    assert (
        timeline_df.where("track_id = 1").count(),
        metrics.most_in_a_window < 30_000,
    ) == (150_000, True)
