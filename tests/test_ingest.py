import json
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cairnway import schemas
from cairnway.plans import ingest
from cairnway.queries import files, updates
from cairnway.queries.common_sql import with_geodesic
from cairnway.queries.heights_sql import TRACK_REPAIR
from cairnway.queries.tracks_sql import CLEAN_POINTS, TRIP_LINES
from cairnway.sources import recordings
from cairnway.sources.decoded import BadRecording
from cairnway.sources.folders import RecordingFolder, build_unpack_catalog, unpack_files
from cairnway.sources.recordings import audit_files, decode_files, extract_points
from tests.builders import (
    at,
    frame,
    gpx,
    collect_rows,
    make_simple_fit,
    make_simple_gpx,
    trk,
    trkpt,
    write_tree,
)
from tests.compare import assert_same_rows, run_sql

# The corrupt files are synthetic test data.
FILE_TREE = {
    "1/más/deep er/a.GPX": gpx(
        trk(), trk("", trkpt(0, ele=5) + trkpt(None), trkpt(9), about="<name>n</name>")
    ),
    "1/folder.gpx/.hidden.Fit": make_simple_fit(3, 4),
    "1/a.gpx.bak": make_simple_gpx(1),
    "1/no points.gpx": gpx(),
    "2/cut.gpx": make_simple_gpx(1, 2)[:-9],
    "2/empty.fit": b"",
}


def make_files_df(spark, contents):
    rows = [
        {"file_id": i, "archive_id": 7, "path": path, "content": contents[path]}
        for i, path in enumerate(contents)
    ]
    return frame(spark, rows, schemas.RECORDING_FILES_SCHEMA)


def test_ingest_writes_geoparquet_and_quarantines_invalid_files(
    spark, tmp_path, warehouse
):
    assert (
        ingest.ingest(
            RecordingFolder(spark, write_tree(tmp_path / "in", FILE_TREE)), warehouse
        )
        == 5
    )

    rows = collect_rows(warehouse.read("points"), "point_id")
    id_columns = ("track_fid", "track_seg_id", "track_seg_point_id")
    columns = ("source_file", "point_no", "track_name", *id_columns, "time", "ele")
    assert [tuple(row[name] for name in columns) for row in rows] == [
        (".hidden.Fit", 0, None, None, None, None, at(3), None),
        (".hidden.Fit", 1, None, None, None, None, at(4), None),
        ("a.GPX", 0, "n", 1, 1, 0, at(0), 5),
        ("a.GPX", 1, "n", 1, 1, 1, None, None),
        ("a.GPX", 2, "n", 1, 2, 0, at(9), None),
    ]
    assert rows[2]["geometry"] == struct.pack("<BIdd", 1, 1, 3, 40)
    quarantined = collect_rows(warehouse.read("quarantine"), "path")
    failures = [
        (row["archive_id"], row["path"], row["reason"][:15]) for row in quarantined
    ]
    assert failures == [
        (2, "cut.gpx", "not well-formed"),
        (2, "empty.fit", "there is no FIT"),
    ]
    for file in Path(
        warehouse.table("points").location.removeprefix("file:")
    ).iterdir():
        geometry = json.loads(pq.read_metadata(file).metadata[b"geo"])["columns"][
            "geometry"
        ]
        assert (geometry["encoding"], geometry["crs"]["id"]["code"]) == ("WKB", 4326)


def test_strict_ingest_reports_invalid_file_and_writes_nothing(
    spark, tmp_path, warehouse
):
    with pytest.raises(BadRecording, match="cut.gpx of archive 2"):
        ingest.ingest(
            RecordingFolder(spark, write_tree(tmp_path / "in", FILE_TREE)),
            warehouse,
            strict=True,
        )
    assert not warehouse.table("points").exists


def test_full_paths_distinguish_files_with_same_name(spark, tmp_path, warehouse):
    root = write_tree(
        tmp_path / "in",
        {"1/a/x.gpx": make_simple_gpx(1), "1/b/x.gpx": make_simple_gpx(2)},
    )
    ingest.ingest(RecordingFolder(spark, root), warehouse, full_paths=True)
    assert [
        row["source_file"] for row in collect_rows(warehouse.read("points"), "point_id")
    ] == ["a/x.gpx", "b/x.gpx"]


def test_recordings_are_reingested_only_when_folder_changes(spark, tmp_path, warehouse):
    duplicate_files = {"a.gpx": make_simple_gpx(0, 5), "x/b.fit": make_simple_fit(0, 5)}
    folder = RecordingFolder(
        spark, write_tree(tmp_path / "in", duplicate_files), archive_id=3
    )
    for _ in range(2):
        assert ingest.files_to_tracks(folder, warehouse).count() == 1
        assert warehouse.table("points").head.version == 0
    write_tree(tmp_path / "in", {"c.gpx": make_simple_gpx(50, 60)})
    assert ingest.files_to_tracks(folder, warehouse).count() == 2


def test_unsafe_paths_unpack_inside_root_and_keep_original_names(spark, tmp_path):
    paths = [
        "../../out.gpx",
        "/abs.gpx",
        "_tmp/c:d.gpx",
        "x" * 300 + ".gpx",
        "a//b.gpx",
        "plain é/100% [1].gpx",
    ]
    files_df = make_files_df(spark, dict.fromkeys(paths, make_simple_gpx(1)))
    root = tmp_path / "a" / "root"
    assert unpack_files(files_df, root) == len(paths)
    assert (
        len(list(root.rglob("*.gpx")))
        == len(list(tmp_path.rglob("*.gpx")))
        == len(paths)
    )
    assert (root / "7" / paths[2]).exists() and (root / "7" / paths[-1]).exists()
    listing_df = RecordingFolder(
        spark, root, catalog=build_unpack_catalog(files_df)
    ).listing()
    assert [row["path"] for row in collect_rows(listing_df, "file_no")] == paths


def test_parses_gpx_timestamp_and_elevation_formats(spark):
    times = {
        "2020-06-01T08:00Z": 0,
        "2020-06-01T10:01+02:00": 60,
        "2020-06-01T08:00:00,5Z": 0.5,
        "20200601T080002Z": 2,
        "20200601T070003.25-0100": 3.25,
        "\n 2020-06-01T08:00:04\t": 4,
        "2020-06-01": None,
        "2020-06-31T08:00Z": None,
        "20200601T0860": None,
    }
    elevations = {" 1e2\n": 100, "-.5": -0.5, "5.": 5, "1e25": 1e25} | dict.fromkeys(
        ["1e999", "NaN", "1d", "0x1p3", ""]
    )
    trkpts = map(
        '<trkpt lat="1" lon="2"><time>{}</time><ele>{}</ele></trkpt>'.format,
        times,
        elevations,
    )
    rows = collect_rows(
        extract_points(
            decode_files(make_files_df(spark, {"a.gpx": gpx(trk("".join(trkpts)))}))
        ),
        "point_no",
    )
    assert [row["time"] for row in rows] == list(map(at, times.values()))
    assert [row["ele"] for row in rows] == list(elevations.values())


def test_file_over_buffer_limit_is_numbered_consecutively_or_rejected_if_truncated(
    spark, monkeypatch
):
    monkeypatch.setattr(recordings, "HELD_POINTS", 100)
    large_gpx = gpx(trk(trkpt(0) * 3000, trkpt(1) * 2000)).replace(
        b"</trk>", b"<name>late</name></trk>"
    )
    decoded_df = decode_files(
        make_files_df(spark, {"a.gpx": large_gpx, "b.gpx": large_gpx[:-1]})
    )
    rows = collect_rows(extract_points(decoded_df), "point_no")
    assert {(row["source_file"], row["track_name"]) for row in rows} == {
        ("a.gpx", "late")
    }
    indices = [
        (row["point_no"], row["track_seg_id"], row["track_seg_point_id"])
        for row in rows
    ]
    assert indices == [(point_no, *divmod(point_no, 3000)) for point_no in range(5000)]


def test_audit_reports_status_and_counts_per_file(spark):
    contents = {path[2:]: content for path, content in FILE_TREE.items()} | {
        "other/cut.gpx": make_simple_fit(1)
    }
    audit_rows = collect_rows(audit_files(make_files_df(spark, contents)), "file_id")
    assert [
        (r["file_format"], r["status"], r["points"], r["tracks"], r["same_name_files"])
        for r in audit_rows
    ] == [
        ("GPX", "ok", 3, 1, 1),
        ("FIT", "ok", 2, 1, 1),
        (None, "ignored", 0, 0, 1),
        ("GPX", "empty", 0, 0, 1),
        ("GPX", "bad", 0, 0, 2),
        ("FIT", "bad", 0, 0, 1),
        ("GPX", "bad", 0, 0, 2),
    ]
    assert [row["bytes"] for row in audit_rows] == [
        len(content) for content in contents.values()
    ]


@pytest.fixture(scope="module")
def loaded_dir(spark, data_dir, tmp_path_factory):
    """Return a data directory of ingested sample points, with IDs derived from file_id and point_no."""
    output_dir = tmp_path_factory.mktemp("loaded")
    points_df = files.ingest_recordings(spark, data_dir).selectExpr(
        "file_id * 1000000 + point_no AS point_id", "*"
    )
    pq.write_table(points_df.toArrow(), output_dir / "gps_points.parquet")
    return output_dir


def test_trips_from_files_match_trips_from_ingested_points(spark, data_dir, loaded_dir):
    assert_same_rows(
        files.files_to_tracks(spark, data_dir), run_sql(TRIP_LINES, loaded_dir)
    )


def test_audit_counts_match_ingested_points(spark, data_dir, loaded_dir):
    sql = """SELECT file_id, count(*) AS points, greatest(count(DISTINCT track_fid), 1) AS tracks
                FROM gps_points GROUP BY ALL"""
    audit_df = files.audit_recording_files(spark, data_dir).where("status = 'ok'")
    assert_same_rows(
        audit_df.select("file_id", "points", "tracks"), run_sql(sql, loaded_dir)
    )


def test_slope_report_matches_reference_sql(spark, data_dir, loaded_dir):
    sql = f"""
        WITH kept AS (
            SELECT *, time::DATE AS day FROM gps_points WHERE source = 'GPX' AND time IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY file_id, track_fid, time ORDER BY point_no) = 1),
        lagged AS (
            SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, ele - lag(ele) OVER w AS rise
            FROM kept WINDOW w AS (PARTITION BY file_id, track_fid, day ORDER BY time))
        SELECT file_id, day, archive_id, count(*) AS points, count(s) AS slopes, avg(s) AS slope_mean,
               stddev_samp(s) AS slope_std, min(s) AS slope_min, quantile_cont(s, 0.25) AS slope_p25,
               median(s) AS slope_p50, quantile_cont(s, 0.75) AS slope_p75, max(s) AS slope_max
        FROM (SELECT *, rise / nullif(geodesic, 0) AS s FROM {with_geodesic("lagged")}) GROUP BY ALL"""
    assert_same_rows(files.slope_report(spark, data_dir), run_sql(sql, loaded_dir))


def test_streaming_ingest_matches_batch_ingest(spark, data_dir, loaded_dir):
    sql = """SELECT file_id, coalesce(track_fid, 0) AS track_no, archive_id, source, count(*) AS points,
                    count(time) AS timed_points, count(ele) AS points_with_ele, min(time) AS start_time,
                    max(time) AS end_time
             FROM gps_points GROUP BY ALL"""
    assert_same_rows(
        updates.stream_ingest_recordings(spark, data_dir), run_sql(sql, loaded_dir)
    )


def test_repaired_points_match_reference_cleaning_and_repair(
    spark, data_dir, loaded_dir, tmp_path
):
    clean_sql = f"""SELECT p.* REPLACE (c.track_uid AS source_file, '' AS track_name), time_delta, distance_meters
                FROM ({CLEAN_POINTS}) c JOIN gps_points p USING (point_id)"""
    pq.write_table(run_sql(clean_sql, loaded_dir), tmp_path / "gps_points.parquet")
    repair_sql = f"""SELECT file_id, point_no, p.archive_id, source_file AS track_uid, time, lat, lon, r.ele, method,
                          time_delta, distance_meters
                   FROM ({TRACK_REPAIR}) r JOIN gps_points p USING (point_id)"""
    assert_same_rows(
        updates.files_to_repaired_points(spark, data_dir), run_sql(repair_sql, tmp_path)
    )


@pytest.fixture(scope="module")
def current_points(spark, data_dir):
    latest_files_sql = """
        SELECT archive_id, path, version_at, content
        FROM (SELECT archive_id, path, modified_at AS version_at, NULL AS change_id, content FROM recording_files
              UNION ALL SELECT archive_id, path, changed_at, change_id, if(is_deleted, NULL, content) FROM file_changes)
        QUALIFY row_number() OVER (PARTITION BY archive_id, path
                                   ORDER BY version_at DESC, change_id DESC NULLS FIRST) = 1"""
    return extract_points(
        decode_files(spark.createDataFrame(run_sql(latest_files_sql, data_dir)))
    ).toArrow()


def test_synced_points_match_latest_file_versions(spark, data_dir, current_points):
    synced_df = updates.sync_changed_files(spark, data_dir)
    assert_same_rows(synced_df, current_points.select(synced_df.columns))


def test_synced_trips_match_latest_file_versions(
    spark, data_dir, current_points, tmp_path
):
    sorted_points = current_points.sort_by(
        [("path", "ascending"), ("point_no", "ascending")]
    )
    pq.write_table(
        sorted_points.append_column("point_id", [range(len(sorted_points))]),
        tmp_path / "gps_points.parquet",
    )
    assert_same_rows(
        updates.sync_files_to_tracks(spark, data_dir), run_sql(TRIP_LINES, tmp_path)
    )
