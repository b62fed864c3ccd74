from pathlib import Path

import pytest

from cairnway import cli, schemas
from cairnway.sources.track_csv import HEADER
from tests.builders import (
    at,
    column,
    frame,
    points,
    make_simple_fit,
    make_simple_gpx,
    make_track,
    write_tree,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(*args):
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_list_shows_every_query_with_description(run):
    _, listing = run("list")
    assert [line.split()[0] for line in listing.splitlines()] == list(cli.QUERIES)
    assert all(line.endswith(".") for line in listing.splitlines())


def test_query_catalogue_is_up_to_date():
    catalogue = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in cli.QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in catalogue
    ] == []


def test_run_writes_query_result_to_output_folder(run, data_dir, warehouse):
    exit_code, output = run(
        "run", "elevation_quality", data_dir, "--output", warehouse.root
    )
    assert (exit_code, "pct_known" in output) == (0, True)
    assert warehouse.read("result").where("archive_id IS NULL").count() == 1


def test_missing_folder_prints_one_line_error(run, tmp_path):
    exit_code, output = run("ingest", tmp_path / "nowhere", tmp_path / "out")
    assert (exit_code, output) == (
        1,
        f"cairnway: There is no folder file:{tmp_path}/nowhere\n",
    )


def test_converts_csv_files_to_gpx(run, tmp_path):
    csv_bytes = f"{HEADER}\r\n1,0,2,2,,2020-01-01 00:00:00\r\n1,0,1,1,,2020-01-01 00:00:00".encode()
    root = write_tree(
        tmp_path / "in put",
        {"a+b é/x.CSV": csv_bytes, "y.csv": csv_bytes, "z.txt": csv_bytes},
    )
    _, output = run("csv-to-gpx", root, tmp_path / "out", "--archive-id", 9)
    assert "a+b é/x.CSV" in output
    _, location = run("location", tmp_path / "out", "daily_gpx")
    documents = [
        file.read_text()
        for file in Path(location.strip().removeprefix("file:")).glob("9/*.gpx")
    ]
    assert len(documents) == 2
    assert all(text.index('lat="2.0"') < text.index('lat="1.0"') for text in documents)


def test_watched_recordings_populate_trips_and_finished_points(
    run, tmp_path, warehouse
):
    for files in (
        {"_a.gpx": make_simple_gpx(0, 5)},
        {"copy.fit": make_simple_fit(0, 5), "b.gpx": make_simple_gpx(50, 60, 70)},
    ):
        run(
            "watch",
            write_tree(tmp_path / "in", files),
            warehouse.root,
            "--archive-id",
            1,
            "--new-only",
        )
    assert run("trips", warehouse.root, "streamed_points")[0] == 0
    assert column(warehouse.read("tracks"), "points", "start_time") == [2, 3]
    assert (
        run("files-to-points", tmp_path / "in", warehouse.root, "--archive-id", 1)[0]
        == 0
    )
    assert column(warehouse.read("finished_points"), "time_delta", "time") == [
        None,
        5,
        None,
        10,
        10,
    ]

    (tmp_path / "in/b.gpx").write_bytes(make_simple_gpx(50, 51, 52, 53))
    assert (
        "|b.gpx|modified"
        in run("watch", tmp_path / "in", warehouse.root, "--archive-id", 1)[1]
    )
    assert (
        "|6 "
        in run(
            "sql",
            warehouse.root,
            "SELECT sum(points) FROM watched_trips",
            "watched_trips",
        )[1]
    )
    assert "watched_points version 1 rows=8" in " ".join(
        run("status", warehouse.root)[1].split()
    )


def test_ingested_points_can_be_queried_by_time_and_area(run, tmp_path, warehouse):
    root = write_tree(
        tmp_path / "in",
        {
            "1/a.gpx": make_simple_gpx(0, 5, 9),
            "1/b.gpx": make_simple_gpx(90_000, 90_001),
        },
    )
    run("ingest", root, warehouse.root, "--period", "day")
    points_path = warehouse.table("points").location
    run("extract", points_path, warehouse.root, "2020-06-02", "2020-06-03")
    assert column(warehouse.read("extract"), "source_file") == ["b.gpx"] * 2
    run("visits", points_path, warehouse.root, "home=40,40.00006,2,4")
    assert column(warehouse.read("area_visits"), "points", "visit_no") == [2]


def test_publish_uses_given_table_names(run, spark, tmp_path):
    points(spark, make_track("a", [0, 1])).write.parquet(str(tmp_path / "points"))
    late_arrivals = make_track("a", [2], point_id=9, arrival_id=1, received_at=at(3))
    frame(spark, late_arrivals, schemas.ARRIVALS_SCHEMA).write.parquet(
        str(tmp_path / "late")
    )
    run(
        "publish",
        tmp_path / "points",
        tmp_path / "out",
        tmp_path / "late",
        "--names",
        "my_points",
        "my_trips",
    )
    assert (
        spark.table("my_points").count(),
        spark.table("my_trips").first().points,
    ) == (3, 3)
