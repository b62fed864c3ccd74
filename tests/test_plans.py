"""Tests for physical plan properties that matter at scale."""

import re

import pytest

from cairnway.operators.movement import compute_track_steps
from cairnway.operators.sequences import running_sum
from cairnway.plans.timeline import compute_fine_tracks
from cairnway.queries import files, heights, movement, read_gps_points, reports, tracks
from cairnway.sources.warehouse import Table
from tests.event_log import recorded


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def traffic_of(spark, data_dir, tmp_path):
    """Return a function that measures the records a query reads and shuffles, as multiples of the point count."""

    def measure(query):
        point_count = read_gps_points(spark, data_dir).count()
        with recorded(spark, tmp_path) as metrics:
            query(spark, data_dir).write.format("noop").mode("append").save()
        return metrics.read / point_count, metrics.shuffled / point_count

    return measure


def count_plan_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        movement.track_step_stats,
        movement.detect_stops,
        movement.remove_speed_spikes,
        movement.timeline_track_totals,
        heights.fill_elevation_extrapolated,
        tracks.track_digests,
    ],
)
def test_points_are_scanned_and_shuffled_once(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert (
        count_plan_operators(plan, "Scan parquet"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 1)
    assert "geometry:binary" not in plan


def test_chained_scans_over_hot_tracks_shuffle_once(
    spark, data_dir, plan_of, limit_task_rows
):
    limit_task_rows(150)
    steps = compute_track_steps(read_gps_points(spark, data_dir))
    plan = plan_of(steps.scan(travelled=running_sum("coalesce(distance_m, 0)")).rows)
    assert steps.is_cut
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Sort"),
    ) == (1, 1)


@pytest.mark.parametrize(
    ("query", "limit", "most_reads"),
    [(movement.track_summary, 150, 3), (movement.timeline_fine, 2000, 4)],
)
def test_hot_keys_add_one_read_regardless_of_scan_count(
    traffic_of, limit_task_rows, query, limit, most_reads
):
    limit_task_rows(limit)
    assert most_reads - 1 < traffic_of(query)[0] <= most_reads


def test_cleaning_shuffles_points_once(traffic_of):
    assert traffic_of(tracks.clean_points)[1] < 1.1


def test_hot_timelines_are_written_without_global_sort(
    spark, data_dir, plan_of, limit_task_rows
):
    limit_task_rows(2000)
    plan = plan_of(compute_fine_tracks(read_gps_points(spark, data_dir)))
    assert (
        count_plan_operators(plan, "Scan parquet"),
        "rangepartitioning" in plan,
    ) == (1, False)
    # Regular archives are shuffled for window functions; materialised blocks of hot archives, into their output files.
    assert re.findall(r"Arguments: (\w+partition\w+)\(", plan) == [
        "hashpartitioning",
        "shufflepartitionidpassthrough",
    ]


@pytest.mark.parametrize("limit", [400, 10**6])
def test_trip_stages_reuse_first_stage_bucketing(
    spark, data_dir, tmp_path, limit_task_rows, limit
):
    limit_task_rows(limit)
    with recorded(spark, tmp_path) as metrics:
        tracks.build_tracks(spark, data_dir, str(tmp_path / "out"))
    timestamped_count = (
        read_gps_points(spark, data_dir).where("time IS NOT NULL").count()
    )
    assert [
        count
        for count in metrics.shuffled_by_stage.values()
        if count > timestamped_count / 2
    ] == [timestamped_count]


def test_split_and_line_stages_need_no_shuffle_or_sort(
    spark, data_dir, warehouse, plan_of, monkeypatch
):
    plans, original_replace = [], Table.replace

    def capture_plan_and_replace(table, rows, *args, **kwargs):
        plans.append(plan_of(rows))
        original_replace(table, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", capture_plan_and_replace)
    tracks.build_tracks(spark, data_dir, warehouse.root)
    *_, split_plan, lines_plan = plans
    for plan in (split_plan, lines_plan):
        assert (
            count_plan_operators(plan, "Exchange"),
            count_plan_operators(plan, "Sort"),
            "Bucketed: true" in plan,
        ) == (0, 0, True)


def test_extracts_push_down_filters(spark, data_dir, plan_of):
    assert "EqualTo(track_type,cycling)" in plan_of(
        reports.filter_by_track_type(spark, data_dir)
    )
    assert "GreaterThanOrEqual(time," in plan_of(
        reports.extract_time_ranges(spark, data_dir)
    )


def test_each_file_is_decoded_once(spark, data_dir, plan_of):
    plan = plan_of(files.audit_recording_files(spark, data_dir).where("points > 0"))
    assert count_plan_operators(plan, "MapInArrow") == 1


@pytest.mark.parametrize(
    "query",
    [
        tracks.subtrack_pairs,
        heights.impute_elevation_radius,
        reports.busiest_cells_approx,
    ],
)
def test_range_and_distance_conditions_use_equi_joins(spark, data_dir, plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query(spark, data_dir)))
