"""Evaluate the models against held-out data or known ground truth."""

import math
from itertools import groupby
from random import Random

import numpy as np
import pytest

from cairnway import schemas
from cairnway.models import activity, clusters, ground, network, outliers, speed
from cairnway.operators.grid import with_terrain_elevation
from cairnway.queries import learning, read_gps_points
from cairnway.session import TASK_ROWS_CONF, setting_held
from cairnway.sources.inputs import read_table
from tests.builders import METRES_PER_DEGREE, frame, points, collect_rows, make_track
from tests.compare import assert_same_rows
from tests.event_log import recorded


def test_activity_classifier_accuracy_on_held_out_archives(spark, data_dir):
    tracks_pdf = learning.predict_track_type(spark, data_dir).toArrow().to_pandas()
    test_pdf = tracks_pdf[tracks_pdf.role == "test"]
    assert (test_pdf.archive_id % 5 == 0).all()
    assert (test_pdf.predicted == test_pdf.label).mean() >= 0.8
    assert tracks_pdf.predicted.notna().all()
    assert tracks_pdf.confidence.between(0, 1).all()


@pytest.mark.parametrize(
    "query", [learning.predict_track_type, learning.cluster_tracks]
)
def test_models_are_independent_of_partitioning(spark, data_dir, query):
    small_task_session = spark.newSession()
    small_task_session.conf.set(TASK_ROWS_CONF, 150)
    small_task_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(query(small_task_session, data_dir), query(spark, data_dir))


def test_unlabelled_input_saves_model_with_chance_level_confidence(spark, warehouse):
    (prediction,) = collect_rows(
        activity.predict_activities(
            points(spark, make_track("a", range(12))), warehouse
        )
    )
    assert (prediction["role"], prediction["confidence"]) == (
        "unlabelled",
        pytest.approx(0.25),
    )
    assert warehouse.table("activity_model").exists


def test_single_track_forms_one_cluster(spark, warehouse):
    (row,) = collect_rows(
        clusters.cluster_tracks(points(spark, make_track("a", range(12))), warehouse)
    )
    assert row["cluster_id"] == 0


def test_clusters_are_compact_and_tracks_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    tracks_pdf = learning.cluster_tracks(spark, data_dir).toArrow().to_pandas()
    features = np.log1p(
        tracks_pdf[["median_kmh", "distance_m", "duration_s"]].to_numpy()
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(tracks_pdf.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [features[tracks_pdf.cluster_id == i].mean(0) for i in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == tracks_pdf.cluster_id).mean() >= 0.97
    assert (
        squared_distances[tracks_pdf.index, tracks_pdf.cluster_id].sum()
        <= 0.6 * (features**2).sum()
    )


def test_zero_variance_tracks_yield_null_outlier_scores_and_regression(
    spark, warehouse
):
    lats = [i / 1024 for i in range(12)]
    points_df = points(
        spark,
        *(
            make_track(name, range(0, 120, 10), lat=lats, lon=0.0, ele=5.0)
            for name in "abcdef"
        ),
    )
    scores = collect_rows(outliers.score_tracks(points_df, warehouse))
    assert [(row["score"], row["is_unusual"]) for row in scores] == [(None, None)] * 6
    (fit,) = collect_rows(speed.speed_by_slope(points_df))
    assert (fit["steps"], fit["intercept"], fit["coefficient"], fit["r_squared"]) == (
        66,
        None,
        None,
        None,
    )


def test_elevation_model_accuracy_on_held_out_tracks(spark, data_dir):
    points_df = with_terrain_elevation(
        read_gps_points(spark, data_dir), read_table(spark, data_dir, "terrain_cells")
    )
    predictions_df = learning.learn_elevation_model(spark, data_dir)
    train_mean_df = (
        points_df.join(predictions_df, "point_id", "left_anti")
        .where(schemas.HAS_POSITION)
        .agg({"ele": "avg"})
    )
    results_pdf = (
        predictions_df.join(
            points_df.select("point_id", "lat", "lon", "ground"), "point_id"
        )
        .toArrow()
        .to_pandas()
    )
    test_pdf = results_pdf[results_pdf.role == "test"]
    assert np.isfinite(results_pdf.predicted_ele).all()
    assert results_pdf.groupby(["lat", "lon"]).predicted_ele.nunique().max() == 1
    errors = (test_pdf.predicted_ele - test_pdf.ele).abs()
    has_terrain = test_pdf.ground.notna()
    assert errors[has_terrain].median() <= 15
    assert (
        errors[~has_terrain].median()
        <= (test_pdf.ele[~has_terrain] - train_mean_df.first()[0]).abs().median() / 2
    )


def test_elevation_model_predicts_far_from_training_data(spark):
    terrain_df = frame(
        spark,
        [{"lat_cell": -5000, "lon_cell": -5000, "ele": 900.0}],
        schemas.TERRAIN_CELLS_SCHEMA,
    )
    model = ground.fit(points(spark, make_track("a", [0], ele=100.0)), terrain_df)
    query_df = points(
        spark,
        make_track("b", [0, 1, 2], lat=[40.0, -10.0, -90.0], lon=[3.0, -10.0, 180.0]),
    )
    track_ele, terrain_ele, remote_ele = (
        row["predicted_ele"]
        for row in collect_rows(ground.predict(model, query_df), "point_id")
    )
    assert (track_ele, terrain_ele) == pytest.approx((100, 900), abs=1)
    assert 100 < remote_ele < 900


def test_network_recovers_junction_and_loop_from_noisy_tracks_on_antimeridian(
    spark, warehouse
):
    rng = Random(4)
    road = [(x, 0) for x in range(-500, 501, 12)]
    branch = [(x, 0) for x in range(-500, 0, 12)] + [(0, y) for y in range(0, 501, 12)]
    loop = [(150 * math.cos(i / 10), 2000 + 150 * math.sin(i / 10)) for i in range(66)]
    outlier_route = [(x, -900) for x in range(0, 900, 12)]

    def make_noisy_track(name, day, route):
        return make_track(
            name,
            [day * 86_400 + 5 * i for i in range(len(route))],
            lat=[(y + rng.gauss(0, 4)) / METRES_PER_DEGREE for _, y in route],
            lon=[
                (x + rng.gauss(0, 4)) / METRES_PER_DEGREE % 360 - 180 for x, _ in route
            ],
            ele=[100 + y / 10 + rng.gauss(0, 2) for _, y in route],
        )

    tracks = [
        make_noisy_track(f"walk {day}", day, route)
        for day, route in enumerate([road, branch, loop] * 10)
    ]
    duplicate_outliers = [
        make_noisy_track(f"copy {i}", 50, outlier_route) for i in range(3)
    ]
    vertices = collect_rows(
        network.learn_network(points(spark, *tracks, *duplicate_outliers), warehouse),
        "path_id",
        "vertex_no",
    )

    paths = [
        list(path) for _, path in groupby(vertices, lambda vertex: vertex["path_id"])
    ]
    assert sorted(
        sorted((path[0]["degree"], path[-1]["degree"])) for path in paths
    ) == [[1, 3]] * 3 + [[2, 2]]
    assert warehouse.read("network_lines").count() == 4
    position_errors = []
    for vertex in vertices:
        x, y = (vertex["lon"] % 360 - 180) * METRES_PER_DEGREE, vertex[
            "lat"
        ] * METRES_PER_DEGREE
        position_errors.append(
            abs(math.hypot(x, y - 2000) - 150) if y > 1000 else min(abs(x), abs(y))
        )
        assert vertex["ele"] == pytest.approx(100 + y / 10, abs=3)
        assert vertex["degree"] < 3 or math.hypot(x, y) < 30
    assert np.median(position_errors) < 1.5
    assert max(position_errors) < 15


def test_sparsely_sampled_road_forms_one_path_at_any_task_size(
    spark, warehouse, limit_task_rows
):
    def make_drive(day):
        lons = [(250 * i + 25 * day) / METRES_PER_DEGREE for i in range(20)]
        return make_track(
            f"drive {day}",
            [day * 86_400 + 10 * i for i in range(20)],
            lat=0.001,
            lon=lons,
            ele=5.0,
        )

    drives_df = points(spark, *map(make_drive, range(10)))
    vertices = (
        network.learn_network(drives_df, warehouse).toArrow().sort_by("vertex_no")
    )
    lons = vertices["lon"].to_pylist()
    assert vertices["vertex_no"].to_pylist() == list(range(len(lons)))
    assert sorted(lons) in (lons, lons[::-1])
    assert abs(lons[0] - lons[-1]) * METRES_PER_DEGREE > 4500
    limit_task_rows(60)
    assert_same_rows(network.learn_network(drives_df, warehouse), vertices)
    assert [
        len(line["heights"]) for line in collect_rows(warehouse.read("network_lines"))
    ] == [len(lons)]


def test_network_build_does_not_shuffle_samples_or_cell_pairs(spark, tmp_path):
    """Forty 900 m drives with points 150 m apart produce 2,400 samples in about 100 cells."""
    lats = [50 + 150 * step / METRES_PER_DEGREE for step in range(7)]
    drives_df = points(
        spark,
        *(
            make_track("a", range(0, 70, 10), archive_id=i, lat=lats, lon=8.0)
            for i in range(40)
        ),
    )
    with setting_held(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), recorded(
        spark, tmp_path
    ) as metrics:
        vertices = collect_rows(network.build_path_network(drives_df))
    assert (
        len({row["path_id"] for row in vertices}),
        {row["passes"] for row in vertices},
    ) == (1, {40})
    # The largest shuffle is the pass count aggregation, with one row per (node, drive).
    assert max(metrics.shuffled_by_stage.values()) < 1400
