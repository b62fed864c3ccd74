from random import Random

import pytest

from cairnway.operators.grid import fill_from_grid
from cairnway.operators.points import mask_elevation
from cairnway.operators.proximity import fill_from_nearest, fill_within_radius
from cairnway.operators.quality import in_range, not_null, unique
from cairnway.plans.build import CheckResults
from cairnway.queries.heights_sql import NEAREST_FILL, RADIUS_FILL
from tests.builders import column, points, collect_rows, make_track
from tests.compare import assert_same_rows, run_sql


def test_grid_fill_uses_negative_elevations_unless_masked(spark):
    points_df = points(
        spark,
        make_track(
            "a",
            [0, 1, 2, 3],
            ele=[100.0, -10.0, None, None],
            lat=[40.0, 40.0, 40.0, None],
        ),
    )
    assert column(fill_from_grid(points_df), "ele") == [100, -10, 45, None]
    assert column(fill_from_grid(mask_elevation(points_df)), "ele") == [
        100,
        100,
        100,
        None,
    ]


@pytest.mark.parametrize(
    ("fill", "sql"),
    [(fill_within_radius, RADIUS_FILL), (fill_from_nearest, NEAREST_FILL)],
    ids=["radius", "nearest"],
)
def test_fill_matches_reference_sql_when_dense_cells_are_split(
    spark, tmp_path, fill, sql
):
    rng = Random(11)

    def make_cluster(lat, lon, stddev, count):
        return make_track(
            "home",
            range(count),
            lat=[round(lat + rng.gauss(0, stddev), 6) for _ in range(count)],
            lon=[
                round((lon + rng.gauss(0, stddev) + 180) % 360 - 180, 6)
                for _ in range(count)
            ],
            ele=[
                None if rng.random() < 0.3 else round(rng.uniform(-5, 50), 1)
                for _ in range(count)
            ],
        )

    points_df = points(
        spark,
        make_cluster(40, 3, 2e-5, 500),
        make_cluster(-17, 180, 4e-5, 150),
        make_cluster(0, 0, 3e-4, 60),
    )
    points_df.write.parquet(str(tmp_path / "gps_points.parquet"))
    assert_same_rows(
        fill(points_df, crowded=64).select("point_id", "ele", "donors"),
        run_sql(sql, tmp_path),
    )


def test_quality_checks_report_failure_counts_and_failing_rows(spark):
    valid_df = spark.range(3)
    invalid_df = spark.sql(
        "SELECT * FROM VALUES (1), (1), (1), (NULL), (NULL), (9) AS t(id)"
    )
    checks = [not_null("id"), unique("id"), in_range("id", 0, 2)]
    results = CheckResults.of({"bad": invalid_df}, checks)
    failures = {
        row["check_name"]: row["failures"] for row in collect_rows(results.report)
    }
    assert failures == {"id_not_null": 2, "id_unique": 1, "id_in_range": 1}
    assert collect_rows(results.failing_rows("bad", "id_unique")) == [
        {"id": 1, "count": 3}
    ]
    assert not results.passed
    assert CheckResults.of({"good": valid_df}, checks).passed
