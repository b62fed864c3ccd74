"""Tests that spatial queries return complete visits and skip most unrelated data."""

import json

import pyarrow.parquet as pq
import pytest

from cairnway.operators.areas import Box, sort_by_z_order, area_visits, within_areas
from cairnway.operators.points import with_geometry
from cairnway.plans.places import SPATIAL_EXPORT_NAME, export_zordered_trips
from cairnway.sources.geoparquet import write_geoparquet
from tests.builders import (
    METRES_PER_DEGREE,
    points,
    collect_rows,
    seconds_since_start,
    make_track,
)
from tests.event_log import recorded


@pytest.fixture(scope="module")
def lattice(spark, tmp_path_factory):
    """Return a grid with one point at every integer latitude and longitude, stored in Z-order."""
    output_dir = str(tmp_path_factory.mktemp("lattice"))
    points_df = spark.range(361 * 181).selectExpr(
        "id AS point_id", "id % 181 - 90D AS lat", "id DIV 181 - 180D AS lon"
    )
    write_geoparquet(
        with_geometry(sort_by_z_order(points_df, 4)),
        output_dir,
        "Point",
        covering=True,
        row_group_rows=256,
    )
    return spark.read.parquet(output_dir)


@pytest.mark.parametrize("limit", [3, 10**6])
def test_area_visits_match_hand_computed_values(
    spark, tmp_path, warehouse, limit_task_rows, limit
):
    limit_task_rows(limit)
    points(
        spark,
        make_track(
            "walk",
            [*range(8), 9000, 9001],
            lat=[0.9, 1.0, None, 1.5, 2.0, 2.1, 1.2, 50.0, 1.1, None],
        ),
        make_track("copy of the start", [0, 1], lat=1.5),
        make_track("one fix", [20_000], lat=1.5),
        make_track(
            "ferry", range(3), lat=0.0, lon=[179.0, 179.75, -179.75], archive_id=2
        ),
    ).write.parquet(source_path := str(tmp_path / "points"))
    areas = {
        "park": Box(1, 2, 3, 3),
        "north end": Box(2, 3, 0, 9),
        "strait": Box(0, 0, 179.5, -179.5),
    }
    visits = collect_rows(
        area_visits(export_zordered_trips(source_path, warehouse), areas),
        "area_name",
        "entry_time",
    )
    assert [
        (
            v["area_name"],
            v["visit_no"],
            seconds_since_start(v["entry_time"]),
            seconds_since_start(v["exit_time"]),
            v["points"],
        )
        for v in visits
    ] == [
        ("north end", 1, 4, 5, 2),
        ("park", 1, 1, 4, 3),
        ("park", 2, 6, 6, 1),
        ("park", 1, 9000, 9000, 1),
        ("strait", 1, 1, 2, 2),
    ]
    assert [
        visit["distance_m"] / METRES_PER_DEGREE for visit in visits
    ] == pytest.approx([0.1, 1, 0, 0, 0.5])
    assert area_visits(export_zordered_trips(source_path, warehouse), {}).isEmpty()
    assert warehouse.table(SPATIAL_EXPORT_NAME).head.version == 0


@pytest.mark.parametrize(
    ("box", "inside"),
    [(Box(40, 47, -5, 10), 8 * 16), (Box(-17, -16, 179, -179), 2 * 4)],
)
def test_bounding_box_filter_prunes_most_row_groups(
    spark, lattice, tmp_path, box, inside
):
    with recorded(spark, tmp_path) as metrics:
        assert within_areas(lattice, {"box": box}).count() == inside
    assert metrics.read < 0.04 * lattice.count()


def test_within_areas_handles_hundreds_of_areas(lattice):
    areas = {
        f"{i}": Box(i % 170 - 85, i % 170 - 84, i - 150, i - 149.5) for i in range(300)
    }
    counts_by_area = within_areas(lattice, areas).groupBy("area_name").count().collect()
    assert dict(counts_by_area) == dict.fromkeys(areas, 2)


def test_box_rejects_invalid_bounds():
    with pytest.raises(ValueError, match="not on the map"):
        Box(47, 40, -5, 10)
