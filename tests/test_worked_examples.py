"""Test queries on small synthetic datasets against hand-calculated results."""

import logging
import math
import struct
from hashlib import md5

import pyarrow.parquet as pq
import pytest

from cairnway import schemas
from cairnway.queries import heights, movement, reports, tracks
from tests.builders import (
    METRES_PER_DEGREE,
    make_arrow_table,
    assign_point_ids,
    collect_rows,
    make_track,
)

SECONDS_PER_DAY = 86_400


def north(*offsets_m):
    return [40 + offset_m / METRES_PER_DEGREE for offset_m in offsets_m]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tracks and asserts on the selected columns, with rows sorted.

    `terrain_ele` is the terrain elevation at 40° N, 3° E.
    """

    def assert_query_result(query, input_tracks, columns, expected, terrain_ele=None):
        terrain_rows = [{"lat_cell": 20_000, "lon_cell": 1500, "ele": terrain_ele}]
        for table_name, rows in (
            ("gps_points", assign_point_ids(*input_tracks)),
            ("terrain_cells", terrain_rows),
        ):
            pq.write_table(
                make_arrow_table(rows, schemas.TABLE_SCHEMAS[table_name]),
                tmp_path / f"{table_name}.parquet",
            )
        actual = collect_rows(
            query(spark, str(tmp_path)).select(columns.split()), *columns.split()
        )
        assert [tuple(row.values()) for row in actual] == list(
            map(pytest.approx, expected)
        )

    return assert_query_result


def test_levelling_splits_offset_between_tracks_and_converges_geometrically(check):
    # With one shared and one unshared cell, each iteration halves the gap between a track's absolute offset and 5 m.
    input_tracks = [
        make_track("a", [0, 1], lat=[40.0, 41.0], ele=[110.0, 7.0]),
        make_track("b", [0, 1, None], lat=[40.0, 42.0, 40.0], ele=[99.0, 7.0, 101.0]),
        make_track("alone", [0, 1], lat=43.0, ele=[5.0, -1.0]),
    ]
    expected = [(-4.995, 2, 1), (0, 1, 0), (4.995, 2, 1)]
    check(
        heights.level_track_elevations,
        input_tracks,
        "offset_m cells shared_cells",
        expected,
    )


def test_elevations_propagate_up_to_five_cells_and_stop_at_unvisited_cells(check):
    cells = [-2, *range(9)]
    input_tracks = [
        make_track(
            "a",
            cells,
            lat=[cell / 10_000 for cell in cells],
            ele=[None, 10.0, -5.0, 30.0] + [None] * 6,
        )
    ]
    propagated_rows = [(cell, 30, cell - 2) for cell in range(2, 8)]
    expected = [
        (-2, None, None),
        (0, 10, 0),
        (1, 20, 1),
        *propagated_rows,
        (8, None, None),
    ]
    check(
        heights.spread_grid_elevation, input_tracks, "lat_cell ele fill_round", expected
    )


def test_elevations_are_predicted_from_other_tracks_only(check):
    input_tracks = [
        make_track("a", [0, 1, 2], ele=[10.0, 20.0, 5000.0]),
        make_track("b", [0], lat=40.00002, ele=18.0),
    ]
    shared_cell_metrics = (3, 3, (8 + 2 + 3) / 3, math.sqrt((64 + 4 + 9) / 3))
    expected = [
        (3, *shared_cell_metrics),
        (4, *shared_cell_metrics),
        (5, 3, 0, None, None),
    ]
    check(
        heights.grid_imputation_error,
        input_tracks,
        "decimals tested predicted mae rmse",
        expected,
    )


def test_bias_uses_only_plausible_elevations_with_terrain_coverage(check):
    input_tracks = [
        make_track("a", range(6), ele=[94.0, 101.0, 104.0, 110.0, -1.0, None]),
        make_track("b", [0], lat=50.0, ele=9.0),
    ]
    columns = "points compared offset_median offset_mean_abs"
    check(
        heights.track_elevation_bias,
        input_tracks,
        columns,
        [(1, 0, None, None), (6, 4, 2.5, 5.25)],
        terrain_ele=100.0,
    )


def test_reports_coverage_per_spatial_imputation_method(check):
    # The donors share a cell with the first null-elevation point, but the last donor is over five metres from it.
    # The second null-elevation point can only be imputed from terrain.
    input_tracks = [
        make_track(
            "a",
            range(6),
            lat=north(0, 50, 5000, 1, 4, 5.4),
            ele=[None, None, None, 10.0, 20.0, 60.0],
        )
    ]
    expected = [
        ("grid", 3, 1, 0, 1, 0),
        ("nearest", 3, 1, 0, 1, 20),
        ("radius", 3, 1, 0, 1, 15),
    ]
    columns = "method missing filled filled_only_here shared_with_grid mean_abs_diff"
    check(
        heights.compare_imputation_coverage,
        input_tracks,
        columns,
        [*expected, ("terrain", 3, 2, 1, 1, 70)],
        100.0,
    )


def test_cascade_falls_back_from_interpolation_to_edge_fill_to_terrain(check):
    input_tracks = [
        make_track(
            "a", [0, 1, 2, 50, 51, None], ele=[-1.0, 0.0, None, -9.0, 5000.0, 1.0]
        ),
        make_track("b", [0, 1], lat=[40.0, 50.0], ele=-3.0),
    ]
    within_track_rows = [
        (1, 0, "edge"),
        (2, 0, "kept"),
        (3, 1666.67, "interpolated"),
        (4, 3333.33, "interpolated"),
    ]
    expected = [
        *within_track_rows,
        (5, 5000, "kept"),
        (7, -2.35, "terrain"),
        (8, None, "none"),
    ]
    check(
        heights.repair_elevation_cascade,
        input_tracks,
        "point_id ele method",
        expected,
        terrain_ele=-2.345,
    )


def test_simplification_keeps_corners_and_picks_first_equidistant_fix(check):
    # Once the first off-axis point is a vertex, the second is within tolerance of the line from it to the endpoint.
    input_tracks = [
        make_track(
            "bumps",
            range(4),
            lon=[0.0, 0.001, 0.0011, 0.002],
            lat=[0.0, 0.0001, 0.0001, 0.0],
        ),
        make_track(
            "at the limit", range(3), lon=[0.0, 0.001, 0.002], lat=[0.0, 0.00005, 0.0]
        ),
        make_track("dot", [0]),
    ]
    expected = [(1, 0), (2, 1), (4, 2), (5, 0), (7, 1), (8, 0)]
    check(movement.simplify_track_lines, input_tracks, "point_id vertex_no", expected)


def test_digests_match_md5_of_expected_strings(check):
    input_tracks = [
        make_track("a", [1, 0, 1, None], lat=[1.5, -0.25, None, 9.0], lon=2.0)
    ]
    hash_inputs = (
        "1590998400000000;1590998401000000;1590998401000000",
        "1590998400000000::1590998401000000::3",
        "-25000::200000;150000::200000",
        ",".join(
            struct.pack("<BIdd", 1, 1, 2, lat).hex().upper() for lat in (-0.25, 1.5)
        ),
    )
    columns = "content_digest summary_digest geometry_digest exact_geometry_digest"
    check(
        tracks.track_digests,
        input_tracks,
        columns,
        [tuple(md5(text.encode()).hexdigest() for text in hash_inputs)],
    )


def test_gradient_bands_exclude_pauses_spikes_and_invalid_elevations(check):
    input_track = make_track(
        "a",
        [0, 10, 40, 60, 80, 381, 382, 400],
        lat=north(*range(0, 800, 100)),
        ele=[100.0, 106.0, 113.0, 112.0, 50.0, 50.0, 50.0, -1.0],
        track_type=[
            None,
            " Cycling",
            "cycling",
            "skiing",
            "cycling",
            "cycling",
            "cycling",
            "cycling",
        ],
    )
    expected = [
        ("cycling", -6, 1, 100, 20, 18),
        ("cycling", 1, 2, 200, 40, 18),
        ("other", -1, 1, 100, 20, 18),
    ]
    check(
        movement.gradient_bands,
        [input_track],
        "activity band steps distance_m seconds speed_kmh",
        expected,
    )


def test_climb_totals_use_repaired_elevations_and_exclude_dropped_tracks(check):
    input_tracks = [
        make_track(
            "a",
            [0, 10, 20, 30, 9000],
            lat=north(0, 100, 200, 300, 400),
            ele=[10.0, None, 40.0, 35.0, 4001.0],
        ),
        make_track("excerpt", [10, 20], lat=north(100, 400), ele=999.0),
    ]
    expected = [(1, 0, None, None, None, None), (4, 1, 30, 5, 10, 40)]
    check(
        movement.trip_climb_totals,
        input_tracks,
        "points repaired ascent_m descent_m ele_min ele_max",
        expected,
    )


def test_trip_totals_group_by_start_month_and_exclude_position_jumps(check):
    midnight_offset_s = 30 * SECONDS_PER_DAY - 8 * 3600
    input_tracks = [
        make_track(
            "into July",
            [midnight_offset_s - 900, midnight_offset_s + 900],
            lat=north(0, 3000),
        ),
        make_track(
            "with a jump",
            [
                40 * SECONDS_PER_DAY,
                40 * SECONDS_PER_DAY + 1800,
                40 * SECONDS_PER_DAY + 3600,
            ],
            lat=north(0, 1000, 900_000),
        ),
        make_track("one fix", [90 * SECONDS_PER_DAY]),
    ]
    expected = [
        ("2020", 2, 4, 1.5, 3),
        ("2020-06", 1, 3, 0.5, 3),
        ("2020-07", 1, 1, 1, 1),
        ("all", 2, 4, 1.5, 3),
    ]
    check(
        movement.monthly_trip_totals,
        input_tracks,
        "period trips distance_km hours longest_km",
        expected,
    )


def test_diagonally_adjacent_dense_cells_form_one_place(check):
    commute_coords = {"lat": [40.0, 45.0, 40.001], "lon": [3.0, 3.0, 3.001]}
    input_tracks = [
        make_track(f"{i}", range(3), archive_id=i % 2, **commute_coords)
        for i in range(3)
    ]
    input_tracks += [make_track(name, [0], lat=40.002, lon=3.001) for name in "xy"]
    columns = "place_id cells track_ends archives lat lon"
    check(
        reports.find_frequent_places,
        input_tracks,
        columns,
        [(1, 2, 6, 2, 40.0005, 3.0005)],
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (heights.elevation_grid, "ele_mean"),
        (movement.fuse_simultaneous_fixes, "ele"),
        (movement.timeline_coarse, "ele"),
    ],
)
def test_extreme_elevations_pass_through_without_clipping_or_error(
    check, query, column
):
    check(
        query,
        [make_track("a", [0, 60], lat=north(0, 100), ele=[-1e25, 1e25])],
        column,
        [(-1e25,), (1e25,)],
    )


@pytest.mark.parametrize(
    ("query", "repaired", "known", "negative"),
    [
        (heights.impute_elevation_grid, [10, 10, -5, 4010, -1], 5, 2),
        (heights.impute_elevation_nearest, [10, 10, -5, 4010, -1], 5, 2),
        (heights.fix_negative_by_time, [None, 10, 1010, 4010, 4010], 4, 0),
        (heights.fix_negative_by_position, [None, 10, 2010, 4010, None], 3, 0),
    ],
)
def test_repairs_log_output_elevation_counts(
    check, caplog, query, repaired, known, negative
):
    input_track = make_track(
        "a",
        [0, 1, 2, 5, 6],
        lat=north(0, 0, 100, 200, 300),
        ele=[None, 10.0, -5.0, 4010.0, -1.0],
    )
    with caplog.at_level(logging.INFO, "cairnway"):
        check(query, [input_track], "point_id ele", list(enumerate(repaired, 1)))
    assert (
        f"'points': 5, 'known': {known}, 'missing': {5 - known}, 'negative': {negative},"
        in caplog.text
    )
