"""Hot tracks are simplified exactly and in few passes using per-block convex hulls. All routes are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from cairnway.operators import laps, simplify
from cairnway.operators.hulls import (
    find_hull_indices,
    iter_prefix_hulls,
    segment_distances,
)
from tests.builders import points, collect_rows, make_track


def make_spiral(count, points_per_lap=12.3):
    return np.linspace(0.02, 0.002, count) * np.exp(
        2j * np.pi * np.arange(count) / points_per_lap
    )


def make_noise(count, seed=1):
    return [1, 1j] @ np.random.default_rng(seed).normal(size=(2, count))


def make_noisy_laps(count):
    return np.round(
        0.002 * np.exp(2j * np.pi * np.arange(count) / 17.7) + 2e-5 * make_noise(count),
        6,
    )


def find_farthest_point(places, start, end):
    offsets, chord = places - start, end - start
    distances = segment_distances(offsets.real, offsets.imag, chord.real, chord.imag)
    return int(np.argmax(distances >= distances.max() - 1e-12)), distances.max()


def plain_vertices(places):
    vertices = {0, len(places) - 1}
    stack = [(0, len(places) - 1)]
    while stack:
        start, end = stack.pop()
        offset, distance = find_farthest_point(
            places[start:end], places[start], places[end]
        )
        if distance > 0.00005 + 1e-12:
            vertices.add(start + offset)
            stack += [(start, start + offset), (start + offset, end)]
    return [(coord.real, coord.imag) for coord in places[sorted(vertices)].tolist()]


def run_simplification(spark, routes):
    tracks = (
        make_track(
            f"course {i}",
            range(len(coords)),
            lat=coords.imag.tolist(),
            lon=coords.real.tolist(),
        )
        for i, coords in enumerate(routes)
    )
    lines = {}
    for row in collect_rows(
        simplify.simplify_tracks(points(spark, *tracks)), "vertex_no"
    ):
        lines.setdefault(row["track_uid"], []).append((row["lon"], row["lat"]))
    return sorted(lines.values())


POINT_CLOUDS = {
    "one place": np.full(5, 3 + 4j),
    "straight": np.arange(50) % 7 * (1e-4 + 3e-4j) + (170 - 80j),
    "lattice": np.round(make_noise(2000)) * 1e-5 + (170 - 80j),
    "nearly tied": np.round(make_noise(2000)) * 1e-5 + 2e-13 * make_noise(2000, 2),
    "sliver": (make_noise(500).real + 1e-9j * make_noise(500, 2).real) * np.exp(0.7j),
    "circle": np.exp(1j * np.arange(700)),
    "spiral": make_spiral(3000),
    "laps": make_noisy_laps(3000),
}


@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_hull_contains_first_farthest_point_for_any_segment(name):
    coords = POINT_CLOUDS[name]
    merged_hull = list(
        iter_prefix_hulls(
            coords, [*np.array_split(np.arange(len(coords)), 5)[::-1], np.array([0])]
        )
    )[-1]
    for hull in (find_hull_indices(coords), merged_hull):
        for start, end in np.random.default_rng(3).choice(coords, (300, 2)):
            assert (
                hull[find_farthest_point(coords[hull], start, end)[0]]
                == find_farthest_point(coords, start, end)[0]
            )


def test_hulls_have_few_points():
    assert (
        max(
            len(find_hull_indices(coords))
            for coords in (
                make_noise(100_000),
                make_noisy_laps(100_000),
                make_spiral(100_000),
            )
        )
        < 150
    )


@pytest.mark.parametrize("way", [1, -1])
def test_chain_traversal_of_long_block_matches_reference_splits(way):
    coords = make_spiral(5000)[::way]
    expected = [0 if way == 1 else 4999]
    while True:
        start, end = (expected[-1], 4999) if way == 1 else (0, expected[-1])
        offset, distance = find_farthest_point(
            coords[start:end], coords[start], coords[end]
        )
        if distance <= 0.00005:
            break
        expected.append(start + offset)
    block = pa.table(
        {"lon": coords.real, "lat": coords.imag, "is_own": np.ones(5000, bool)}
    )
    assert laps._make_chain_traverser(block, way, 0.00005)(expected[0]) == (
        expected,
        None,
    )
    assert len(expected) > 300


@pytest.mark.parametrize("count", [1500, 12_000])
def test_spirals_take_one_pass_regardless_of_length(
    spark, limit_task_rows, monkeypatch, count
):
    limit_task_rows(600)
    passes = []
    monkeypatch.setattr(
        simplify,
        "block_rims",
        lambda points_df: passes.append(1) or laps.block_rims(points_df),
    )
    routes = [
        make_spiral(count),
        make_spiral(count)[::-1],
        np.linspace(0, 1 + 1j, count),
    ]
    assert run_simplification(spark, routes) == sorted(map(plain_vertices, routes))
    assert len(passes) == 1


def test_noisy_laps_and_random_walk_take_few_passes(
    spark, limit_task_rows, monkeypatch
):
    limit_task_rows(600)
    passes = []
    monkeypatch.setattr(
        simplify,
        "block_rims",
        lambda points_df: passes.append(1) or laps.block_rims(points_df),
    )
    routes = [make_noisy_laps(8000), np.round(np.cumsum(make_noise(8000)) / 1e4, 5)]
    assert run_simplification(spark, routes) == sorted(map(plain_vertices, routes))
    assert len(passes) <= 6


def test_chunk_with_oversized_hull_is_split_in_half(spark, limit_task_rows):
    limit_task_rows(6000)
    arc = np.exp(1j * np.linspace(0, 3, 2 * laps.MAX_HULL_POINTS))
    assert run_simplification(spark, [arc]) == [plain_vertices(arc)]
