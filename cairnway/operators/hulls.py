"""Task-local planar geometry for a block of fixes. Coordinates are complex numbers of the form lon + i lat."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from cairnway.operators.proximity import DISTANCE_TOLERANCE

# A fix this far inside a hull cannot tie with the farthest fix, even with rounding error.
_HULL_TOLERANCE = 100 * DISTANCE_TOLERANCE


def to_complex_coords(fixes: pa.Table) -> np.ndarray:
    return fixes["lon"].to_numpy() + 1j * fixes["lat"].to_numpy()


def segment_distances(
    px: np.ndarray, py: np.ndarray, dx: np.ndarray | float, dy: np.ndarray | float
) -> np.ndarray:
    """Return the distances from points (px, py) to the segments between the origin and (dx, dy)."""
    length_sq = dx * dx + dy * dy
    projection = np.clip(
        (px * dx + py * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1
    )
    return np.hypot(px - projection * dx, py - projection * dy)


def find_hull_indices(coords: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the first and last points and of those on or just inside the convex hull.

    Distance to a segment is convex, so for any segment these include the farthest point and the
    earliest point that ties with it. Only the first occurrence of duplicate coordinates is needed.
    """
    unique_coords, first_indices = np.unique(coords, return_index=True)
    return np.union1d(first_indices[_quickhull(unique_coords)], [0, len(coords) - 1])


def iter_prefix_hulls(
    coords: np.ndarray, chunks: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """For each chunk of indices into `coords`, yield the hull indices of all preceding chunks combined."""
    prefix_hull = np.empty(0, int)
    for chunk in chunks:
        yield prefix_hull
        prefix_hull = np.union1d(prefix_hull, chunk)
        prefix_hull = prefix_hull[find_hull_indices(coords[prefix_hull])]


def _quickhull(coords: np.ndarray) -> np.ndarray:
    """Run Quickhull on sorted, distinct points, expanding all edges at once and pruning points well inside the polygon."""
    baseline_areas = np.abs(_cross(coords[-1] - coords[0], coords - coords[0]))
    triangle = [0, len(coords) - 1, baseline_areas.argmax()]
    if baseline_areas.max() <= _HULL_TOLERANCE * abs(coords[-1] - coords[0]):
        return np.arange(len(coords))
    centred = coords - coords[triangle].mean()
    candidates = np.argsort(np.angle(centred))
    is_vertex = np.isin(candidates, triangle)
    while True:
        vertices = centred[candidates[is_vertex]]
        edges = np.roll(vertices, -1) - vertices
        areas = _cross(vertices, edges)
        if (areas <= _HULL_TOLERANCE * np.abs(edges)).any():
            return candidates
        # A point's relative depth is 1 at the centre and 0 on the edge of its angular sector.
        edge_indices = (np.cumsum(is_vertex) - 1) % len(vertices)
        depths = (
            _cross(edges[edge_indices], centred[candidates] - vertices[edge_indices])
            / areas[edge_indices]
        )
        outside = np.flatnonzero(depths < 0)
        outside = outside[np.argsort(depths[outside])]
        is_vertex[outside[np.unique(edge_indices[outside], return_index=True)[1]]] = (
            True
        )
        is_candidate = depths * (areas / np.abs(edges)).min() <= _HULL_TOLERANCE
        candidates = candidates[is_candidate]
        is_vertex = is_vertex[is_candidate]
        if not len(outside):
            return candidates


def _cross(a: np.ndarray | complex, b: np.ndarray) -> np.ndarray:
    return a.real * b.imag - a.imag * b.real
