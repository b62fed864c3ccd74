"""Spatial density of GPS fixes: heat maps, coverage and clusters of track endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from cairnway.functions import named_columns
from cairnway.functions.numbers import grid_cell
from cairnway.functions.times import utc_date
from cairnway.operators.components import connected_components
from cairnway.operators.grid import (
    NEIGHBOUR_OFFSETS,
    GRID_CELLS_PER_DEGREE,
    explode_by_precision,
    neighbour_cells_sql,
)
from cairnway.operators.points import drop_incomplete, ensure_track_uid
from cairnway.operators.skew import skew_join
from cairnway.schemas import ARCHIVE_KEY, CELL_KEY, HAS_POSITION, TRACK_KEY
from cairnway.session import checkpoint

# A HyperLogLog sketch of 2^13 registers: at most 8 KB, with a standard error of about 1.1 %.
_SKETCH_BITS = 13


def compute_visit_density(
    points: DataFrame, decimals: Sequence[int] = (2, 3, 4)
) -> DataFrame:
    """Compute exact point, track and archive counts and the latest timestamp per cell at each precision.

    Aggregates in stages (track, archive, cell) to avoid the row expansion caused by distinct counts.
    """
    cell_keys = ("decimals", *CELL_KEY)
    rollup_aggregates = {"points": "sum(points)", "last_time": "max(last_time)"}
    return (
        explode_by_precision(ensure_track_uid(points), decimals)
        .groupBy(*cell_keys, *TRACK_KEY)
        .agg(*named_columns(points="count(*)", last_time="max(time)"))
        .groupBy(*cell_keys, *ARCHIVE_KEY)
        .agg(*named_columns(**rollup_aggregates, tracks="count(*)"))
        .groupBy(*cell_keys)
        .agg(
            *named_columns(
                **rollup_aggregates, tracks="sum(tracks)", archives="count(*)"
            )
        )
        .select(*cell_keys, "points", "tracks", "archives", "last_time")
    )


def find_busiest_cells(
    points: DataFrame, share_denominator: int = 1000, cells_per_degree: int = 100
) -> DataFrame:
    """Find the cells that contain at least `1 / share_denominator` of all fixes.

    Consecutive fixes share a kilometre-wide cell, so map-side aggregation already shuffles less data than
    one frequent-items sketch per task would. `points_estimate` is therefore an exact count.
    """
    cells = points.where(HAS_POSITION).withColumns(grid_cell(cells_per_degree))
    counts = cells.groupBy(*CELL_KEY).agg(count("*").alias("points_estimate"))
    total = counts.agg(F.sum("points_estimate")).scalar()
    return counts.withColumn("total_points", total).where(
        f"points_estimate * {share_denominator} >= total_points"
    )


def build_coverage_sketches(points: DataFrame) -> DataFrame:
    """Count `points` and build a fixed-size HyperLogLog sketch of visited `cells` per archive and UTC year."""
    fixes = drop_incomplete(points).withColumns(grid_cell(GRID_CELLS_PER_DEGREE))
    sketch_sql = f"hll_sketch_agg(shiftleft(lat_cell, 32) + lon_cell, {_SKETCH_BITS})"
    return fixes.groupBy(*ARCHIVE_KEY, year(utc_date("time")).alias("year")).agg(
        *named_columns(points="count(*)", cells=sketch_sql)
    )


def estimate_coverage_totals(sketches: DataFrame) -> DataFrame:
    """Sum points and estimate distinct cells over a cube of archive and year. Null keys mark the totals."""
    aggregates = named_columns(
        points="sum(points)", cells_estimate="hll_sketch_estimate(hll_union_agg(cells))"
    )
    return sketches.cube(*ARCHIVE_KEY, "year").agg(*aggregates)


def get_track_endpoints(points: DataFrame) -> DataFrame:
    """Return the first and last complete fix of each track, or a single row if they are the same fix."""
    fix_sql = "struct(time, point_id, lat, lon)"
    endpoints = (
        ensure_track_uid(drop_incomplete(points))
        .groupBy(*TRACK_KEY)
        .agg(*named_columns(first=f"min({fix_sql})", last=f"max({fix_sql})"))
    )
    return endpoints.selectExpr(
        *TRACK_KEY, "inline(array_distinct(array(first, last)))"
    )


def frequent_places(
    points: DataFrame, min_endpoints: int = 3, cells_per_degree: int = 1000
) -> DataFrame:
    """Find common start and end locations by clustering adjacent cells with at least `min_endpoints` endpoints each.

    `place_id` is the lowest point id among a cluster's endpoints; `lat` and `lon` are their mean position.
    """
    endpoints = checkpoint(
        get_track_endpoints(points).withColumns(grid_cell(cells_per_degree))
    )
    dense_cells = (
        endpoints.groupBy(*CELL_KEY)
        .agg(*named_columns(node="min(point_id)", ends="count(*)"))
        .where(f"ends >= {min_endpoints}")
    )
    forward_neighbours_sql = neighbour_cells_sql(
        [offset for offset in NEIGHBOUR_OFFSETS if offset > (0, 0)]
    )
    adjacent_pairs = dense_cells.selectExpr(
        "node AS a", f"inline({forward_neighbours_sql})"
    ).join(dense_cells, list(CELL_KEY))
    components = connected_components(adjacent_pairs.selectExpr("a", "node AS b"))
    places = dense_cells.join(components, "node", "left").selectExpr(
        *CELL_KEY, "node", "coalesce(component, node) AS place"
    )
    aggregates = named_columns(
        place_id="min(point_id)",
        cells="count_if(point_id = node)",
        track_ends="count(*)",
        archives="count(DISTINCT archive_id)",
        lat="avg(lat)",
        lon="avg(lon)",
    )
    return (
        skew_join(endpoints, places, CELL_KEY, "inner")
        .groupBy("place")
        .agg(*aggregates)
        .drop("place")
    )
