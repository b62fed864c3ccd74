"""Spatial operators: Z-order clustering, bounding-box filtering and detection of track visits to areas."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from cairnway.functions import named_columns
from cairnway.operators.sequences import Sequences, before, running_count
from cairnway.schemas import TRACK_KEY

# Bits per axis of the Z-order curve, giving cells of about two metres.
_CURVE_BITS = 24
# Parquet evaluates one predicate per box against every row group, so boxes are merged into at most this many.
_MAX_PUSHDOWN_BOXES = 32


@dataclass(frozen=True)
class Box:
    """A bounding box in degrees with inclusive bounds. If `west` is greater than `east`, it crosses the antimeridian."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self):
        if not (
            -90 <= self.south <= self.north <= 90
            and abs(self.west) <= 180
            and abs(self.east) <= 180
        ):
            raise ValueError(f"{self} is not on the map")

    def halves(self) -> list[Box]:
        """Split the box at the antimeridian, returning one or two boxes that cover the same area."""
        return (
            [self]
            if self.west <= self.east
            else [replace(self, east=180), replace(self, west=-180)]
        )


def sort_by_z_order(points: DataFrame, num_partitions: int) -> DataFrame:
    """Sort points with coordinates in Z-order for spatial locality. The input is evaluated twice."""
    cell_cols = named_columns(
        _x=f"bigint((lon + 180) / 361 * {2**_CURVE_BITS})",
        _y=f"bigint((lat + 90) / 361 * {2**_CURVE_BITS})",
    )
    interleaved_bits = (
        f"shiftleft(_x & {2**bit}, {bit}) | shiftleft(_y & {2**bit}, {bit + 1})"
        for bit in range(_CURVE_BITS)
    )
    indexed_points = points.select("*", *cell_cols).select(
        *points.columns, expr(" | ".join(interleaved_bits)).alias("_z")
    )
    # Including `point_id` spreads a skewed cell across partitions.
    return (
        indexed_points.repartitionByRange(num_partitions, "_z", "point_id")
        .sortWithinPartitions("_z", "point_id")
        .drop("_z")
    )


def bbox_pushdown_filter(boxes: Collection[Box]) -> Column:
    """Build a predicate that is true whenever a row's `bbox` intersects a box. Parquet uses it to skip row groups."""
    split_boxes = sorted(
        (half for box in boxes for half in box.halves()), key=attrgetter("west")
    )
    predicates = (
        (col("bbox.ymax") >= min(box.south for box in group))
        & (col("bbox.ymin") <= max(box.north for box in group))
        & (col("bbox.xmax") >= min(box.west for box in group))
        & (col("bbox.xmin") <= max(box.east for box in group))
        for group in batched(
            split_boxes, math.ceil(len(split_boxes) / _MAX_PUSHDOWN_BOXES) or 1
        )
    )
    return reduce(or_, predicates, lit(False))


def within_areas(points: DataFrame, areas: Mapping[str, Box]) -> DataFrame:
    """Return one row per point and containing area, with its `area_name`. Points must have a `bbox` column."""
    named_boxes = [
        (name, half) for name, area in areas.items() for half in area.halves()
    ]
    names = lit([name for name, _ in named_boxes]).cast("array<string>")
    south, north, west, east = (
        lit([float(getattr(half, side)) for _, half in named_boxes])
        for side in ("south", "north", "west", "east")
    )

    def contains_point(_: Column, i: Column) -> Column:
        return col("lat").between(south[i], north[i]) & col("lon").between(
            west[i], east[i]
        )

    return points.where(bbox_pushdown_filter(areas.values())).select(
        explode(F.filter(names, contains_point)).alias("area_name"), "*"
    )


def area_visits(vertices: DataFrame, areas: Mapping[str, Box]) -> DataFrame:
    """Return one row per run of consecutive track points within an area, numbered per area and track.

    `vertices` must have `vertex_no` (index within the track) and `step_m` (distance from the previous vertex).
    A gap in `vertex_no` means the track left the area, so points outside the areas need not be read.
    """
    group_keys = ("area_name", *TRACK_KEY)
    area_vertices = within_areas(vertices, areas).select(
        *group_keys, "vertex_no", "time", "step_m"
    )
    visit_aggs = named_columns(
        entry_time="min(time)",
        exit_time="max(time)",
        points="count(*)",
        distance_m="sum(if(enters, 0, step_m))",
    )
    return (
        Sequences.of(area_vertices, group_keys, ("vertex_no",))
        .scan(last_inside=before("vertex_no"))
        .with_columns(enters="NOT last_inside <=> vertex_no - 1")
        .scan(visit_no=running_count("enters"))
        .rows.groupBy(*group_keys, "visit_no")
        .agg(*visit_aggs)
    )
