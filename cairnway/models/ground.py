"""A ground elevation model with global coverage.

The model is a pyramid of mean elevations in nested grid cells, from about 14 m to the whole globe, fitted
on both recorded elevations and the terrain model. A prediction is a weighted mean of the cells containing
a position. Finer cells weigh far more, so it falls back smoothly to coarser levels where there is no data.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, struct

from cairnway.functions import named_columns
from cairnway.operators.grid import TERRAIN_CELLS_PER_DEGREE
from cairnway.operators.points import ensure_track_uid
from cairnway.operators.skew import skew_join
from cairnway.schemas import CELL_KEY, HAS_VALID_ELEVATION, HAS_POSITION, TRACK_KEY
from cairnway.session import checkpoint
from cairnway.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A level-n cell is 2^n base cells wide. Level 4 aligns with the terrain model, and
# the last level is a single cell.
LEVELS = (0, 2, 4, 5, 6, 8, 10, 13, 30)
TERRAIN_LEVEL = 4
# A terrain cell weighs as much as this many tracks, because it has no altimeter offset.
TERRAIN_WEIGHT = 3
# Weight cap: additional tracks do not make a cell's mean a better estimate for a point within it.
_SUFFICIENT_WEIGHT = 4

# Hold out whole tracks, about 3/16 of them.
HOLDOUT_FILTER = "left(track_uid, 1) IN ('0', '1', '2')"

_PYRAMID_CELL_KEYS = ("level", *CELL_KEY)


def _base_cell(lat: str, lon: str) -> dict[str, Column]:
    """Return the level-0 cell indices for a position in terrain-cell units, offset to be non-negative."""
    offset = 360 * TERRAIN_CELLS_PER_DEGREE + 0.5
    axes = {"lat_cell": lat, "lon_cell": lon}
    return {
        name: expr(f"floor(({axis} + {offset}D) * {2**TERRAIN_LEVEL})")
        for name, axis in axes.items()
    }


def _with_base_cell(points: DataFrame) -> DataFrame:
    return points.withColumns(
        _base_cell(
            f"lat * {TERRAIN_CELLS_PER_DEGREE}", f"lon * {TERRAIN_CELLS_PER_DEGREE}"
        )
    )


def _explode_levels(cells: DataFrame, min_level: int = 0) -> DataFrame:
    exploded = cells.withColumn(
        "level", explode(lit([level for level in LEVELS if level >= min_level]))
    )
    return exploded.withColumns(
        {index: expr(f"shiftright({index}, level)") for index in CELL_KEY}
    )


def fit(points: DataFrame, terrain: DataFrame) -> DataFrame:
    """Fit the `height` and `weight` of each cell. A track counts once per cell, regardless of its point count."""
    valid_points = _with_base_cell(
        ensure_track_uid(points.where(f"{HAS_VALID_ELEVATION} AND {HAS_POSITION}"))
    )
    track_means = (
        _explode_levels(
            valid_points.groupBy(*CELL_KEY, *TRACK_KEY).agg(
                *named_columns(total="sum(ele)", fixes="count(*)")
            )
        )
        .groupBy(*_PYRAMID_CELL_KEYS, *TRACK_KEY)
        .agg(expr("sum(total) / sum(fixes) AS ele"))
        .selectExpr(*_PYRAMID_CELL_KEYS, "ele", "1 AS weight")
    )
    terrain_cells = _explode_levels(
        terrain.where("ele IS NOT NULL").withColumns(_base_cell(*CELL_KEY)),
        TERRAIN_LEVEL,
    )
    samples = track_means.unionByName(
        terrain_cells.selectExpr(
            *_PYRAMID_CELL_KEYS, "ele", f"{TERRAIN_WEIGHT} AS weight"
        )
    )
    return samples.groupBy(*_PYRAMID_CELL_KEYS).agg(
        *named_columns(height="sum(ele * weight) / sum(weight)", weight="sum(weight)")
    )


def predict(model: DataFrame, points: DataFrame) -> DataFrame:
    """Add `predicted_ele` to points that have coordinates. An empty model predicts sea level."""
    indexed_points = _with_base_cell(points)
    num_points = points.count()
    query_cells = _explode_levels(
        indexed_points.select(*CELL_KEY)
        .distinct()
        .withColumn("place", struct(*CELL_KEY))
    )
    weight_sql = f"least(weight, {_SUFFICIENT_WEIGHT}) / pow(4, level + greatest(level - {TERRAIN_LEVEL}, 0))"
    heights = (
        skew_join(
            query_cells, model, _PYRAMID_CELL_KEYS, "inner", ("place",), num_points
        )
        .groupBy("place.lat_cell", "place.lon_cell")
        .agg(expr(f"sum(height * {weight_sql}) / sum({weight_sql}) AS height"))
    )
    predictions = skew_join(indexed_points, heights, CELL_KEY, source_rows=num_points)
    return predictions.selectExpr(
        *points.columns, "coalesce(height, 0) AS predicted_ele"
    )


def learn_ground_heights(
    points: DataFrame, terrain: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit and store `ground_model`, then store and return `ground_predictions`.

    Predictions cover points without a valid elevation (role 'fill') and points of the
    held-out tracks (role 'test'). The median absolute error on the test points is logged.
    """
    role_sql = f"CASE WHEN ({HAS_VALID_ELEVATION}) IS NOT TRUE THEN 'fill' WHEN {HOLDOUT_FILTER} THEN 'test' ELSE 'train' END"
    dataset = ensure_track_uid(points.where(HAS_POSITION)).select(
        "point_id", *TRACK_KEY, "lat", "lon", "ele"
    )
    dataset = checkpoint(dataset.withColumn("role", expr(role_sql)))
    model = warehouse.store(
        "ground_model", fit(dataset.where("role = 'train'"), terrain)
    )
    to_predict = dataset.where("role != 'train'").select(
        "point_id", "role", "ele", "lat", "lon"
    )
    predictions = warehouse.store(
        "ground_predictions", predict(model, to_predict).drop("lat", "lon")
    )
    held_out = predictions.where("role = 'test'")
    metrics = held_out.selectExpr(
        "count(*)", "percentile_approx(abs(predicted_ele - ele), 0.5)"
    )
    log.info("Median absolute error on %d held-out points: %s m", *metrics.first())
    return predictions
