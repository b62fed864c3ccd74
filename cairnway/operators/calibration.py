"""Estimate the altimeter offset of each track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cairnway.functions import named_columns
from cairnway.functions.numbers import grid_cell, round_half_away
from cairnway.operators.grid import GRID_CELLS_PER_DEGREE, with_terrain_elevation
from cairnway.operators.points import ensure_track_uid, union_sources
from cairnway.operators.quantiles import aggregate_with_quantiles
from cairnway.operators.sequences import Sequences
from cairnway.operators.skew import SaltedRows, skew_join
from cairnway.schemas import CELL_KEY, HAS_VALID_ELEVATION, HAS_POSITION, TRACK_KEY
from cairnway.session import checkpoint

_COMPARABLE_POINT_FILTER = f"({HAS_VALID_ELEVATION} AND {HAS_POSITION})"


def compute_terrain_bias(points: DataFrame, terrain: DataFrame) -> DataFrame:
    """Compute each track's median offset and mean absolute offset from the terrain, using valid elevations only."""
    track_points = ensure_track_uid(points).select(
        "point_id", *TRACK_KEY, "lat", "lon", "ele"
    )
    num_points = points.count()
    track_points = union_sources(
        with_terrain_elevation(track_points.where(_COMPARABLE_POINT_FILTER), terrain),
        track_points.where(f"{_COMPARABLE_POINT_FILTER} IS NOT TRUE"),
    )
    track_stats = aggregate_with_quantiles(
        Sequences.of(
            track_points.selectExpr("point_id", *TRACK_KEY, "ele - ground AS above"),
            TRACK_KEY,
            ("point_id",),
            num_points,
        ),
        {"above": {"offset_median": 0.5}},
        points="count(*)",
        compared="count(above)",
        offset_mean_abs="avg(abs(above))",
    )
    rounded_offsets = {
        name: round_half_away(name, 3) for name in ("offset_median", "offset_mean_abs")
    }
    return track_stats.select(
        *TRACK_KEY, "points", "compared", *named_columns(**rounded_offsets)
    )


def estimate_track_offsets(points: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each track's `offset_m` relative to other tracks in shared cells, without a terrain model.

    A reading is one track's mean elevation in one cell. Cell elevations and track offsets are fitted to the
    readings by alternating least squares. A cell visited by only one track just reproduces that track's
    offset, so all such cells are aggregated into one weighted reading per track before iterating.
    """
    num_points = points.count()
    valid_points = ensure_track_uid(points.where(_COMPARABLE_POINT_FILTER)).withColumns(
        grid_cell(GRID_CELLS_PER_DEGREE)
    )
    readings = checkpoint(
        valid_points.groupBy(*CELL_KEY, *TRACK_KEY).agg(
            *named_columns(reading="avg(ele)", first_id="min(point_id)")
        )
    )
    shared_cells = (
        readings.groupBy(*CELL_KEY)
        .agg(*named_columns(site="min(first_id)", tracks="count(*)"))
        .where("tracks > 1")
    )
    weighted_readings = checkpoint(
        skew_join(readings, shared_cells, CELL_KEY, spread_by=("first_id",))
        .groupBy(*TRACK_KEY, col("site").alias("shared_site"))
        .agg(
            *named_columns(
                site="coalesce(min(site), min(first_id))",
                reading="avg(reading)",
                weight="count(*)",
            )
        )
    )
    # Every iteration joins the same two partitionings of the readings, so Spark shuffles each only once.
    by_site = SaltedRows(weighted_readings.drop("shared_site"), ("site",), TRACK_KEY)
    by_track = SaltedRows(weighted_readings.drop("shared_site"), TRACK_KEY, ("site",))
    mean_offset = expr("sum(weight * (reading - level)) / sum(weight) AS offset_m")
    site_elevations = weighted_readings.groupBy("site").agg(
        expr("avg(reading) AS level")
    )
    for _ in range(iterations):
        offsets = (
            by_site.join(site_elevations, "inner").groupBy(*TRACK_KEY).agg(mean_offset)
        )
        site_elevations = (
            by_track.join(offsets, "inner")
            .groupBy("site")
            .agg(expr("avg(reading - offset_m) AS level"))
        )
    cell_counts = weighted_readings.groupBy(*TRACK_KEY).agg(
        *named_columns(cells="sum(weight)", shared_cells="count(shared_site)")
    )
    return cell_counts.join(offsets, list(TRACK_KEY)).withColumn(
        "offset_m", round_half_away("offset_m", 3)
    )
