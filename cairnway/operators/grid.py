"""Grid-based elevation imputation. Points in the same cell are assumed to share a ground elevation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, explode, expr, lit

from cairnway.functions import named_columns
from cairnway.functions.numbers import grid_cell, round_half_away
from cairnway.operators.bloom import choose_filter_key, bloom_semi_join
from cairnway.operators.points import ensure_track_uid, union_sources
from cairnway.operators.sequences import Sequences, group_sum
from cairnway.operators.skew import skew_join
from cairnway.schemas import CELL_KEY, HAS_VALID_ELEVATION, HAS_POSITION, TRACK_KEY
from cairnway.session import checkpoint, task_rows
from cairnway.sources.filesystem import checkpoint_as_table

# Cells are about 11 m wide for recorded elevations and about 220 m wide for the terrain model.
GRID_CELLS_PER_DEGREE = 10_000
TERRAIN_CELLS_PER_DEGREE = 500
# Stored grids are clustered by tiles of about 1.4 km.
GRID_TILE = ("shiftright(lat_cell, 7)", "shiftright(lon_cell, 7)")
# Keys for a cell and for tiles up to 1,024 cells a side. At that size, the whole globe fits in a default Bloom filter.
_CELL_AND_TILE_KEYS = [
    f"shiftleft(shiftright(lat_cell, {k}), 32) + shiftright(lon_cell, {k})"
    for k in range(11)
]

NEEDS_ELEVATION = f"ele IS NULL AND {HAS_POSITION}"

NEIGHBOUR_OFFSETS = tuple(
    (north, east) for north in (-1, 0, 1) for east in (-1, 0, 1) if north or east
)


def neighbour_cells_sql(offsets: Sequence[tuple[int, int]] = NEIGHBOUR_OFFSETS) -> str:
    """Return SQL for an array of the cells at the given offsets from a row's cell."""
    cells = (
        f"struct(lat_cell + {north} AS lat_cell, lon_cell + {east} AS lon_cell)"
        for north, east in offsets
    )
    return f"array({', '.join(cells)})"


def explode_by_precision(points: DataFrame, decimals: Sequence[int]) -> DataFrame:
    """Explode each point that has a position into one row per precision, adding `decimals` and its grid cell."""
    exploded = points.where(HAS_POSITION).withColumn(
        "decimals", explode(lit(list(decimals)))
    )
    return exploded.withColumns(
        grid_cell(
            f"CASE decimals {' '.join(f'WHEN {d} THEN {10**d}' for d in decimals)} END"
        )
    )


def build_elevation_grid(
    points: DataFrame, decimals: int | None = 2, half_even: bool = False
) -> DataFrame:
    """Aggregate non-null elevations into a count (`points`) and mean (`ele_mean`) per grid cell."""
    elevations = points.where(f"ele IS NOT NULL AND {HAS_POSITION}").withColumns(
        grid_cell(GRID_CELLS_PER_DEGREE, half_even)
    )
    return average_elevation_by_cell(elevations, decimals)


def average_elevation_by_cell(
    elevations: DataFrame, decimals: int | None = 2
) -> DataFrame:
    """Aggregate as in `build_elevation_grid`, for elevations that already have cell columns."""
    return elevations.groupBy(*CELL_KEY).agg(
        *named_columns(
            points="count(*)", ele_mean=round_half_away("avg(ele)", decimals)
        )
    )


def fill_from_grid(
    points: DataFrame,
    decimals: int | None = 2,
    half_even: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Fill each null `ele` with the mean elevation recorded in its cell, and add a `filled` flag.

    Elevations in cells with nothing to fill are pruned before the shuffle: by an exact semi join if the
    target cells are few enough to broadcast, otherwise by a Bloom filter on those cells or on the smallest
    tiles that fit in it. At most the points missing an elevation are shuffled. Set `reused` to checkpoint the
    lookup result. The mean includes every non-null elevation, so mask invalid ones first to exclude them.
    """
    maybe_checkpoint = checkpoint if reused else lambda df: df
    gridded = points.withColumns(grid_cell(GRID_CELLS_PER_DEGREE, half_even))
    gridded = gridded.withColumn("_cell", expr("shiftleft(lat_cell, 32) + lon_cell"))
    missing = gridded.where(NEEDS_ELEVATION)
    measured = gridded.where(f"ele IS NOT NULL AND {HAS_POSITION}")
    mean = round_half_away("avg(ele)", decimals).alias("_mean")
    fill_columns = {
        "ele": coalesce("ele", "_mean"),
        "filled": expr("ele IS NULL AND _mean IS NOT NULL"),
    }

    null_count = points.where("ele IS NULL").count()
    if null_count <= task_rows(points.sparkSession) // 4:
        grid = maybe_checkpoint(
            measured.join(broadcast(missing.select("_cell")), "_cell", "left_semi")
            .groupBy("_cell")
            .agg(mean)
        )
        joined = gridded.join(broadcast(grid), "_cell", "left")
    else:
        measured = bloom_semi_join(
            measured,
            missing,
            choose_filter_key(missing, _CELL_AND_TILE_KEYS, null_count),
        )
        joined = maybe_checkpoint(
            skew_join(missing, measured.groupBy("_cell").agg(mean), ("_cell",))
        )
        joined = union_sources(gridded.where(f"NOT ({NEEDS_ELEVATION})"), joined)
    return joined.withColumns(fill_columns).select(
        *dict.fromkeys([*points.columns, "filled"])
    )


def with_terrain_elevation(points: DataFrame, terrain: DataFrame) -> DataFrame:
    """Add `ground` (terrain elevation) and `on_terrain` (whether the model has the cell) to points with a position."""
    cells = terrain.selectExpr(*CELL_KEY, "ele AS ground", "true AS on_terrain")
    joined = skew_join(
        points.withColumns(grid_cell(TERRAIN_CELLS_PER_DEGREE)), cells, CELL_KEY
    )
    return joined.select(
        *points.columns, "ground", expr("on_terrain IS NOT NULL AS on_terrain")
    )


def fill_from_terrain(points: DataFrame, terrain: DataFrame) -> DataFrame:
    """Fill each null `ele` with the elevation of its terrain cell.

    `status` is 'kept', 'filled', or the reason the elevation is still null: 'no_position', 'uncovered' (the
    cell is not in the model) or 'void' (the cell has no elevation).
    """
    unchanged = points.where(f"NOT ({NEEDS_ELEVATION})").withColumn(
        "status", expr("nvl2(ele, 'kept', 'no_position')")
    )
    status = expr(
        "CASE WHEN ground IS NOT NULL THEN 'filled' WHEN on_terrain THEN 'void' ELSE 'uncovered' END"
    )
    joined = with_terrain_elevation(points.where(NEEDS_ELEVATION), terrain)
    return unchanged.unionByName(
        joined.withColumns({"ele": col("ground"), "status": status}).select(
            unchanged.columns
        )
    )


def compute_grid_prediction_error(
    points: DataFrame, decimals: Sequence[int] = (3, 4, 5)
) -> DataFrame:
    """Compute the leave-one-track-out MAE and RMSE of predicting valid elevations from cell means, per cell size."""
    cell_keys = ("decimals", *CELL_KEY)
    visit_keys = ("decimals", *CELL_KEY, *TRACK_KEY)
    elevations = explode_by_precision(
        ensure_track_uid(points.where(HAS_VALID_ELEVATION)), decimals
    ).select("point_id", *visit_keys, "ele")
    visits = elevations.groupBy(*visit_keys).agg(
        *named_columns(own_sum="sum(ele)", own_count="count(*)")
    )
    predictions = (
        Sequences.of(visits, cell_keys, TRACK_KEY, points.count())
        .scan(cell_sum=group_sum("own_sum"), cell_count=group_sum("own_count"))
        .rows.where("cell_count > own_count")
        .selectExpr(
            *visit_keys, "(cell_sum - own_sum) / (cell_count - own_count) AS prediction"
        )
    )
    errors = skew_join(elevations, predictions, visit_keys).selectExpr(
        "decimals", "ele", "prediction - ele AS miss"
    )
    all_precisions = points.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(str, decimals))})) AS decimals"
    )
    metrics = named_columns(
        tested="count(ele)",
        predicted="count(miss)",
        mae="avg(abs(miss))",
        rmse="sqrt(avg(miss * miss))",
    )
    return union_sources(errors, all_precisions).groupBy("decimals").agg(*metrics)


def propagate_elevations(points: DataFrame, max_hops: int = 5) -> DataFrame:
    """Return every visited cell, propagating valid elevations to empty cells up to `max_hops` cells away.

    Each iteration fills empty cells with the mean of their neighbours filled in the previous iteration.
    `fill_round` is the number of hops from a measured cell.
    """
    visited = checkpoint(
        points.where(HAS_POSITION)
        .withColumns(grid_cell(GRID_CELLS_PER_DEGREE))
        .groupBy(*CELL_KEY)
        .agg(expr(f"avg(if({HAS_VALID_ELEVATION}, ele, NULL)) AS ele"))
    )
    neighbours_sql = f"inline({neighbour_cells_sql()})"
    measured = visited.where("ele IS NOT NULL")
    unfilled = visited.where("ele IS NULL").select(*CELL_KEY)
    frontier = measured.join(
        unfilled.selectExpr(neighbours_sql), list(CELL_KEY), "left_semi"
    )
    filled = [measured.withColumn("fill_round", lit(0))]
    for hop in range(1, max_hops + 1):
        neighbour_means = (
            frontier.selectExpr(neighbours_sql, "ele")
            .groupBy(*CELL_KEY)
            .agg(avg("ele").alias("ele"))
        )
        joined = checkpoint_as_table(
            unfilled.join(neighbour_means, list(CELL_KEY), "left")
        )
        frontier = joined.where("ele IS NOT NULL")
        unfilled = joined.where("ele IS NULL").select(*CELL_KEY)
        filled.append(frontier.withColumn("fill_round", lit(hop)))
    return union_sources(*filled, unfilled)
