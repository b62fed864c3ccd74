"""Impute missing elevations from nearby points, using a radius or nearest-neighbour search.

Both searches equi-join distinct positions on grid cells, then apply an exact distance filter.
A stationary logger can record so many positions in one cell that pairwise comparison is infeasible.
Dense cells are therefore subdivided recursively. A bounding box entirely inside the radius
contributes its pre-aggregated totals, one entirely outside is pruned, and only the remaining boxes
are searched further. The result is still exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftright, struct

from cairnway.functions import named_columns
from cairnway.functions.geodesy import to_ecef
from cairnway.functions.numbers import round_half_away
from cairnway.operators.grid import NEEDS_ELEVATION
from cairnway.operators.skew import (
    SaltedRows,
    join_summary,
    skew_join,
    repartition_for_fanout,
)
from cairnway.schemas import HAS_POSITION, HAS_TIME
from cairnway.session import checkpoint

# Planar distances within this tolerance, in degrees, are treated as equal.
DISTANCE_TOLERANCE = 1e-12

# A cell with more distinct positions than this is subdivided into four along each axis. Twelve
# subdivisions reach micrometre resolution.
DENSE_CELL_THRESHOLD = 256
_SUBDIVISION_BITS = 2
_MAX_SUBDIVISIONS = 12

_POSITION_COLUMNS = ("lat", "lon")
_TARGET_WINDOW = "OVER (PARTITION BY lat, lon)"


def fill_within_radius(
    points: DataFrame, metres: float = 5, crowded: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Fill missing elevations of timestamped points with the mean elevation within `metres` on the ellipsoid.

    `donors` is the number of elevations averaged.
    """
    fill_condition = f"{NEEDS_ELEVATION} AND {HAS_TIME}"
    search = _NeighbourSearch(to_ecef(), metres, crowded, nearest_only=False)
    return _fill_with_mean(
        points,
        fill_condition,
        search.run(_aggregate_by_position(points, fill_condition)),
    )


def fill_from_nearest(
    points: DataFrame, degrees: float = 0.00005, crowded: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Fill each missing elevation with the nearest known elevation within `degrees`.

    Distance is planar, in degrees. Ties are averaged, and `donors` is the number of elevations used.
    """
    planar_axes = {"x": col("lon"), "y": col("lat")}
    search = _NeighbourSearch(
        planar_axes, degrees + 2 * DISTANCE_TOLERANCE, crowded, nearest_only=True
    )
    nearest = (
        search.run(_aggregate_by_position(points, NEEDS_ELEVATION))
        .selectExpr("*", f"min(distance) {_TARGET_WINDOW} AS least")
        .where(
            f"least <= {degrees + DISTANCE_TOLERANCE}D AND distance <= least + {DISTANCE_TOLERANCE}"
        )
    )
    return _fill_with_mean(points, NEEDS_ELEVATION, nearest)


def _aggregate_by_position(points: DataFrame, fill_condition: str) -> DataFrame:
    """Sum and count elevations per distinct position, and flag positions where any point needs filling."""
    aggregates = named_columns(
        ele_sum="sum(ele)", donors="count(ele)", wanted=f"bool_or({fill_condition})"
    )
    return checkpoint(
        points.where(HAS_POSITION).groupBy(*_POSITION_COLUMNS).agg(*aggregates)
    )


def _fill_with_mean(
    points: DataFrame, fill_condition: str, neighbours: DataFrame
) -> DataFrame:
    means = neighbours.groupBy(*_POSITION_COLUMNS).agg(
        *named_columns(
            _mean=round_half_away("sum(ele_sum) / sum(donors)", 2), donors="sum(donors)"
        )
    )
    filled = skew_join(points.where(fill_condition), means, _POSITION_COLUMNS)
    filled = filled.withColumns(
        {"ele": col("_mean"), "donors": expr("coalesce(donors, 0)")}
    )
    unchanged = points.where(f"NOT ({fill_condition})").withColumn("donors", expr("0L"))
    return unchanged.unionByName(filled.select(unchanged.columns))


@dataclass(frozen=True)
class _NeighbourSearch:
    """Spatial search from positions that need an elevation (targets) to those that have one (sites).

    A probe pairs a target with one grid cell to search.
    """

    axes: dict[str, Column]
    reach: float
    crowded: int
    nearest_only: bool

    def run(self, positions: DataFrame) -> DataFrame:
        """Return each target's matches within the search radius, with `distance`, `ele_sum` and `donors`."""
        position_count = positions.count()
        width = 4.0 * self.reach
        projected = positions.withColumns(self.axes)
        sites = projected.where("donors > 0").selectExpr(
            "ele_sum", "donors", *self._each("{0} AS site_{0}")
        )
        sites = self._in_cells(sites, width)
        probes = self._first_probes(projected.where("wanted"), width)

        matches = []
        for depth in range(_MAX_SUBDIVISIONS + 1):
            salted_probes = SaltedRows(
                probes, self._cell, _POSITION_COLUMNS, position_count
            )
            dense_cells = checkpoint(
                sites.groupBy(self._cell)
                .count()
                .where(f"count > {self.crowded}")
                .drop("count")
            )
            if depth == _MAX_SUBDIVISIONS or dense_cells.isEmpty():
                matches.append(self._measured(salted_probes, sites))
                break
            salted_sites = SaltedRows(sites, self._cell, self._each("site_{0}"))
            matches.append(
                self._measured(
                    salted_probes, salted_sites.join(dense_cells, "left_anti")
                )
            )

            width /= 2**_SUBDIVISION_BITS
            sites = checkpoint(
                self._in_cells(salted_sites.join(dense_cells, "left_semi"), width)
            )
            boxes = self._boxes_in_reach(
                checkpoint(
                    repartition_for_fanout(
                        salted_probes.join(dense_cells, "left_semi"), *_POSITION_COLUMNS
                    )
                ),
                sites,
            )
            if self.nearest_only:
                bounded = boxes.selectExpr("*", f"min(far) {_TARGET_WINDOW} AS bound")
                candidate_boxes = bounded.where(f"near <= bound + {DISTANCE_TOLERANCE}")
            else:
                contained_boxes = boxes.where(f"far <= {self.reach}D")
                matches.append(
                    contained_boxes.selectExpr(
                        *_POSITION_COLUMNS, "far AS distance", "ele_sum", "donors"
                    )
                )
                candidate_boxes = boxes.where(f"far > {self.reach}D")
            probes = candidate_boxes.select(*_POSITION_COLUMNS, *self.axes, "box.*")
        return reduce(DataFrame.unionByName, matches)

    @property
    def _cell(self) -> list[str]:
        return self._each("{0}_cell")

    def _each(self, template: str) -> list[str]:
        return [template.format(axis) for axis in self.axes]

    def _length(self, component: str) -> str:
        return f"sqrt({' + '.join(self._each(f'pow({component}, 2)'))})"

    def _in_cells(self, sites: DataFrame, width: float) -> DataFrame:
        return sites.withColumns(
            {
                f"{axis}_cell": expr(f"floor(site_{axis} / {width}D)")
                for axis in self.axes
            }
        )

    def _first_probes(self, targets: DataFrame, width: float) -> DataFrame:
        probes = targets.select(*_POSITION_COLUMNS, *self.axes)
        for axis in self.axes:
            first_cell, last_cell = (
                f"floor(({axis} {sign} {self.reach}D) / {width}D)" for sign in "-+"
            )
            probes = probes.withColumn(
                f"{axis}_cell", expr(f"explode(sequence({first_cell}, {last_cell}))")
            )
        return probes

    def _measured(self, salted_probes: SaltedRows, sites: DataFrame) -> DataFrame:
        pairs = salted_probes.join(sites, "inner").withColumn(
            "distance", expr(self._length("{0} - site_{0}"))
        )
        return pairs.where(f"distance <= {self.reach}D").select(
            *_POSITION_COLUMNS, "distance", "ele_sum", "donors"
        )

    def _boxes_in_reach(self, probes: DataFrame, sites: DataFrame) -> DataFrame:
        """Join probes to the bounding boxes of non-empty subcells in range, with `near` and `far` distance bounds."""
        bounds = {
            f"{axis}_{bound}": f"{bound}(site_{axis})"
            for axis in self.axes
            for bound in ("min", "max")
        }
        boxes = (
            sites.groupBy(self._cell)
            .agg(*named_columns(ele_sum="sum(ele_sum)", donors="sum(donors)", **bounds))
            .withColumn("box", struct(*self._cell))
            .withColumns(
                {
                    cell_column: shiftright(cell_column, _SUBDIVISION_BITS)
                    for cell_column in self._cell
                }
            )
        )
        distances = named_columns(
            near=self._length("greatest({0}_min - {0}, {0} - {0}_max, 0)"),
            far=self._length("greatest({0}_max - {0}, {0} - {0}_min)"),
        )
        pairs = join_summary(probes, boxes, self._cell, "inner", _POSITION_COLUMNS)
        return pairs.select("*", *distances).where(f"near <= {self.reach}D")
