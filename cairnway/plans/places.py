"""Export trips in a layout suited to spatial queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairnway.operators.areas import sort_by_z_order
from cairnway.operators.movement import sequence_by_track, with_steps
from cairnway.operators.points import with_geometry
from cairnway.operators.sequences import group_sum, running_count
from cairnway.plans.tracks import trip_points
from cairnway.schemas import HAS_POSITION, TRACK_KEY
from cairnway.session import checkpoint, task_rows
from cairnway.sources.filesystem import compute_table_fingerprint
from cairnway.sources.geoparquet import write_geoparquet
from cairnway.sources.inputs import read_points
from cairnway.sources.warehouse import Warehouse

SPATIAL_EXPORT_NAME = "trips_by_place"

_FIX_COLUMNS = ("point_id", *TRACK_KEY, "time", "lat", "lon", "ele")


def export_zordered_trips(
    points_path: str, warehouse: Warehouse, row_group_rows: int = 2**16
) -> DataFrame:
    """Export and return the trip points that have coordinates, for use with `areas.area_visits`.

    The output is Z-ordered GeoParquet with bounding boxes and small row groups, so spatial queries skip
    most irrelevant data. The existing export is reused if the point table is unchanged.
    """
    spark = warehouse.spark
    warehouse = warehouse.labelled(compute_table_fingerprint(spark, points_path))

    def write_export(output_dir: str) -> int:
        points = read_points(spark, points_path, geometry=False)
        trips = sequence_by_track(
            trip_points(points).select(*_FIX_COLUMNS), points.count()
        )
        valid_points = trips.scan(points=group_sum("1")).where(
            f"points > 1 AND {HAS_POSITION}"
        )
        vertices = with_steps(valid_points).scan(vertex_no=running_count()).rows
        vertices = checkpoint(
            vertices.selectExpr(*_FIX_COLUMNS, "vertex_no", "distance_m AS step_m")
        )
        sorted_vertices = sort_by_z_order(
            vertices,
            max(spark.sparkContext.defaultParallelism, trips.size // task_rows(spark)),
        )
        return write_geoparquet(
            with_geometry(sorted_vertices),
            output_dir,
            "Point",
            covering=True,
            row_group_rows=row_group_rows,
        )

    warehouse.export(SPATIAL_EXPORT_NAME, write_export)
    return warehouse.read(SPATIAL_EXPORT_NAME)
