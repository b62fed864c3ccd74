"""GeoParquet writer.

GeoParquet is Parquet with a `geo` entry in the footer metadata. Spark's writer cannot add one, so each task
writes its own partition with Arrow.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cairnway.functions.geometry import LINE_HEADER, POINT_HEADER, VERTEX_BYTES
from cairnway.sources.filesystem import Folder, get_arrow_filesystem, task_output

# A task buffers each row group while encoding it, so this bounds Python worker memory usage.
ROW_GROUP_BYTES = 16 * 2**20

_BBOX_TYPE = pa.struct(dict.fromkeys(("xmin", "ymin", "xmax", "ymax"), pa.float64()))
# A LineString header also includes a 4-byte vertex count.
_HEADER_BYTES = {"Point": len(POINT_HEADER), "LineString": len(LINE_HEADER) + 4}

# EPSG:4326 in PROJJSON. GeoParquet stores longitude first regardless of the axis order given here.
WGS84_CRS = {
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {
                "name": "Geodetic latitude",
                "abbreviation": "Lat",
                "direction": "north",
                "unit": "degree",
            },
            {
                "name": "Geodetic longitude",
                "abbreviation": "Lon",
                "direction": "east",
                "unit": "degree",
            },
        ],
    },
    "id": {"authority": "EPSG", "code": 4326},
}


def write_geoparquet(
    df: DataFrame,
    folder: str,
    geometry_type: str,
    covering: bool = False,
    row_group_rows: int = 2**20,
    folders_by: str | None = None,
) -> int:
    """Write `df`, whose `geometry` must be little-endian WKB, to a new folder and return the row count.

    Each partition is written to one file, and file names sort in partition order. `covering` adds a `bbox`
    column and declares it in the metadata so readers can skip row groups. This works best on rows sorted with
    `areas.sort_by_z_order`. `folders_by` names a column of path-safe strings to use for Hive-style partitioning.
    """
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": [geometry_type],
        "crs": WGS84_CRS,
    }
    fields = [
        field.with_nullable(True)
        for field in to_arrow_schema(df.schema)
        if field.name != folders_by
    ]
    if covering:
        column_metadata["covering"] = {
            "bbox": {bound.name: ["bbox", bound.name] for bound in _BBOX_TYPE}
        }
        fields.append(pa.field("bbox", _BBOX_TYPE))
    geo_metadata = {
        "version": "1.1.0",
        "primary_column": "geometry",
        "columns": {"geometry": column_metadata},
    }
    schema = pa.schema(fields, metadata={"geo": json.dumps(geo_metadata)})
    uri = Folder(df.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if covering:
            batches = (
                batch.append_column(
                    "bbox", _compute_bounding_boxes(batch["geometry"], geometry_type)
                )
                for batch in batches
            )
        for subfolder, keyed_batches in groupby(
            _split_by_partition_column(batches, folders_by), itemgetter(0)
        ):
            row_groups = _iter_row_groups(
                map(itemgetter(1), keyed_batches), row_group_rows
            )
            num_rows = _write_file(
                uri + subfolder,
                TaskContext.get().partitionId(),
                schema,
                row_groups,
                row_group_rows,
            )
            yield pa.record_batch({"written": [num_rows]})

    df = df.sortWithinPartitions(folders_by) if folders_by else df
    rows_written = (
        df.mapInArrow(write_partition, "written bigint")
        .selectExpr("sum(written)")
        .first()[0]
    )
    # Write an empty file if there are no rows, so readers can still infer the schema.
    return rows_written or _write_file(uri, 0, schema, (), row_group_rows)


def _compute_bounding_boxes(geometries: pa.Array, geometry_type: str) -> pa.Array:
    """Return the bounding box of each geometry, or null for null geometries.

    Boxes do not wrap, so a line crossing the antimeridian spans its full minimum-to-maximum longitude range.
    """
    vertex_buffers = [
        wkb[_HEADER_BYTES[geometry_type] :] if wkb else bytes(VERTEX_BYTES)
        for wkb in geometries.to_pylist()
    ]
    vertex_counts = np.fromiter(map(len, vertex_buffers), np.int64) // VERTEX_BYTES
    vertices = np.frombuffer(b"".join(vertex_buffers), "<f8").reshape(-1, 2)
    bounds = [
        ufunc.reduceat(coords, vertex_counts.cumsum() - vertex_counts)
        for ufunc in (np.minimum, np.maximum)
        for coords in vertices.T
    ]
    return pa.StructArray.from_arrays(
        bounds, fields=list(_BBOX_TYPE), mask=geometries.is_null()
    )


def _split_by_partition_column(
    batches: Iterable[pa.RecordBatch], partition_col: str | None
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        if partition_col is None:
            yield "", batch
            continue
        for value in batch[partition_col].unique():
            yield f"/{partition_col}={value}", batch.filter(
                pc.equal(batch[partition_col], value)
            ).drop_columns(partition_col)


def _write_file(
    uri: str,
    partition_id: int,
    schema: pa.Schema,
    row_groups: Iterable[pa.Table],
    row_group_rows: int,
) -> int:
    filesystem, folder = get_arrow_filesystem(uri)
    num_rows = 0
    with (
        task_output(filesystem, f"{folder}/part-{partition_id:07d}.parquet") as stream,
        pq.ParquetWriter(stream, schema) as writer,
    ):
        for row_group in row_groups:
            writer.write_table(row_group.cast(schema), row_group_rows)
            num_rows += row_group.num_rows
    return num_rows


def _iter_row_groups(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches into row groups, yielding each as soon as it reaches `max_rows` or `ROW_GROUP_BYTES`."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        while batch.num_rows:
            chunk = batch[: max_rows - num_rows]
            batch = batch[max_rows - num_rows :]
            buffer.append(chunk)
            num_rows = num_rows + chunk.num_rows
            num_bytes = num_bytes + chunk.nbytes
            if num_rows == max_rows or num_bytes >= ROW_GROUP_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)
