"""Published track ids and MD5 digests, used to compare an archive with external copies."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, md5

from cairnway.functions import named_columns
from cairnway.functions.geometry import POINT_HEADER, VERTEX_BYTES, pack_vertices
from cairnway.functions.identity import track_uid, track_uuid5
from cairnway.functions.numbers import grid_cell
from cairnway.operators.copies import SHAPE_CELLS_PER_DEGREE
from cairnway.operators.movement import sequence_by_track
from cairnway.operators.segments import PIECE_AGGREGATES
from cairnway.operators.sequences import BLOCK, Sequences
from cairnway.schemas import ARCHIVE_KEY, TRACK_KEY

# Separator between consecutive points in each digest's hash input.
_SEPARATORS = {
    "content_digest": ";",
    "geometry_digest": ";",
    "exact_geometry_digest": ",",
}


def get_track_identifiers(points: DataFrame) -> DataFrame:
    """Return one row per recorded track with both of its ids, its point count and its lowest point id."""
    natural_key = [*ARCHIVE_KEY, "source", "source_file", "track_name", "track_fid"]
    tracks = points.groupBy(*natural_key).agg(
        *named_columns(first_point_id="min(point_id)", points="count(*)")
    )
    id_columns = named_columns(track_uid=track_uid(), track_uuid5=track_uuid5())
    return tracks.select("first_point_id", *natural_key, *id_columns, "points")


def summary_digest() -> Column:
    """Return the MD5 of a span's `start_time`, `end_time` and `points`."""
    return expr(
        "md5(unix_micros(start_time) || '::' || unix_micros(end_time) || '::' || points)"
    )


def compute_track_digests(points: DataFrame) -> DataFrame:
    """Compute per-track digests of timestamps, summary (span and point count), rounded geometry and exact geometry.

    The hash input is built per block. MD5 is sequential, so the blocks of a hot track are then
    streamed through a single hasher in order.
    """
    tracks = sequence_by_track(points)
    digests = _build_block_hash_inputs(tracks.ordinary_groups).withColumns(
        {name: md5(name) for name in _SEPARATORS}
    )
    if tracks.is_cut:
        blocks = (
            _build_block_hash_inputs(tracks.hot_groups)
            .repartition(*TRACK_KEY)
            .sortWithinPartitions(*TRACK_KEY, BLOCK)
        )
        blocks = blocks.select(*TRACK_KEY, *_SEPARATORS)
        spans = tracks.hot_groups.frame.groupBy(*TRACK_KEY).agg(
            *named_columns(**PIECE_AGGREGATES)
        )
        hot_digests = blocks.mapInArrow(_hash_blocks, blocks.schema).join(
            spans, list(TRACK_KEY)
        )
        digests = digests.drop(BLOCK).unionByName(hot_digests)
    return digests.withColumn("summary_digest", summary_digest()).select(
        *TRACK_KEY,
        "points",
        "content_digest",
        "summary_digest",
        "geometry_digest",
        "exact_geometry_digest",
    )


def _build_block_hash_inputs(tracks: Sequences) -> DataFrame:
    """Return one row per block with its span and its portion of each digest's hash input."""
    sorted_fixes_sql = "sort_array(collect_list(struct(unix_micros(time) AS micros, point_id, lon, lat, lat_cell, lon_cell)))"
    cells_sql = (
        "transform(vertices, vertex -> vertex.lat_cell || '::' || vertex.lon_cell)"
    )
    hex_points_sql = f"regexp_replace(hex(packed), '.{{{2 * VERTEX_BYTES}}}', ',{POINT_HEADER.hex()}$0')"
    hash_inputs = named_columns(
        content_digest="array_join(CAST(fixes.micros AS array<string>), ';')",
        geometry_digest=f"if(size(vertices) > 0, array_join({cells_sql}, ';'), NULL)",
        exact_geometry_digest=f"if(size(vertices) > 0, substr({hex_points_sql}, 2), NULL)",
    )
    return (
        tracks.frame.withColumns(grid_cell(SHAPE_CELLS_PER_DEGREE))
        .groupBy(*tracks.block_keys)
        .agg(*named_columns(**PIECE_AGGREGATES, fixes=sorted_fixes_sql))
        .withColumn(
            "vertices", expr("filter(fixes, fix -> fix.lat + fix.lon IS NOT NULL)")
        )
        .withColumn("packed", pack_vertices("vertices"))
        .select(*tracks.block_keys, *PIECE_AGGREGATES, *hash_inputs)
    )


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally hash each track's consecutive blocks and yield one row of digests per track."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (archive_id, uid), blocks in groupby(rows, itemgetter(*TRACK_KEY)):
        hashers = {}
        for block in blocks:
            for name, separator in _SEPARATORS.items():
                if block[name] is None:
                    continue
                if name in hashers:
                    hashers[name].update((separator + block[name]).encode())
                else:
                    hashers[name] = hashlib.md5(
                        block[name].encode(), usedforsecurity=False
                    )
        digests = {
            name: [hashers[name].hexdigest() if name in hashers else None]
            for name in _SEPARATORS
        }
        columns = {
            name: pa.array(digest, pa.string()) for name, digest in digests.items()
        }
        yield pa.record_batch(
            {"archive_id": [archive_id], "track_uid": [uid], **columns}
        )
