"""Find tracks that follow nearly the same route, regardless of who recorded them or when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from cairnway.functions import named_columns
from cairnway.functions.identity import multiset_fingerprint
from cairnway.functions.numbers import grid_cell
from cairnway.operators.pairing import join_many_to_many
from cairnway.operators.points import ensure_track_uid
from cairnway.operators.sequences import Sequences, group_min
from cairnway.operators.skew import skew_join
from cairnway.schemas import CELL_KEY, HAS_POSITION, TRACK_KEY
from cairnway.session import checkpoint


def find_similar_routes(
    points: DataFrame,
    min_similarity: float = 0.8,
    min_cells: int = 10,
    cells_per_degree: int = 1000,
    bands: int = 32,
    hashes_per_band: int = 6,
) -> DataFrame:
    """Return pairs of tracks whose sets of grid cells have a Jaccard `similarity` of at least `min_similarity`.

    Tracks with identical cells are deduplicated into one `route`, so copies are matched once and never
    missed. Other candidates come from MinHash LSH banding and are then scored exactly. A pair with
    similarity s is missed with probability (1 - s^hashes_per_band)^bands: under 1 in 10,000 at the defaults.
    """
    size = points.count()
    fixes = ensure_track_uid(points.where(HAS_POSITION)).withColumns(
        grid_cell(cells_per_degree)
    )
    track_cells = checkpoint(
        fixes.groupBy(*TRACK_KEY, *CELL_KEY).agg(F.min("point_id").alias("id"))
    )
    aggregates = named_columns(
        cells="count(*)", footprint=multiset_fingerprint(*CELL_KEY), id="min(id)"
    )
    fingerprints = (
        track_cells.groupBy(*TRACK_KEY).agg(*aggregates).where(f"cells >= {min_cells}")
    )
    by_fingerprint = Sequences.of(fingerprints, ("cells", "footprint"), ("id",), size)
    tracks = checkpoint(
        by_fingerprint.scan(route=group_min("id")).rows.drop("footprint")
    )

    routes = tracks.where("id = route").select(*TRACK_KEY, "route", "cells")
    route_cells = skew_join(
        track_cells, routes, TRACK_KEY, "inner", ("id",), size
    ).select("route", "cells", *CELL_KEY)
    scored_pairs = _measured(
        _find_lsh_candidates(route_cells, min_similarity, bands, hashes_per_band),
        route_cells,
        size,
    )
    self_pairs = routes.selectExpr("route AS a", "route AS b", "1D AS similarity")
    return _expand_to_track_pairs(
        checkpoint(
            scored_pairs.where(f"similarity >= {min_similarity}D").union(self_pairs)
        ),
        tracks,
    )


def _find_lsh_candidates(
    route_cells: DataFrame, min_similarity: float, bands: int, hashes_per_band: int
) -> DataFrame:
    """Return pairs of routes with compatible sizes whose MinHash signatures match in at least one band."""
    minhashes = [f"min(xxhash64(cell, {i}))" for i in range(bands * hashes_per_band)]
    band_hashes = ", ".join(
        f"xxhash64({', '.join(minhashes[band::bands])})" for band in range(bands)
    )
    buckets = checkpoint(
        route_cells.withColumn("cell", xxhash64(*CELL_KEY))
        .groupBy("route", "cells")
        .agg(expr(f"array({band_hashes}) AS buckets"))
        .selectExpr("route", "cells", "explode(buckets) AS bucket")
    )
    join_sides = (
        buckets.selectExpr("bucket", f"route AS {side}", f"cells AS {side}_cells")
        for side in "ab"
    )
    candidate_filter = f"a < b AND least(a_cells, b_cells) / greatest(a_cells, b_cells) >= {min_similarity}D"
    return checkpoint(
        join_many_to_many(*join_sides, ("bucket",))
        .where(candidate_filter)
        .drop("bucket")
        .distinct()
    )


def _measured(candidates: DataFrame, route_cells: DataFrame, size: int) -> DataFrame:
    """Compute each candidate pair's exact Jaccard similarity, comparing 64 cells at a time as 8x8 tile bitmaps."""
    tile = expr(
        "shiftleft(shiftright(lat_cell, 3), 32) + shiftright(lon_cell, 3) AS tile"
    )
    bitmap = expr(
        "bit_or(shiftleft(1L, int(8 * (lat_cell & 7) + (lon_cell & 7)))) AS bits"
    )
    tiles = checkpoint(route_cells.groupBy("route", tile).agg(bitmap))
    candidate_tiles = join_many_to_many(
        candidates, tiles.toDF("a", "tile", "a_bits"), ("a",)
    )
    return (
        skew_join(
            candidate_tiles,
            tiles.toDF("b", "tile", "b_bits"),
            ("b", "tile"),
            "inner",
            ("a",),
            size,
        )
        .groupBy("a", "b", "a_cells", "b_cells")
        .agg(expr("sum(bit_count(a_bits & b_bits)) AS common"))
        .selectExpr("a", "b", "common / (a_cells + b_cells - common) AS similarity")
    )


def _expand_to_track_pairs(matches: DataFrame, tracks: DataFrame) -> DataFrame:
    """Expand each matching pair of routes into all pairs of their tracks."""
    for side in "ab":
        route_tracks = tracks.selectExpr(
            f"route AS {side}", f"struct(archive_id, track_uid) AS {side}_track"
        )
        matches = join_many_to_many(matches, route_tracks, (side,))
    return (
        matches.where("a != b OR a_track < b_track")
        .selectExpr(
            "least(a_track, b_track) AS first",
            "greatest(a_track, b_track) AS second",
            "similarity",
        )
        .select("first.*", "second.*", "similarity")
        .toDF("archive_a", "track_uid_a", "archive_b", "track_uid_b", "similarity")
    )
