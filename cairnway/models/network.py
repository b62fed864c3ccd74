"""Infer a path network from many noisy GPS tracks.

1. Resample steps at even intervals and aggregate them into small grid cells.
2. Shift each cell to the weighted mean of nearby traffic (mean shift), moving it onto the centre line.
3. Select the busiest cells as nodes, no two closer than the spacing, and assign each cell to its nearest node.
4. Connect consecutively visited nodes, then prune low-traffic edges, shortcuts and short dead ends.
5. Group the chains of edges between junctions into paths.

Positions are ECEF coordinates in metres, so there is no antimeridian discontinuity. Only neighbouring cells
are compared, and their number is bounded by geometry regardless of traffic. Steps are partitioned by tile
before resampling, and cells before pairing, so neither samples nor pairs are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from cairnway.functions import named_columns
from cairnway.functions.geodesy import ECCENTRICITY_SQ, EQUATOR_RADIUS_M, to_ecef
from cairnway.functions.geometry import line_wkb, pack_vertices
from cairnway.operators.components import connected_components
from cairnway.operators.interpolation import interpolate
from cairnway.operators.movement import MAX_SPEED_KMH, compute_track_steps
from cairnway.operators.points import mask_elevation, union_sources
from cairnway.operators.sequences import Sequences, group_sum
from cairnway.operators.skew import SaltedRows, skew_join
from cairnway.session import (
    checkpoint,
    checkpoint_preserving_partitioning,
    estimate_num_partitions,
    row_count,
    setting_held,
    task_rows,
)
from cairnway.sources.filesystem import checkpoint_as_table
from cairnway.sources.geoparquet import write_geoparquet
from cairnway.sources.warehouse import Warehouse

_AXES = "xyz"
# Bits per axis when a cell's three indices are packed into one integer.
_INDEX_BITS = 21
# Tile width in cells or search radii. Large enough that few rows are replicated across tile boundaries.
_TILE_SPAN = 64
# When disabled, Spark can join tables partitioned by just one of the join keys without a shuffle.
_CO_PARTITION_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class NetworkRules:
    """Thresholds for path network inference."""

    spacing_m: float = 30
    min_passes: int = 2
    # Steps above these limits are treated as recording pauses and positioning errors, respectively.
    max_step_s: float = 300
    max_kmh: float = MAX_SPEED_KMH
    # A longer step may have cut corners, so its total weight is capped at this value and spread over its length.
    trusted_step_m: float = 200
    # Traffic below this fraction of the busiest neighbour's is treated as noise around that neighbour.
    scatter_share: float = 0.1
    # Isolated paths with fewer nodes are dropped as chance overlaps of unrelated tracks.
    min_isolated_nodes: int = 6


DEFAULT_RULES = NetworkRules()


def build_path_network(
    points: DataFrame, rules: NetworkRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per vertex of each path's centre line, numbered in order, with its position and elevation.

    Paths meet at vertices with the same `node_id`. `degree` is the number of edges at a node: 1 at
    a dead end, 3 or more at a junction. `passes` counts distinct (archive, hour) pairs, so duplicate
    recordings are not counted twice; nodes with fewer than `min_passes` are excluded.
    """
    spacing_m = rules.spacing_m
    if spacing_m / 2 < EQUATOR_RADIUS_M / 2 ** (_INDEX_BITS - 1):
        raise ValueError(
            f"A spacing of {spacing_m} m is finer than the cells can be numbered"
        )
    num_points = points.count()
    num_partitions = estimate_num_partitions(points.sparkSession, 2 * num_points)
    moves = checkpoint_preserving_partitioning(
        _aggregate_moves(points, spacing_m / 2, rules, num_points, num_partitions)
    )
    shifted_cells = checkpoint(
        _mean_shift_cells(moves, spacing_m * 2 / 3, rules.min_passes)
    )
    moves = _join_moves_to_nodes(
        moves, _assign_nearest_nodes(shifted_cells, spacing_m), num_partitions
    )

    pass_counts = moves.groupBy("node_id").agg(
        *named_columns(passes="count(DISTINCT visit)")
    )
    nodes = checkpoint(
        _aggregate_centroids(moves, "node_id", ele="avg(ele)").join(
            pass_counts, "node_id"
        )
    )
    edges = checkpoint(
        _prune_dead_ends(_prune_shortcuts(_build_edges(moves, nodes, rules)))
    )
    position_cols = named_columns(
        lat=f"degrees(atan2(z, {1 - ECCENTRICITY_SQ}D * hypot(x, y)))",
        lon="degrees(atan2(y, x))",
    )
    vertices = (
        _build_paths(edges).join(nodes, "node_id").join(_degrees(edges), "node_id")
    )
    paths = (
        Sequences.of(vertices, ("path_id",), ("vertex_no",), num_points)
        .scan(dead_ends=group_sum("int(degree = 1)"), length=group_sum("1"))
        .where(f"dead_ends < 2 OR length >= {rules.min_isolated_nodes}")
        .with_columns(recorded_ele="ele")
    )
    # Keep the recorded elevation at junctions, since each adjoining path would interpolate a different value.
    elevation = expr("if(degree > 2, recorded_ele, ele) AS ele")
    return interpolate(paths).rows.select(
        "path_id", "vertex_no", "node_id", *position_cols, elevation, "degree", "passes"
    )


def learn_network(
    points: DataFrame, warehouse: Warehouse, rules: NetworkRules = DEFAULT_RULES
) -> DataFrame:
    """Store and return `network_vertices`, and export the centre lines as `network_lines`."""
    vertices = warehouse.store("network_vertices", build_path_network(points, rules))
    # Encode long paths in chunks, so a single task only has to concatenate the encoded bytes.
    chunk_id = expr(f"vertex_no DIV {task_rows(warehouse.spark)} AS part")
    sorted_vertices_sql = "sort_array(collect_list(struct(vertex_no, lon, lat, ele)))"
    path_aggs = named_columns(
        passes="sum(passes) / sum(size(course))",
        heights="flatten(sort_array(collect_list(struct(part, course.ele AS heights))).heights)",
        packed="listagg(packed) WITHIN GROUP (ORDER BY part)",
    )
    lines = (
        vertices.groupBy("path_id", chunk_id)
        .agg(*named_columns(passes="sum(passes)", course=sorted_vertices_sql))
        .withColumn("packed", pack_vertices("course"))
        .groupBy("path_id")
        .agg(*path_aggs)
        .select("path_id", "passes", "heights", line_wkb("packed").alias("geometry"))
    )
    warehouse.export(
        "network_lines",
        lambda output_dir: write_geoparquet(lines, output_dir, "LineString"),
    )
    return vertices


def _aggregate_moves(
    points: DataFrame,
    cell_m: float,
    rules: NetworkRules,
    size: int,
    num_partitions: int,
) -> DataFrame:
    """Aggregate the metres travelled (`weight`) and their centroid per `visit`, `from_cell` and `cell`.

    The result is partitioned by `patch`: the tile, salted by visit if the tile is skewed.
    """

    def interpolate_sql(axis: str, part: str) -> str:
        return f"(from_{axis} * (1 - {part} / parts) + {axis} * ({part} / parts))"

    def cell_id_sql(part: str, span: int = 1) -> str:
        indices = (
            f"floor({interpolate_sql(axis, part)} / {cell_m}D)" for axis in _AXES
        )
        return _pack_indices_sql(
            f"shiftright({index}, {span.bit_length() - 1})" for index in indices
        )

    start_coords = {
        f"from_{axis}": value
        for axis, value in to_ecef("previous.lat", "previous.lon").items()
    }
    step_cols = named_columns(
        **start_coords,
        **to_ecef(),
        parts=f"ceil(distance_m / {cell_m}D)",
        visit="xxhash64(archive_id, unix_seconds(time) DIV 3600)",
    )
    tile_sql = cell_id_sql("part", _TILE_SPAN)
    steps = (
        compute_track_steps(mask_elevation(points))
        .rows.where(
            f"time_delta <= {rules.max_step_s} AND speed_kmh <= {rules.max_kmh} AND distance_m > 0"
        )
        .select("distance_m", "ele", "ele_change", *step_cols)
        .withColumn(
            "tile",
            expr(
                f"explode(array_distinct(transform(sequence(1, parts), part -> {tile_sql})))"
            ),
        )
    )
    samples = (
        SaltedRows(steps, ("tile",), ("visit",), size)
        .with_share("patch")
        .repartition(num_partitions, "patch")
        .withColumn("part", expr("explode(sequence(1, parts))"))
        .where(f"tile = {tile_sql}")
        .select(
            "patch",
            "visit",
            *named_columns(
                from_cell=cell_id_sql("(part - 1)"),
                cell=cell_id_sql("part"),
                weight=f"least(distance_m, {rules.trusted_step_m}D) / parts",
                ele="ele - coalesce(ele_change, 0) * (1 - part / parts)",
                **{axis: interpolate_sql(axis, "part") for axis in _AXES},
            ),
        )
    )
    return _aggregate_centroids(
        samples, "patch", "visit", "from_cell", "cell", ele="avg(ele)"
    )


def _pack_indices_sql(indices: Iterable[str]) -> str:
    return " + ".join(
        f"shiftleft({index}, {i * _INDEX_BITS})" for i, index in enumerate(indices)
    )


def _aggregate_centroids(df: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    centroid_aggs = {axis: f"sum({axis} * weight) / sum(weight)" for axis in _AXES}
    return df.groupBy(*keys).agg(
        *named_columns(weight="sum(weight)", **centroid_aggs, **extra_aggs)
    )


def _mean_shift_cells(moves: DataFrame, radius_m: float, min_passes: int) -> DataFrame:
    """Shift each cell to the centroid of the traffic within `radius_m`, with its floored log2 weight as `level`.

    Most cells are near only a single visit and are dropped here, unless `min_passes` is below 2.
    """
    visit_bounds = {"lowest": "min(lowest)", "highest": "max(highest)"}
    cells = checkpoint(
        _aggregate_centroids(
            moves.selectExpr("*", "visit AS lowest", "visit AS highest"),
            "cell",
            **visit_bounds,
        )
    )
    neighbours = _find_neighbours(cells, radius_m, row_count(cells)).withColumn(
        "origin", col("origin.cell")
    )
    centroids = _aggregate_centroids(
        neighbours, "tile", "origin", **visit_bounds
    ).where(f"lowest < highest OR {min_passes} < 2")
    return centroids.selectExpr(
        "origin AS cell", "floor(log2(weight)) AS level", *_AXES
    )


def _euclidean_distance_sql(a: str, b: str) -> str:
    return f"sqrt({' + '.join(f'pow({a}{axis} - {b}{axis}, 2)' for axis in _AXES)})"


def _find_neighbours(cells: DataFrame, radius_m: float, size: int) -> DataFrame:
    """Pair each of the `size` cells (struct `origin`) with all cells within `radius_m`, itself included, and add `distance`.

    Pairs are generated within the origin's `tile`, so grouping them by tile and origin needs no shuffle.
    """
    columns = cells.columns
    widths = {"tile": _TILE_SPAN * radius_m, "box": 4 * radius_m}

    def replicate_to_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
        replicated = df
        for axis in _AXES:
            bounds = (
                f"floor(({axis} {sign} {radius_m}D) / {widths[bucket_col]}D)"
                for sign in "-+"
            )
            replicated = replicated.withColumn(
                f"{axis}_index", expr(f"explode(sequence({', '.join(bounds)}))")
            )
        return replicated.selectExpr(
            *df.columns,
            f"{_pack_indices_sql(f'{axis}_index' for axis in _AXES)} AS {bucket_col}",
        )

    def in_bucket_sql(bucket_col: str) -> str:
        return f"{bucket_col} = {_pack_indices_sql(f'floor({axis} / {widths[bucket_col]}D)' for axis in _AXES)}"

    # Each cell is replicated to three or four boxes on average.
    tiled = replicate_to_buckets(cells, "tile").repartition(
        estimate_num_partitions(cells.sparkSession, 4 * size), "tile"
    )
    cell_struct = f"struct({', '.join(columns)})"
    in_own_bucket = " AND ".join(map(in_bucket_sql, widths))
    box_aggs = named_columns(
        origins=f"collect_list(if({in_own_bucket}, {cell_struct}, NULL))",
        others=f"collect_list({cell_struct})",
    )
    return (
        replicate_to_buckets(tiled, "box")
        .groupBy("tile", "box")
        .agg(*box_aggs)
        .selectExpr("tile", "explode(origins) AS origin", "others")
        .selectExpr("tile", "origin", "inline(others)")
        .withColumn("distance", expr(_euclidean_distance_sql("", "origin.")))
        .where(f"distance <= {radius_m}")
    )


def _assign_nearest_nodes(cells: DataFrame, spacing_m: float) -> DataFrame:
    """Map each `cell` to its nearest `node_id`, selecting nodes as a maximal independent set (Luby, 1986).

    Traffic is bucketed by powers of two and ties are broken by hash, so on a path with uniform traffic
    many nodes are selected at once and only a few iterations are needed.
    """

    def aggregate_neighbours(
        candidates: DataFrame, size: int, **aggs: str
    ) -> DataFrame:
        origin_cols = [
            col(f"origin.{name}").alias(f"own_{name}") for name in cells.columns
        ]
        aggregated = (
            _find_neighbours(candidates, spacing_m, size)
            .groupBy("tile", *origin_cols)
            .agg(*named_columns(**aggs))
        )
        return aggregated.drop("tile").toDF(*cells.columns, *aggs)

    origin_has_priority = "level < origin.level OR level = origin.level AND xxhash64(cell) <= xxhash64(origin.cell)"
    remaining = cells
    cells_and_nodes = cells.withColumn("is_node", lit(False))
    while size := row_count(remaining):
        flagged = checkpoint(
            aggregate_neighbours(
                remaining, size, is_node=f"every({origin_has_priority})"
            )
        )
        cells_and_nodes = cells_and_nodes.union(flagged.where("is_node"))
        remaining = checkpoint(
            aggregate_neighbours(flagged, size, covered="any(is_node)")
            .where("NOT covered")
            .drop("covered")
        )
    nearest_node_sql = "min_by(cell, struct(distance, cell)) AS node_id"
    nearby_nodes = _find_neighbours(cells_and_nodes, spacing_m, row_count(cells)).where(
        "is_node AND NOT origin.is_node"
    )
    cell_to_node = nearby_nodes.groupBy("tile", expr("origin.cell AS own_cell")).agg(
        expr(nearest_node_sql)
    )
    return cell_to_node.selectExpr("own_cell AS cell", "node_id")


def _join_moves_to_nodes(
    moves: DataFrame, cell_to_node: DataFrame, num_partitions: int
) -> DataFrame:
    """Add `from_node` and `node_id`, dropping moves with an unmapped cell. The joins shuffle only the mapping."""
    endpoints = moves.selectExpr(
        "patch", "explode(array(from_cell, cell)) AS cell"
    ).distinct()
    cell_to_node = checkpoint(
        endpoints.join(cell_to_node, "cell").select("patch", "cell", "node_id")
    ).repartition(num_partitions, "patch")
    for cell_col, node_col in (("from_cell", "from_node"), ("cell", "node_id")):
        moves = moves.join(
            cell_to_node.toDF("patch", cell_col, node_col).hint("shuffle_hash"),
            ["patch", cell_col],
        )
    with setting_held(moves.sparkSession, _CO_PARTITION_KEYS_CONF, "false"):
        return checkpoint(moves)


def _build_edges(moves: DataFrame, nodes: DataFrame, rules: NetworkRules) -> DataFrame:
    """Return the traversed edges (`a` < `b`) between nodes with enough passes, with their `length`."""
    edges = moves.selectExpr(
        "least(from_node, node_id) AS a", "greatest(from_node, node_id) AS b"
    )
    edges = edges.where("a < b").distinct()
    for endpoint in "ab":
        edges = edges.join(
            nodes.selectExpr(
                f"node_id AS {endpoint}", f"struct(x, y, z, passes) AS at_{endpoint}"
            ),
            endpoint,
        )
    threshold_sql = f"greatest({rules.min_passes}, {rules.scatter_share} * greatest(at_a.passes, at_b.passes))"
    supported_edges = edges.where(f"least(at_a.passes, at_b.passes) >= {threshold_sql}")
    return checkpoint(
        supported_edges.selectExpr(
            "a", "b", f"{_euclidean_distance_sql('at_a.', 'at_b.')} AS length"
        )
    )


def _prune_shortcuts(edges: DataFrame) -> DataFrame:
    """Drop the longest edge of each triangle. The other two keep its endpoints connected."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (via, end)", "length")
    two_hop_paths = directed_edges.toDF("via", "a", "first").join(
        directed_edges.toDF("via", "b", "second"), "via"
    )
    shortcuts = edges.join(two_hop_paths, ["a", "b"]).where(
        "length > greatest(first, second)"
    )
    return checkpoint(edges.select("a", "b").join(shortcuts, ["a", "b"], "left_anti"))


def _degrees(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("explode(array(a, b)) AS node_id")
        .groupBy("node_id")
        .agg(expr("int(count(*)) AS degree"))
    )


def _with_degrees(edges: DataFrame) -> DataFrame:
    degrees = _degrees(edges)
    return edges.join(degrees.toDF("a", "a_degree"), "a").join(
        degrees.toDF("b", "b_degree"), "b"
    )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop dead ends that are a single edge long."""
    return (
        _with_degrees(edges)
        .where("least(a_degree, b_degree) > 1 OR 2 IN (a_degree, b_degree)")
        .select("a", "b")
    )


def _build_paths(edges: DataFrame) -> DataFrame:
    """Return the numbered vertices of each chain of edges with no interior junction."""
    edges = checkpoint(_with_degrees(edges).withColumn("node", xxhash64("a", "b")))
    interior_endpoints = edges.selectExpr(
        "node", "stack(2, a, a_degree, b, b_degree) AS (end, degree)"
    ).where("degree = 2")
    components = connected_components(
        interior_endpoints.groupBy("end").agg(
            *named_columns(a="min(node)", b="max(node)")
        )
    )
    path_edges = edges.join(components, "node", "left").withColumn(
        "path_id", coalesce("component", "node")
    )
    both_directions_sql = (
        "stack(2, a, b, b_degree, b, a, a_degree) AS (tail, head, head_degree)"
    )
    directed_edges = checkpoint(path_edges.selectExpr("path_id", both_directions_sql))
    # Vertex 0 is an endpoint of the path; a cycle is split at its smallest node id.
    last_edges = directed_edges.groupBy("path_id").agg(
        expr("min(struct(head_degree = 2, head, tail)) AS last")
    )
    flag_cols = named_columns(
        goes_on="head_degree = 2 AND head != last.head",
        is_last="last.tail = tail AND last.head = head",
    )
    directed_edges = skew_join(
        directed_edges, last_edges, ("path_id",), "inner", ("tail", "head")
    ).select("path_id", "tail", "head", *flag_cols)
    ranked = _rank_path_edges(checkpoint(directed_edges))
    tail_vertices = ranked.selectExpr(
        "path_id", "steps AS vertex_no", "tail AS node_id"
    )
    return tail_vertices.union(
        ranked.where("steps = 1").selectExpr("path_id", "0", "head")
    )


def _rank_path_edges(directed_edges: DataFrame) -> DataFrame:
    """Return the directed edges leading to their path's last edge, with the `steps` from each tail to the end.

    Uses pointer jumping: each iteration doubles the lookahead distance, so no task has to hold a whole path.
    """
    successors = directed_edges.selectExpr(
        "tail AS head", "head AS beyond", "true AS goes_on"
    )
    next_edge_sql = "if(goes_on, struct(head AS tail, beyond AS head), NULL) AS ahead"
    pending = directed_edges.join(successors, ["head", "goes_on"], "left").where(
        "NOT beyond <=> tail"
    )
    pending = pending.selectExpr(
        "path_id", "tail", "head", "1 AS steps", "is_last", next_edge_sql
    )
    resolved = []
    while True:
        pending = checkpoint_as_table(pending)
        all_edges = union_sources(pending, *resolved)
        resolved.append(pending.where("ahead IS NULL"))
        if (pending := pending.where("ahead IS NOT NULL")).isEmpty():
            return all_edges.where("is_last")
        targets = all_edges.selectExpr(
            "struct(tail, head) AS ahead", "struct(steps, is_last, ahead) AS target"
        )
        pending = pending.join(targets, "ahead").selectExpr(
            "path_id",
            "tail",
            "head",
            "steps + target.steps AS steps",
            "target.is_last",
            "target.ahead",
        )
