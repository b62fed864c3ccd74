"""DuckDB reference implementations of the queries in `queries.heights`."""

from cairnway.queries.common_sql import (
    BY_ARCHIVE,
    BY_TRACK,
    PRECEDING_FRAME,
    FOLLOWING_FRAME,
    POSITIONED,
    TRACK,
    TRACKED_CTES,
    anchored_cte,
    cell,
    haversine,
    rounded,
    track_repair_ctes,
    with_geodesic,
)

_PLAUSIBLE_ELEVATION = "ele BETWEEN 0 AND 4000"
_ROW_POSITION = "row_number() OVER w"


def elevation_grid_sql(relation: str, decimals: int = 2) -> str:
    return f"""SELECT {cell(10000)}, count(*) AS points, {rounded("avg(ele)", decimals)} AS ele_mean
               FROM {relation} WHERE ele IS NOT NULL AND {POSITIONED} GROUP BY ALL"""


def _grid_fill_sql(relation: str, decimals: int = 2) -> str:
    return f"""(SELECT r.* REPLACE (coalesce(ele, ele_mean) AS ele), r.ele IS NULL AND ele_mean IS NOT NULL AS filled
        FROM (SELECT *, {cell(10000)} FROM {relation}) r
        LEFT JOIN ({elevation_grid_sql(relation, decimals)}) USING (lat_cell, lon_cell))"""


def join_terrain_sql(relation: str) -> str:
    return f"""(SELECT r.*, t.ele AS ground, t.lat_cell IS NOT NULL AS covered FROM {relation} r
        LEFT JOIN terrain_cells t ON t.lat_cell = round(lat * 500) AND t.lon_cell = round(lon * 500))"""


ELEVATION_GRID = elevation_grid_sql("gps_points")

GRID_FILL = f"SELECT point_id, ele, filled FROM {_grid_fill_sql('gps_points')}"

_PAIRS_IN_LATITUDE_BAND = """
pairs AS MATERIALIZED (
    SELECT t.point_id, t.time, t.lat, t.lon, d.lat AS lat0, d.lon AS lon0, d.ele
    FROM (SELECT *, floor(lat / 0.00006) + unnest([-1, 0, 1]) AS band FROM gps_points WHERE ele IS NULL) t
    JOIN (SELECT *, floor(lat / 0.00006) AS band FROM gps_points WHERE ele IS NOT NULL) d USING (band))"""


def _donor_fill_sql(donors_cte: str) -> str:
    return f"""
WITH {_PAIRS_IN_LATITUDE_BAND}, {donors_cte},
fills AS (SELECT point_id, {rounded("avg(ele)", 2)} AS mean, count(*) AS donors FROM donors WHERE counts GROUP BY ALL)
SELECT point_id, coalesce(ele, mean) AS ele, coalesce(donors, 0) AS donors
FROM gps_points LEFT JOIN fills USING (point_id)"""


RADIUS_FILL = _donor_fill_sql(
    f"""donors AS MATERIALIZED (
        SELECT point_id, ele, time IS NOT NULL AND geodesic <= 5 AS counts FROM {with_geodesic("pairs")} OFFSET 0)"""
)

NEAREST_FILL = _donor_fill_sql("""donors AS (
        SELECT *, sqrt(pow(lat - lat0, 2) + pow(lon - lon0, 2)) AS d, min(d) OVER (PARTITION BY point_id) AS least,
               least <= 0.00005 + 1e-12 AND d <= least + 1e-12 AS counts FROM pairs)""")

TERRAIN_FILL = f"""
SELECT point_id, coalesce(p.ele, ground) AS ele,
       CASE WHEN p.ele IS NOT NULL THEN 'kept' WHEN ground IS NOT NULL THEN 'filled' WHEN covered THEN 'void'
            WHEN {POSITIONED} THEN 'uncovered' ELSE 'no_position' END AS status
FROM {join_terrain_sql("gps_points")} p"""

FILL_COMPARISON = f"""
WITH fills AS (
    SELECT 'grid' AS method, point_id, ele FROM ({GRID_FILL})
    UNION ALL SELECT 'radius', point_id, ele FROM ({RADIUS_FILL})
    UNION ALL SELECT 'nearest', point_id, ele FROM ({NEAREST_FILL})
    UNION ALL SELECT 'terrain', point_id, ele FROM ({TERRAIN_FILL}))
SELECT method, count(point_id) AS missing, count(ele) AS filled, count(ele) FILTER (methods = 1) AS filled_only_here,
       count(ele - by_grid) AS shared_with_grid, avg(abs(ele - by_grid)) AS mean_abs_diff
FROM (SELECT *, count(ele) OVER w AS methods, max(ele) FILTER (method = 'grid') OVER w AS by_grid
      FROM fills SEMI JOIN (SELECT point_id FROM gps_points WHERE ele IS NULL) USING (point_id)
      WINDOW w AS (PARTITION BY point_id))
RIGHT JOIN (SELECT unnest(['grid', 'radius', 'nearest', 'terrain']) AS method) USING (method)
GROUP BY ALL"""

GRID_PREDICTION_ERROR = f"""
WITH {TRACKED_CTES},
heights AS (
    SELECT *, {cell("pow(10, decimals)")}
    FROM (SELECT *, unnest([3, 4, 5]) AS decimals FROM tracked WHERE {_PLAUSIBLE_ELEVATION} AND {POSITIONED})),
errors AS (
    SELECT decimals, avg(ele) OVER (PARTITION BY decimals, lat_cell, lon_cell ORDER BY {TRACK}
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) - ele AS miss, ele FROM heights)
SELECT decimals, count(ele) AS tested, count(miss) AS predicted, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT unnest([3, 4, 5]) AS decimals) LEFT JOIN errors USING (decimals) GROUP BY ALL"""


def _propagation_step_cte(step: int) -> str:
    return f"""
cells_{step} AS MATERIALIZED (
    SELECT lat_cell, lon_cell, coalesce(ele, offer) AS ele,
           coalesce(fill_round, CASE WHEN offer IS NOT NULL THEN {step} END) AS fill_round
    FROM cells_{step - 1} LEFT JOIN (
        SELECT lat_cell + i // 3 - 1 AS lat_cell, lon_cell + i % 3 - 1 AS lon_cell, avg(ele) AS offer
        FROM (SELECT *, unnest(range(9)) AS i FROM cells_{step - 1}) GROUP BY 1, 2) USING (lat_cell, lon_cell))"""


PROPAGATED_ELEVATIONS = f"""
WITH cells_0 AS (
    SELECT {cell(10000)}, avg(ele) FILTER ({_PLAUSIBLE_ELEVATION}) AS ele, max(0) FILTER ({_PLAUSIBLE_ELEVATION}) AS fill_round
    FROM gps_points WHERE {POSITIONED} GROUP BY ALL),
{", ".join(_propagation_step_cte(step) for step in range(1, 6))}
SELECT * FROM cells_5"""


def _adjacent_interpolation_sql(relation: str) -> str:
    return f"""(
    SELECT *, last_value(CASE WHEN ele >= 0 THEN ele END IGNORE NULLS) OVER ({BY_ARCHIVE} {PRECEDING_FRAME}) AS p,
           first_value(CASE WHEN ele >= 0 THEN ele END IGNORE NULLS) OVER ({BY_ARCHIVE} {FOLLOWING_FRAME}) AS n,
           lag(epoch_us(time)) OVER ({BY_ARCHIVE}) AS tp, lead(epoch_us(time)) OVER ({BY_ARCHIVE}) AS tn,
           {rounded("p + (n - p) * (epoch_us(time) - tp) / nullif(tn - tp, 0)", 2)} AS mix
    FROM {relation})"""


TIMELINE_REPAIR = f"""
WITH {TRACKED_CTES}
SELECT point_id, archive_id, time, CASE WHEN ele < 0 AND p IS NOT NULL AND n IS NOT NULL THEN mix ELSE ele END AS ele
FROM {_adjacent_interpolation_sql(_grid_fill_sql("timed"))}"""

TIMELINE_INTERPOLATION = f"""
WITH {TRACKED_CTES}
SELECT point_id, archive_id, time, CASE WHEN ele >= 0 THEN ele ELSE mix END AS ele
FROM gps_points LEFT JOIN (SELECT point_id, mix FROM {_adjacent_interpolation_sql("timed")}) USING (point_id)"""

TRACK_REPAIR = f"WITH {TRACKED_CTES}, {track_repair_ctes('timed')} SELECT * EXCLUDE (time) FROM repaired"

MIDPOINT_REPAIR = f"""
WITH {TRACKED_CTES}
SELECT point_id, {TRACK}, CASE WHEN ele >= 0 THEN ele ELSE {rounded("list_avg([p, n])", 3)} END AS ele
FROM (SELECT *, last_value(ele IGNORE NULLS) OVER ({BY_TRACK} {PRECEDING_FRAME}) AS p,
                first_value(ele IGNORE NULLS) OVER ({BY_TRACK} {FOLLOWING_FRAME}) AS n FROM {_grid_fill_sql("timed", 3)})"""

FALLBACK_REPAIR = f"""
WITH {TRACKED_CTES}, {anchored_cte(join_terrain_sql("timed"), BY_TRACK, "ele >= 0", _ROW_POSITION)}
SELECT point_id, {TRACK}, coalesce(anchor.v, {rounded("coalesce(line, p.v, n.v, ground)", 2)}) AS ele,
       CASE WHEN anchor IS NOT NULL THEN 'kept' WHEN line IS NOT NULL THEN 'interpolated'
            WHEN coalesce(p, n) IS NOT NULL THEN 'edge' WHEN ground IS NOT NULL THEN 'terrain' ELSE 'none' END AS method
FROM anchored"""

_DEDUPLICATED_BY_TIME = """(SELECT * FROM gps_points WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY archive_id, time ORDER BY point_id) = 1)"""


def _replace_negatives_sql(replacement_expr: str) -> str:
    return f"""CASE WHEN a.ele < 0 THEN {rounded(replacement_expr, 2)} ELSE a.ele END AS ele,
               coalesce(a.ele < 0, false) AS was_negative FROM anchored a"""


NEGATIVES_BY_TIME = f"""
WITH {anchored_cte(_DEDUPLICATED_BY_TIME, BY_ARCHIVE, "ele >= 0", "epoch_us(time)")}
SELECT point_id, archive_id, time, {_replace_negatives_sql("coalesce(line, p.v)")}"""

NEGATIVES_BY_POSITION = f"""
WITH {anchored_cte(_DEDUPLICATED_BY_TIME, BY_ARCHIVE, "ele >= 0", _ROW_POSITION)}
SELECT point_id, archive_id, time, {_replace_negatives_sql("line")}"""

_BY_SEGMENT = (
    "PARTITION BY archive_id, source_file, track_fid, track_seg_id ORDER BY point_id"
)

NEGATIVES_PER_SEGMENT = f"""
WITH {anchored_cte("gps_points", _BY_SEGMENT, "ele >= 0", _ROW_POSITION)}
SELECT point_id, {_replace_negatives_sql("coalesce(line, p.v, n.v)")}"""


def _replace_invalid_sql(replacement_expr: str) -> str:
    return f"point_id, {TRACK}, coalesce(anchor.v, {replacement_expr}) AS ele, anchor IS NULL AND {replacement_expr} IS NOT NULL AS filled"


FILL_BY_TIME = f"""
WITH {TRACKED_CTES}, {anchored_cte("timed", BY_TRACK, _PLAUSIBLE_ELEVATION, "epoch_us(time)")}
SELECT {_replace_invalid_sql("line")} FROM anchored"""

FILL_BY_DISTANCE = f"""
WITH {TRACKED_CTES},
moved AS (
    SELECT *, coalesce({haversine("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")}, 0) AS metres
    FROM timed WHERE {POSITIONED} WINDOW w AS ({BY_TRACK})),
{anchored_cte("moved", BY_TRACK, _PLAUSIBLE_ELEVATION, "sum((metres * 1e12)::HUGEINT) OVER w")}
SELECT {_replace_invalid_sql("coalesce(line, p.v, n.v)")} FROM anchored"""

FILL_EXTRAPOLATED = f"""
WITH {TRACKED_CTES}, {anchored_cte("timed", BY_TRACK, _PLAUSIBLE_ELEVATION, _ROW_POSITION)},
anchors AS (SELECT {TRACK}, list(anchor ORDER BY x) AS known FROM placed WHERE anchor IS NOT NULL GROUP BY ALL)
SELECT {_replace_invalid_sql("coalesce(line, a.v + (b.v - a.v) * (x - a.x) / (b.x - a.x), a.v)")}
FROM (SELECT *, known[if(p IS NULL, 1, -1)] AS a, known[if(p IS NULL, 2, -2)] AS b
      FROM anchored LEFT JOIN anchors USING ({TRACK}))"""

TERRAIN_BIAS = f"""
WITH {TRACKED_CTES}
SELECT {TRACK}, count(*) AS points, count(above) AS compared, {rounded("median(above)", 3)} AS offset_median,
       {rounded("avg(abs(above))", 3)} AS offset_mean_abs
FROM (SELECT *, CASE WHEN {_PLAUSIBLE_ELEVATION} THEN ele - ground END AS above FROM {join_terrain_sql("tracked")}) GROUP BY ALL"""


def _levelling_step_cte(step: int) -> str:
    return f"""
fit_{step} AS (
    SELECT * EXCLUDE (level) REPLACE (avg(reading - level) OVER (PARTITION BY {TRACK}) AS shift)
    FROM (SELECT *, avg(reading - shift) OVER (PARTITION BY lat_cell, lon_cell) AS level FROM fit_{step - 1}))"""


TRACK_LEVELS = f"""
WITH {TRACKED_CTES},
fit_0 AS (
    SELECT *, 0::DOUBLE AS shift, count(*) OVER (PARTITION BY lat_cell, lon_cell) > 1 AS is_shared
    FROM (SELECT {TRACK}, {cell(10000)}, avg(ele) AS reading
          FROM tracked WHERE {_PLAUSIBLE_ELEVATION} AND {POSITIONED} GROUP BY ALL)),
{", ".join(_levelling_step_cte(step) for step in range(1, 11))}
SELECT {TRACK}, count(*) AS cells, count(*) FILTER (is_shared) AS shared_cells, {rounded("min(shift)", 3)} AS offset_m
FROM fit_10 GROUP BY ALL"""
