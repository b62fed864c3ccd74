"""Shared DuckDB SQL fragments for the reference queries."""

from __future__ import annotations

TRACK = "archive_id, track_uid"
BY_TRACK = f"PARTITION BY {TRACK} ORDER BY time, point_id"
BY_ARCHIVE = "PARTITION BY archive_id ORDER BY time, point_id"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FOLLOWING_FRAME = "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
POSITIONED = "lat IS NOT NULL AND lon IS NOT NULL"
ACTIVITY = """CASE WHEN lower(trim(track_type, ' ')) IN ('cycling', 'hiking', 'running', 'driving')
                   THEN lower(trim(track_type, ' ')) END"""


def rounded(expr: str, decimals: int) -> str:
    return f"round(({expr}) + sign({expr}) * 1e-9, {decimals})"


def cell(cells_per_degree: int | str) -> str:
    return f"round(lat * {cells_per_degree})::BIGINT AS lat_cell, round(lon * {cells_per_degree})::BIGINT AS lon_cell"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""


def with_geodesic(table: str) -> str:
    """Build a subquery adding the `geodesic` distance from (`lat0`, `lon0`) to (`lat`, `lon`).

    Uses Vincenty's inverse formula with the iterations unrolled.
    """
    f = "(1 / 298.257223563::DOUBLE)"
    subquery = f"""(SELECT *, atan((1 - {f}) * tan(radians(lat0))) AS u1, atan((1 - {f}) * tan(radians(lat))) AS u2,
                       radians(lon - lon0) AS l0 FROM {table})"""
    for i in range(7):
        subquery = f"""(SELECT *,
            sqrt(pow(cos(u2) * sin(l{i}), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(l{i}), 2)) AS s{i},
            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(l{i}) AS c{i},
            cos(u1) * cos(u2) * sin(l{i}) / greatest(s{i}, 1e-300) AS a{i} FROM {subquery})"""
        subquery = f"""(SELECT *, 1 - a{i} * a{i} AS q{i}, c{i} - 2 * sin(u1) * sin(u2) / greatest(q{i}, 1e-15) AS m{i},
            {f} / 16 * q{i} * (4 + {f} * (4 - 3 * q{i})) AS k{i},
            l0 + (1 - k{i}) * {f} * a{i}
                * (atan2(s{i}, c{i}) + k{i} * s{i} * (m{i} + k{i} * c{i} * (2 * m{i} * m{i} - 1))) AS l{i + 1}
            FROM {subquery})"""
    series_subquery = f"""(SELECT *, q6 * (1 / pow(1 - {f}, 2) - 1) AS uu,
        1 + uu / 16384 * (4096 + uu * (-768 + uu * (320 - 175 * uu))) AS aa,
        uu / 1024 * (256 + uu * (-128 + uu * (74 - 47 * uu))) AS bb FROM {subquery})"""
    return f"""(SELECT *, 6378137 * (1 - {f}) * aa * (atan2(s6, c6) - bb * s6 * (m6 + bb / 4
        * (c6 * (2 * m6 * m6 - 1) - bb / 6 * m6 * (4 * s6 * s6 - 3) * (4 * m6 * m6 - 3)))) AS geodesic FROM {series_subquery})"""


def tracked_ctes(table: str = "gps_points") -> str:
    """Build the CTEs `tracked` (all rows with `track_uid` added) and `timed` (those with a non-null timestamp)."""
    return f"""
tracked AS (
    SELECT *, md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::'
                  || coalesce(track_fid, 0))::UUID::VARCHAR AS track_uid
    FROM {table}),
timed AS (SELECT * FROM tracked WHERE time IS NOT NULL)"""


def steps(relation: str, dedup_order_by: str = "point_id") -> str:
    """Build the `steps` CTE: deduplicate by track and time, then add each step's duration, haversine distance and speed."""
    return f"""
distinct_times AS (
    SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {TRACK}, time ORDER BY {dedup_order_by}) = 1),
steps AS (
    SELECT *, lag(time) OVER w AS time0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, lag(ele) OVER w AS ele0,
           {seconds_between("time0", "time")} AS secs, {haversine("lat0", "lon0", "lat", "lon")} AS metres,
           3.6::DOUBLE * metres / secs AS kmh
    FROM distinct_times WINDOW w AS ({BY_TRACK}))"""


TRACKED_CTES = tracked_ctes()
TIMED_STEPS = f"{TRACKED_CTES}, {steps('timed')}"
PATH_STEPS = f"{TRACKED_CTES}, {steps(f'timed WHERE {POSITIONED}')}"

_SHA1 = """sha1(unhex('ad776e31cdf9549cb4efae58a7eda654')
    || encode(source || '::' || source_file || '::' || coalesce(track_fid::VARCHAR, 'nan')))"""
UUID5 = f"""({_SHA1}[1:12] || '5' || {_SHA1}[14:16] || hex(8 + ('0x' || {_SHA1}[17])::INT % 4)
    || {_SHA1}[18:32])::UUID::VARCHAR"""

COVERS = """p.archive_id = c.archive_id AND p.track_uid <> c.track_uid
    AND p.start_time <= c.start_time AND p.end_time >= c.end_time"""
LASTS_LONGER = f"{seconds_between('p.start_time', 'p.end_time')} > {seconds_between('c.start_time', 'c.end_time')}"


def span_ctes(relation: str) -> str:
    """Build the CTEs `spans` (each track's time range and canonical track ID) and `originals` (deduplicated tracks)."""
    return f"""
spans AS (
    SELECT *, min(track_uid) OVER (PARTITION BY archive_id, times) AS keeper
    FROM (SELECT {TRACK}, min(time) AS start_time, max(time) AS end_time, count(*) AS points,
                 list(epoch_us(time) ORDER BY time) AS times
          FROM {relation} GROUP BY ALL)),
originals AS (SELECT * FROM spans WHERE track_uid = keeper)"""


def trip_ctes(table: str = "gps_points") -> str:
    """Build the CTEs that derive trips from points.

    `survivors` excludes duplicate and contained tracks, `split` segments their points at time gaps,
    and `trips` aggregates each segment with at least two points.
    """
    return f"""{tracked_ctes(table)}, {span_ctes("timed")},
survivors AS (
    SELECT * FROM originals c
    WHERE NOT EXISTS (SELECT 1 FROM originals p WHERE {COVERS} AND ({LASTS_LONGER} OR p.points > c.points))),
measured AS (
    SELECT *, {seconds_between("lag(time) OVER w", "time")} AS time_delta, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
           coalesce(time_delta > 3600, false) AS is_split
    FROM timed SEMI JOIN survivors USING ({TRACK}) WINDOW w AS ({BY_TRACK})),
split AS (
    SELECT *, CASE WHEN bool_or(is_split) OVER (PARTITION BY {TRACK})
                   THEN track_uid || '_seg' || (1 + sum(is_split::INT) OVER ({BY_TRACK})) ELSE track_uid END AS piece
    FROM measured WHERE time_delta IS DISTINCT FROM 0),
trips AS (
    SELECT {TRACK}, piece, min(time) AS start_time, max(time) AS end_time, count(*) AS points,
           CASE WHEN count(lat + lon) >= 2 THEN list([lon, lat] ORDER BY time) FILTER ({POSITIONED}) END AS vertices
    FROM split GROUP BY ALL HAVING count(*) >= 2)"""


TRIPS = trip_ctes()

CLEANED_CTES = f"""
by_uuid5 AS (SELECT *, {UUID5} AS track_uid FROM gps_points WHERE time IS NOT NULL),
{steps("by_uuid5")}, {span_ctes("steps")},
survivors AS (
    SELECT * FROM originals c WHERE NOT EXISTS (
        SELECT 1 FROM originals p
        WHERE {COVERS} AND ({LASTS_LONGER} OR (p.points, p.track_uid) > (c.points, c.track_uid)))),
marked AS (
    SELECT *, epoch_us(time) - epoch_us(time0) AS gap,
           coalesce(secs > 3600 OR (row_number() OVER (PARTITION BY {TRACK} ORDER BY gap DESC NULLS LAST, time) = 1
                                    AND gap > 1000 * median(gap) OVER (PARTITION BY {TRACK})), false) AS is_break
    FROM steps SEMI JOIN survivors USING ({TRACK})),
cleaned AS (
    SELECT point_id, archive_id, track_uid || '_seg' || segment_id AS track_uid, time, lat, lon, ele,
           CASE WHEN NOT is_break THEN secs END AS time_delta,
           CASE WHEN is_break OR time0 IS NULL THEN 0 ELSE metres END AS distance_meters, is_break, segment_id
    FROM (SELECT *, (sum(is_break::INT) OVER ({BY_TRACK}))::BIGINT AS segment_id FROM marked))"""


def anchored_cte(
    relation: str, window: str, anchor_condition: str, axis_expr: str
) -> str:
    """Build the `anchored` CTE for linear interpolation.

    Adds each row's axis position `x`, its previous and next anchors `p` and `n`, and the interpolated value `line`.
    """
    return f"""
placed AS (SELECT *, {axis_expr} AS x, CASE WHEN {anchor_condition} THEN {{'x': x, 'v': ele}} END AS anchor
           FROM {relation} WINDOW w AS ({window})),
anchored AS (
    SELECT *, CASE WHEN n.x = p.x THEN p.v ELSE p.v + (n.v - p.v) * (x - p.x) / (n.x - p.x) END AS line
    FROM (SELECT *, last_value(anchor IGNORE NULLS) OVER ({window} {PRECEDING_FRAME}) AS p,
                    first_value(anchor IGNORE NULLS) OVER ({window} {FOLLOWING_FRAME}) AS n FROM placed))"""


def track_repair_ctes(relation: str) -> str:
    """Build the `repaired` CTE: impute invalid elevations from grid cell means, then interpolate the rest by row position."""
    return f"""
gridded AS (
    SELECT * REPLACE (coalesce(valid, CASE WHEN {POSITIONED} THEN avg(valid)
        OVER (PARTITION BY round_even(lat * 10000, 0)::BIGINT, round_even(lon * 10000, 0)::BIGINT) END) AS ele)
    FROM (SELECT *, CASE WHEN ele BETWEEN 0 AND 4000 THEN ele END AS valid FROM {relation})),
{anchored_cte("gridded", BY_TRACK, "ele IS NOT NULL", "row_number() OVER w")},
repaired AS (
    SELECT point_id, {TRACK}, time, coalesce(ele, line, p.v, n.v) AS ele,
           CASE WHEN valid IS NOT NULL THEN 'kept' WHEN anchor IS NOT NULL THEN 'grid'
                WHEN line IS NOT NULL THEN 'interpolated' WHEN coalesce(p, n) IS NOT NULL THEN 'edge'
                ELSE 'none' END AS method
    FROM anchored)"""
