"""DuckDB reference SQL that computes the final tables of `queries.updates` in a single batch."""

from itertools import starmap

from cairnway.queries.common_sql import (
    BY_TRACK,
    POSITIONED,
    TRACK,
    cell,
    seconds_between,
    steps,
    tracked_ctes,
    trip_ctes,
)
from cairnway.queries.heights_sql import elevation_grid_sql, join_terrain_sql

_ARRIVALS = "(SELECT DISTINCT * FROM point_arrivals)"


def _merged_points(received_before: str) -> str:
    return f"""
WITH winners AS (
    SELECT * FROM point_arrivals WHERE received_at < TIMESTAMPTZ '{received_before}'
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY received_at DESC, arrival_id DESC) = 1)
SELECT * EXCLUDE (geometry), 'stored' AS status, NULL::BIGINT AS arrival_id
FROM gps_points ANTI JOIN winners USING (point_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at), if(point_id IN (SELECT point_id FROM gps_points), 'updated', 'inserted') AS status
FROM winners"""


def _release_totals(release_no: int, received_before: str) -> str:
    return f"""(
WITH {trip_ctes(f"({_merged_points(received_before)})")}
SELECT {release_no} AS release_no, archive_id, points, mean_ele, last_time,
       coalesce(n, 0) AS trips, coalesce(total, 0) AS trip_points
FROM (SELECT archive_id, count(*) AS points, avg(ele) AS mean_ele, max(time) AS last_time FROM tracked GROUP BY ALL)
LEFT JOIN (SELECT archive_id, count(*) AS n, sum(points)::BIGINT AS total FROM trips GROUP BY ALL)
USING (archive_id))"""


_RELEASE_CUTOFFS = (
    "2025-04-01 00:00:00Z",
    "2025-07-01 00:00:00Z",
    "2025-10-01 00:00:00Z",
)

MERGED_POINTS = _merged_points("infinity")

RELEASE_TOTALS = " UNION ALL ".join(
    starmap(_release_totals, enumerate(("-infinity", *_RELEASE_CUTOFFS, "infinity")))
)

TRIP_CHANGES = f"""
SELECT archive_id, piece AS track_uid,
       CASE WHEN o.points IS NULL THEN 'added' WHEN n.points IS NULL THEN 'removed'
            WHEN (o.start_time, o.end_time, o.points) = (n.start_time, n.end_time, n.points)
                 AND o.vertices IS NOT DISTINCT FROM n.vertices THEN 'unchanged' ELSE 'changed' END AS change_type,
       coalesce(n.start_time, o.start_time) AS start_time, coalesce(n.end_time, o.end_time) AS end_time,
       coalesce(n.points, o.points) AS points
FROM (WITH {trip_ctes()} SELECT * FROM trips) o
FULL JOIN (WITH {trip_ctes(f"({MERGED_POINTS})")} SELECT * FROM trips) n USING (archive_id, piece)"""

MERGED_GRID = elevation_grid_sql(f"({MERGED_POINTS})")

FIRST_FIXES = """
SELECT archive_id, time, arrival_id, point_id, lat, lon, ele FROM point_arrivals WHERE time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY archive_id, time ORDER BY received_at, arrival_id) = 1"""

TRIP_SESSIONS = f"""
WITH {tracked_ctes("point_arrivals")}, {steps("timed")}
SELECT {TRACK}, min(time) AS start_time, max(time) AS end_time, count(*) AS points
FROM (SELECT *, count(*) FILTER (secs > 3600) OVER ({BY_TRACK}) AS part FROM steps) GROUP BY {TRACK}, part"""

SPEED_ALERTS = f"""
WITH {tracked_ctes("point_arrivals")}, {steps(f"timed WHERE {POSITIONED}", "received_at, arrival_id")}
SELECT arrival_id, {TRACK}, time, secs AS time_delta, metres AS distance_m, kmh AS speed_kmh
FROM steps WHERE kmh > 120"""

REPAIRED_FIXES = f"""
SELECT arrival_id, point_id, archive_id, if(a.ele BETWEEN 0 AND 4000, a.ele, coalesce(ele_mean, ground)) AS ele,
       CASE WHEN a.ele BETWEEN 0 AND 4000 THEN 'kept' WHEN ele_mean IS NOT NULL THEN 'grid'
            WHEN ground IS NOT NULL THEN 'terrain' ELSE 'none' END AS method
FROM (SELECT *, {cell(10000)} FROM {join_terrain_sql(_ARRIVALS)}) a
LEFT JOIN ({elevation_grid_sql("(SELECT * FROM gps_points WHERE ele BETWEEN 0 AND 4000)")}) USING (lat_cell, lon_cell)"""

HOURLY_QUALITY = f"""
SELECT to_timestamp(floor(epoch_us(received_at) / 36e8) * 3600) AS hour_start, source, count(*) AS arrivals,
       count(*) - count(time) AS null_time, count(*) - count(lat + lon) AS null_position,
       count(*) - count(ele) AS null_ele, count(*) FILTER (ele < 0 OR ele > 4000) AS bad_ele,
       max({seconds_between("time", "received_at")}) AS max_delay_s
FROM {_ARRIVALS} GROUP BY ALL"""

LATE_ARRIVALS = f"""
SELECT arrival_id, archive_id, point_id, received_at, time,
       max(time) OVER (PARTITION BY archive_id ORDER BY epoch_us(received_at)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_time,
       {seconds_between("time", "newest_time")} AS behind_s
FROM {_ARRIVALS} QUALIFY behind_s > 3600"""
