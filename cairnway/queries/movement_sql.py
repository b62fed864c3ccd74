"""DuckDB reference SQL for the queries in `queries.movement`."""

from cairnway.queries.common_sql import (
    ACTIVITY,
    BY_ARCHIVE,
    BY_TRACK,
    CLEANED_CTES,
    PATH_STEPS,
    POSITIONED,
    TIMED_STEPS,
    TRACK,
    haversine,
    rounded,
    seconds_between,
    track_repair_ctes,
    with_geodesic,
)

STEP_TOTALS_SELECT = f"""
SELECT {TRACK}, count(*) AS points, min(time) AS start_time, max(time) AS end_time,
       {seconds_between("start_time", "end_time")} / 60 AS duration_m, coalesce(sum(metres), 0) AS distance_m,
       3.6 * distance_m / nullif(duration_m * 60, 0) AS speed_kmh
FROM steps GROUP BY {TRACK}"""

STEP_STATISTICS_SELECT = f"""
SELECT {TRACK}, count(*) AS steps, avg(secs) AS time_mean_sec, median(secs) AS time_median_sec,
       max(secs) AS time_max_sec, coalesce(stddev_samp(secs), 0) AS time_std_sec,
       quantile_cont(secs, 0.95) AS time_p95_sec, coalesce(avg(metres), 0) AS dist_mean_m,
       coalesce(median(metres), 0) AS dist_median_m, coalesce(max(metres), 0) AS dist_max_m,
       coalesce(quantile_cont(metres, 0.95), 0) AS dist_p95_m
FROM steps WHERE time0 IS NOT NULL GROUP BY ALL"""

TRACK_SUMMARY = f"WITH {TIMED_STEPS} {STEP_TOTALS_SELECT}"

STEP_STATISTICS = f"""
WITH {TIMED_STEPS}
SELECT *, coalesce(time_max_sec > 1000 * time_median_sec + 1e-9, false) AS is_split_candidate
FROM (SELECT {TRACK}, count(*) AS points FROM steps GROUP BY ALL) LEFT JOIN ({STEP_STATISTICS_SELECT}) USING ({TRACK})"""

SPEED_AND_SLOPE = f"""
WITH {PATH_STEPS}
SELECT point_id, {TRACK}, coalesce(geodesic, 0) AS distance_m,
       coalesce(geodesic / secs, lead(geodesic / secs) OVER ({BY_TRACK})) AS speed_ms,
       ele - ele0 AS ele_change, ele_change / nullif(geodesic, 0) AS slope
FROM {with_geodesic("steps")}"""

VALID_SLOPE_STEPS = f"""{PATH_STEPS},
graded AS (
    SELECT *, (ele - ele0) / metres AS slope, coalesce({ACTIVITY}, 'other') AS activity FROM steps
    WHERE secs <= 300 AND metres >= 1 AND kmh <= 120 AND ele BETWEEN 0 AND 4000 AND ele0 BETWEEN 0 AND 4000)"""

GRADIENT_BANDS = f"""
WITH {VALID_SLOPE_STEPS}
SELECT activity, least(greatest(floor(20 * slope), -6), 5)::INT AS band, count(*) AS steps, sum(metres) AS distance_m,
       sum(secs) AS seconds, 3.6 * sum(metres) / sum(secs) AS speed_kmh
FROM graded GROUP BY ALL"""

GAP_AND_JUMP_SEGMENTS = f"""
WITH {TIMED_STEPS},
caused AS (
    SELECT *, CASE WHEN time0 IS NULL THEN 'start' WHEN secs > 3600 AND metres > 5000 THEN 'both'
                   WHEN secs > 3600 THEN 'gap' WHEN metres > 5000 THEN 'jump' END AS cause FROM steps)
SELECT {TRACK}, segment_id, first(cause ORDER BY time) AS cause, min(time) AS start_time, max(time) AS end_time,
       count(*) AS points
FROM (SELECT *, count(cause) OVER ({BY_TRACK}) - 1 AS segment_id FROM caused) GROUP BY ALL"""

STABLE_SEGMENTS = f"""
WITH RECURSIVE {TIMED_STEPS},
pieces AS (
    SELECT {TRACK}, min(time) AS start_time, max(time) AS end_time
    FROM (SELECT *, count(*) FILTER (secs > 3600) OVER ({BY_TRACK}) AS part FROM steps) GROUP BY {TRACK}, part
    UNION ALL
    SELECT {TRACK}, unnest([start_time, gap.time]), unnest([gap.time0, end_time])
    FROM (SELECT {TRACK}, start_time, end_time, first({{'time0': time0, 'time': time}} ORDER BY secs DESC, time) AS gap
          FROM pieces JOIN steps USING ({TRACK}) WHERE time > start_time AND time <= end_time
          GROUP BY ALL HAVING max(secs) > 1000 * median(secs) + 1e-9)),
smallest AS (SELECT {TRACK}, start_time, min(end_time) AS end_time FROM pieces GROUP BY ALL)
SELECT {TRACK}, row_number() OVER (PARTITION BY {TRACK} ORDER BY start_time) - 1 AS segment_id, start_time, end_time,
       count(*) AS points
FROM smallest JOIN steps USING ({TRACK}) WHERE time BETWEEN start_time AND end_time
GROUP BY {TRACK}, start_time, end_time"""

STOPS = f"""
WITH {PATH_STEPS},
runs AS (
    SELECT *, coalesce(secs <= 3600 AND kmh < 1, false) AS still, count(*) FILTER (NOT still) OVER ({BY_TRACK}) AS run
    FROM steps)
SELECT {TRACK}, min(time0) AS start_time, max(time) AS end_time, {seconds_between("start_time", "end_time")} AS duration_s,
       count(*) + 1 AS points, first(lat0 ORDER BY time) AS lat, first(lon0 ORDER BY time) AS lon
FROM runs WHERE still GROUP BY {TRACK}, run HAVING duration_s > 300"""

SPIKE_VERDICTS = f"""
WITH RECURSIVE {PATH_STEPS},
fixes AS MATERIALIZED (
    SELECT {TRACK}, row_number() OVER ({BY_TRACK}) AS i, {{'id': point_id, 'time': time, 'lat': lat, 'lon': lon}} AS fix
    FROM steps),
walk AS (
    SELECT {TRACK}, i, fix.id AS point_id, NULL::BIGINT AS from_point_id, NULL::DOUBLE AS speed_kmh, fix AS held
    FROM fixes WHERE i = 1
    UNION ALL
    SELECT f.archive_id, f.track_uid, f.i, fix.id, held.id,
           3.6 * {haversine("held.lat", "held.lon", "fix.lat", "fix.lon")}
               / {seconds_between("held.time", "fix.time")} AS speed,
           CASE WHEN speed <= 120 THEN fix ELSE held END
    FROM walk w JOIN fixes f ON f.archive_id = w.archive_id AND f.track_uid = w.track_uid AND f.i = w.i + 1)
SELECT point_id, {TRACK}, held.id = point_id AS accepted, from_point_id, speed_kmh FROM walk"""

SIMPLIFIED_VERTICES = f"""
WITH RECURSIVE {PATH_STEPS},
fixes AS MATERIALIZED (SELECT {TRACK}, {{'time': time, 'id': point_id, 'x': lon, 'y': lat}} AS f FROM steps),
segments AS (
    SELECT {TRACK}, min(f) AS a, max(f) AS b FROM fixes GROUP BY ALL
    UNION ALL
    SELECT {TRACK}, unnest([a, min(f)]), unnest([min(f), b])
    FROM (SELECT *, b.x - a.x AS dx, b.y - a.y AS dy,
                 least(greatest(((f.x - a.x) * dx + (f.y - a.y) * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS t,
                 sqrt(pow(f.x - a.x - t * dx, 2) + pow(f.y - a.y - t * dy, 2)) AS d,
                 max(d) OVER (PARTITION BY a.id) AS peak
          FROM segments JOIN fixes USING ({TRACK}) WHERE f.time > a.time AND f.time < b.time)
    WHERE peak > 0.00005 + 1e-12 AND d >= peak - 1e-12 GROUP BY {TRACK}, a, b)
SELECT v.id AS point_id, {TRACK}, row_number() OVER (PARTITION BY {TRACK} ORDER BY v.time) - 1 AS vertex_no,
       v.y AS lat, v.x AS lon
FROM (SELECT DISTINCT {TRACK}, unnest([a, b]) AS v FROM segments)"""


def _timeline_ctes(
    relation: str, window: str, max_gap_s: int, max_jump_m: int, max_measured_gap_s: int
) -> str:
    return f"""
lagged AS (
    SELECT *, lag(time) OVER w AS time0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM {relation} WHERE time IS NOT NULL AND {POSITIONED} WINDOW w AS ({window})),
timeline AS MATERIALIZED (
    SELECT *, coalesce({seconds_between("time0", "time")}, 0) AS time_delta,
           CASE WHEN geodesic >= 0.001 AND time_delta <= {max_measured_gap_s} THEN geodesic ELSE 0 END AS distance_delta,
           CASE WHEN time_delta > 0 THEN 3.6 * distance_delta / time_delta ELSE 0 END AS speed,
           time0 IS NULL OR distance_delta > {max_jump_m} OR time_delta > {max_gap_s} AS is_start
    FROM {with_geodesic("lagged")})"""


_FINE_TIMELINE_CTES = _timeline_ctes("gps_points", BY_ARCHIVE, 300, 100, 10800)
_RUNNING_START_COUNT = (
    "count(*) FILTER (is_start) OVER (PARTITION BY archive_id ORDER BY time)"
)

FINE_TIMELINE = f"""
WITH {_FINE_TIMELINE_CTES}
SELECT point_id, archive_id, {_RUNNING_START_COUNT} AS track_id, time, lat, lon, ele, distance_delta, time_delta,
       round(speed, 2) AS speed_kmh
FROM timeline WHERE speed <= 120"""

MERGED_FIXES = """
SELECT archive_id, time, avg(lat) AS lat, avg(lon) AS lon, avg(round(ele)) AS ele
FROM gps_points WHERE time IS NOT NULL GROUP BY ALL"""

COARSE_TIMELINE = f"""
WITH fused AS ({MERGED_FIXES}),
{_timeline_ctes("fused", "PARTITION BY archive_id ORDER BY time", 28800, 1000, 28800)}
SELECT archive_id, time, {_RUNNING_START_COUNT} AS track_id, lat, lon, ele, distance_delta, time_delta,
       round(speed, 2) AS speed_kmh
FROM timeline WHERE speed <= 120 AND (is_start OR distance_delta > 0)"""

TIMELINE_TOTALS = f"""
WITH {_FINE_TIMELINE_CTES}
SELECT archive_id, track_id, count(*) FILTER (kept) AS points, count(*) FILTER (NOT kept) AS dropped,
       min(time) FILTER (kept) AS start_time, max(time) FILTER (kept) AS end_time,
       coalesce(sum(distance_delta) FILTER (kept AND NOT is_start), 0) AS distance_m,
       coalesce(max(speed) FILTER (kept AND NOT is_start), 0) AS max_kmh
FROM (SELECT *, {_RUNNING_START_COUNT} AS track_id, speed <= 120 AS kept FROM timeline) GROUP BY ALL HAVING points > 0"""

CLIMB_TOTALS = f"""
WITH {CLEANED_CTES}, {track_repair_ctes("cleaned")}
SELECT {TRACK}, count(*) AS points, count(*) FILTER (method IN ('grid', 'interpolated', 'edge')) AS repaired,
       {rounded("sum(rise * (rise > 0)::INT)", 2)} AS ascent_m,
       {rounded("sum(-rise * (rise < 0)::INT)", 2)} AS descent_m,
       {rounded("min(ele)", 2)} AS ele_min, {rounded("max(ele)", 2)} AS ele_max
FROM (SELECT *, ele - lag(ele, 1, ele) OVER ({BY_TRACK}) AS rise FROM repaired) GROUP BY ALL"""

PERIOD_TOTALS = f"""
WITH {CLEANED_CTES},
trips AS (
    SELECT archive_id, make_timestamp(epoch_us(min(time))) AS began,
           {seconds_between("min(time)", "max(time)")} / 3600 AS hours,
           coalesce(sum(distance_meters) FILTER (3.6 * distance_meters / time_delta <= 120), 0) / 1000 AS km
    FROM cleaned GROUP BY {TRACK} HAVING count(*) >= 2)
SELECT archive_id, period, count(*) AS trips, sum(km) AS distance_km, sum(hours) AS hours, max(km) AS longest_km
FROM (SELECT *, unnest([strftime(began, '%Y-%m'), strftime(began, '%Y'), 'all']) AS period FROM trips) GROUP BY ALL"""
