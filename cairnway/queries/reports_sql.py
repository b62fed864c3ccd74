"""DuckDB reference SQL for the queries in `queries.reports`."""

from cairnway.queries.common_sql import BY_TRACK, POSITIONED, TRACK, TRACKED_CTES, cell
from cairnway.queries.heights_sql import TIMELINE_REPAIR

TIME_RANGES = """
WITH fixes AS (SELECT point_id, archive_id, time, lat, lon, ele FROM gps_points)
SELECT 'day' AS range_name, * FROM fixes WHERE time >= '2013-01-09 00:00:00Z' AND time < '2013-01-10 00:00:00Z'
UNION ALL SELECT 'stretch', * FROM fixes WHERE time > '2013-01-09 11:55:30Z' AND time < '2013-01-09 14:52:00Z'
UNION ALL SELECT 'year', * FROM fixes WHERE year(make_timestamp(epoch_us(time))) = 2010"""

CYCLING_POINTS = """
SELECT point_id, archive_id, source_file, track_name, time, lat, lon, ele
FROM gps_points WHERE track_type = 'cycling'"""

_CHECKED_DATASETS = {
    "raw": "gps_points",
    "repaired": f"(SELECT r.*, lat FROM ({TIMELINE_REPAIR}) r JOIN gps_points USING (point_id))",
}

CHECK_REPORT = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, *, failures = 0 AS passed FROM (
    SELECT unnest(['time_not_null', 'lat_not_null', 'ele_not_negative', 'point_id_unique']) AS check_name,
           count(*) AS rows_checked,
           unnest([count(*) - count(time), count(*) - count(lat), count(*) FILTER (ele < 0),
                   count(DISTINCT point_id) FILTER (uses > 1)]) AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY point_id) AS uses FROM {relation}))"""
    for dataset, relation in _CHECKED_DATASETS.items()
)

ELEVATION_QUALITY = """
SELECT archive_id, count(*) AS points, count(ele) AS known, points - known AS missing,
       count(*) FILTER (ele < 0) AS negative, count(*) FILTER (ele > 4000) AS too_high,
       round(10000 * known / points) / 100 AS pct_known, round(10000 * missing / points) / 100 AS pct_missing
FROM gps_points GROUP BY ROLLUP (archive_id)"""

REPEATED_TIMES = f"""
SELECT archive_id, time, count(*) AS points, count(DISTINCT source_file) AS files,
       count(DISTINCT (lat, lon)) FILTER ({POSITIONED}) AS positions, min(point_id) AS first_point_id
FROM gps_points WHERE time IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

_NUMERIC_EXPRESSIONS = {
    **dict.fromkeys(("source", "track_name", "track_type", "source_file"), "NULL"),
    **{
        name: name
        for name in (
            "track_fid",
            "track_seg_id",
            "track_seg_point_id",
            "lat",
            "lon",
            "ele",
        )
    },
    "time": "epoch_us(time) / 1e6",
}

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
       stddev_samp(v) AS std_value, quantile_cont(v, 0.25) AS p25, median(v) AS p50, quantile_cont(v, 0.75) AS p75
FROM (SELECT *, ({numeric_expr})::DOUBLE AS v FROM gps_points)"""
    for name, numeric_expr in _NUMERIC_EXPRESSIONS.items()
)

VISIT_DENSITY = f"""
WITH {TRACKED_CTES}
SELECT decimals, {cell("pow(10, decimals)")}, count(*) AS points, count(DISTINCT ({TRACK})) AS tracks,
       count(DISTINCT archive_id) AS archives, max(time) AS last_time
FROM (SELECT *, unnest([2, 3, 4]) AS decimals FROM tracked WHERE {POSITIONED}) GROUP BY ALL"""

BUSIEST_CELLS = f"""
SELECT *, (sum(points_estimate) OVER ())::BIGINT AS total_points
FROM (SELECT {cell(100)}, count(*) AS points_estimate FROM gps_points WHERE {POSITIONED} GROUP BY ALL)
QUALIFY points_estimate >= total_points / 1000"""

FREQUENT_PLACES = f"""
WITH RECURSIVE {TRACKED_CTES},
ends AS (
    SELECT *, {cell(1000)} FROM timed WHERE {POSITIONED}
    WINDOW w AS ({BY_TRACK}) QUALIFY lag(point_id) OVER w IS NULL OR lead(point_id) OVER w IS NULL),
busy AS (SELECT lat_cell, lon_cell, min(point_id) AS id FROM ends GROUP BY ALL HAVING count(*) >= 3),
reached AS (
    SELECT * FROM busy
    UNION SELECT b.lat_cell, b.lon_cell, r.id
          FROM reached r JOIN busy b ON abs(b.lat_cell - r.lat_cell) <= 1 AND abs(b.lon_cell - r.lon_cell) <= 1)
SELECT place_id, count(DISTINCT (lat_cell, lon_cell)) AS cells, count(*) AS track_ends,
       count(DISTINCT archive_id) AS archives, avg(lat) AS lat, avg(lon) AS lon
FROM ends JOIN (SELECT lat_cell, lon_cell, min(id) AS place_id FROM reached GROUP BY ALL) USING (lat_cell, lon_cell)
GROUP BY ALL"""
