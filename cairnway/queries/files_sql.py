"""DuckDB reference implementations of the queries in `queries.files` that can be expressed in SQL."""

from cairnway.queries.common_sql import TRACK, TRACKED_CTES, span_ctes

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 6)
_NUMBER_PATTERN = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$"


def _parse_number_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END"


CSV_POINTS = f"""
WITH split AS (
    SELECT *, regexp_full_match(line_text, '{_CSV_LINE_PATTERN}') AS well_formed,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN [{", ".join(f"regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', {i})" for i in range(1, 7))}]] AS fields
    FROM csv_lines WHERE trim(line_text, ' ') <> '' AND line_text <> 'track,trackseg,latitude,longitude,altitude,time'),
typed AS (
    SELECT *, {_parse_number_sql("trim(fields[3], ' ')")} AS lat, {_parse_number_sql("trim(fields[4], ' ')")} AS lon,
           {_parse_number_sql("trim(fields[5], ' ')")} AS ele,
           TRY_CAST(t.sign || t.hours AS BIGINT) * 60 + TRY_CAST(t.sign || t.minutes AS BIGINT) AS ahead,
           make_timestamptz(epoch_us(TRY_CAST(t.clock AS TIMESTAMP)) - coalesce(ahead, 0) * 60000000) AS time
    FROM (SELECT *, regexp_extract(trim(fields[6], ' '), '{_TIMESTAMP_PATTERN}', ['clock', 'sign', 'hours', 'minutes']) AS t
          FROM split)),
classified AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'bad_shape'
                   WHEN NOT coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) THEN 'bad_position'
                   WHEN time IS NULL THEN 'bad_time' ELSE 'ok' END AS status, status = 'ok' AS ok
    FROM typed)
SELECT line_id, archive_id, file_name, status, if(ok, fields[1], NULL) AS track, if(ok, time, NULL) AS time,
       if(ok, lat, NULL) AS lat, if(ok, lon, NULL) AS lon, if(ok, ele, NULL) AS ele
FROM classified"""

DAILY_TRACKS = f"""
SELECT archive_id, file_name, track, strftime(make_timestamp(epoch_us(time)), '%Y%m%d') AS title, count(*) AS points,
       count(ele) AS points_with_ele, min(time) AS start_time, max(time) AS end_time,
       first(lat ORDER BY time, line_id) AS start_lat, first(lon ORDER BY time, line_id) AS start_lon
FROM ({CSV_POINTS}) WHERE status = 'ok' GROUP BY ALL"""

DEDUPLICATED_CSV = f"""
WITH {TRACKED_CTES}, {span_ctes("timed")},
kept AS (SELECT archive_id, min(track_uid) AS track_uid FROM spans GROUP BY archive_id, start_time, end_time, points)
SELECT archive_id, track_uid AS track, 0 AS trackseg, lat AS latitude, lon AS longitude, ele AS altitude,
       strftime(make_timestamp(epoch_us(time)), '%Y-%m-%d %H:%M:%S') AS time
FROM timed SEMI JOIN kept USING ({TRACK})"""

ROW_NUMBERS = """
SELECT point_id, archive_id, time, row_number() OVER (ORDER BY archive_id, time NULLS LAST, point_id) AS row_no,
       row_number() OVER (PARTITION BY archive_id ORDER BY time NULLS LAST, point_id) AS archive_row_no
FROM gps_points"""
