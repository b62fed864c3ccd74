"""DuckDB reference SQL for the queries in `queries.tracks`."""

from cairnway.queries.common_sql import (
    CLEANED_CTES,
    COVERS,
    LASTS_LONGER,
    POSITIONED,
    TRACK,
    TRACKED_CTES,
    TRIPS,
    UUID5,
    cell,
    haversine,
    span_ctes,
    with_geodesic,
)
from cairnway.queries.heights_sql import TIMELINE_REPAIR
from cairnway.queries.movement_sql import STEP_STATISTICS_SELECT, STEP_TOTALS_SELECT


def _little_endian_hex(value: str, size: int) -> str:
    return f"array_to_string([printf('%02X', ({value} >> (8 * i)) & 255) FOR i IN range({size})], '')"


def _double_hex(value: str) -> str:
    """Return SQL that encodes a double as eight little-endian hex bytes from its sign, exponent and mantissa."""
    exponent_estimate = f"floor(log2(greatest(abs({value}), 1e-300)))"
    exponent = (
        f"({exponent_estimate} - (pow(2, {exponent_estimate}) > abs({value}))::INT)"
    )
    magnitude = f"({exponent} + 1022)::HUGEINT * (1::HUGEINT << 52) + (abs({value}) * pow(2, 52 - {exponent}))::HUGEINT"
    bits = f"(signbit({value})::HUGEINT << 63) + CASE WHEN {value} = 0 THEN 0 ELSE {magnitude} END"
    return _little_endian_hex(f"({bits})", 8)


TRIP_LINES = f"""
WITH {TRIPS},
coordinates AS (
    SELECT archive_id, piece, count(*) AS size,
           string_agg({_double_hex("lon")} || {_double_hex("lat")}, '' ORDER BY time) AS body
    FROM split WHERE {POSITIONED} GROUP BY ALL HAVING count(*) >= 2)
SELECT archive_id, piece AS track_uid, start_time, end_time, points,
       unhex('0102000000' || {_little_endian_hex("size", 4)} || body) AS geometry
FROM trips LEFT JOIN coordinates USING (archive_id, piece)"""

TRIP_POINTS = f"""
WITH {TRIPS}
SELECT point_id, archive_id, piece AS track_uid, time, time_delta, geodesic AS distance_delta, is_split
FROM {with_geodesic("split")}"""

TRACK_LINEAGE = f"""
WITH {TRIPS},
covered AS (
    SELECT c.archive_id, c.track_uid, min(p.track_uid) AS parent
    FROM originals c JOIN survivors p ON {COVERS} AND ({LASTS_LONGER} OR p.points > c.points) GROUP BY ALL)
SELECT {TRACK}, t.points,
       CASE WHEN keeper IS NULL THEN 'untimed' WHEN keeper <> track_uid THEN 'copy'
            WHEN parent IS NOT NULL THEN 'contained' WHEN pieces IS NULL THEN 'too_short' ELSE 'kept' END AS fate,
       CASE fate WHEN 'copy' THEN keeper WHEN 'contained' THEN parent END AS replaced_by, coalesce(pieces, 0) AS trips
FROM (SELECT {TRACK}, count(*) AS points FROM tracked GROUP BY ALL) t
LEFT JOIN spans USING ({TRACK}) LEFT JOIN covered USING ({TRACK})
LEFT JOIN (SELECT {TRACK}, count(*) AS pieces FROM trips GROUP BY ALL) USING ({TRACK})"""

STAGE_COUNTS = f"""
WITH {TRIPS},
stored AS (
    SELECT {TRACK}, unnest(['staged', 'repaired']) AS stage FROM timed
    UNION ALL SELECT {TRACK}, 'deduplicated' FROM timed SEMI JOIN originals USING ({TRACK})
    UNION ALL SELECT {TRACK}, 'uncontained' FROM measured
    UNION ALL SELECT archive_id, piece, 'split' FROM split
    UNION ALL SELECT archive_id, piece, 'tracks' FROM trips)
SELECT archive_id, stage, count(track_uid) AS row_count, count(DISTINCT track_uid) AS track_count
FROM (SELECT DISTINCT archive_id,
             unnest(['staged', 'deduplicated', 'uncontained', 'split', 'tracks', 'repaired']) AS stage
      FROM gps_points)
LEFT JOIN stored USING (archive_id, stage) GROUP BY ALL"""

CLEAN_POINTS = f"WITH {CLEANED_CTES} SELECT * EXCLUDE (lat, lon, ele) FROM cleaned"

CLEANED_SUMMARY = f"""
WITH {CLEANED_CTES}
SELECT *, md5(epoch_us(start_time) || '::' || epoch_us(end_time) || '::' || points) AS summary_digest
FROM ({STEP_TOTALS_SELECT}) LEFT JOIN ({STEP_STATISTICS_SELECT}) USING ({TRACK}) SEMI JOIN survivors USING ({TRACK})"""


def _count(relation: str, condition: str = "true") -> str:
    return f"(SELECT count(*) FROM {relation} r WHERE r.archive_id = a.archive_id AND {condition})"


CLEANING_AUDIT = f"""
WITH {CLEANED_CTES}
SELECT *, {_count("steps")} AS points_distinct, {_count("spans")} AS tracks_in,
       {_count("spans", "track_uid <> keeper")} AS copies, {_count("originals")} - {_count("survivors")} AS subtracks,
       {_count("survivors")} AS tracks_kept, {_count("cleaned")} AS points_kept,
       {_count("marked", "secs > 3600")} AS gap_breaks,
       {_count("marked", "is_break AND secs <= 3600")} AS adaptive_breaks
FROM (SELECT archive_id, count(*) AS points_in, count(time) AS points_timed FROM gps_points GROUP BY ALL) a"""

TRACK_IDENTITIES = f"""
WITH {TRACKED_CTES}
SELECT min(point_id) AS first_point_id, archive_id, source, source_file, track_name, track_fid, track_uid,
       {UUID5} AS track_uuid5, count(*) AS points
FROM tracked GROUP BY ALL"""

TRACK_DIGESTS = f"""
WITH {TRACKED_CTES}
SELECT {TRACK}, count(*) AS points,
       md5(string_agg(epoch_us(time)::VARCHAR, ';' ORDER BY time, point_id)) AS content_digest,
       md5(epoch_us(min(time)) || '::' || epoch_us(max(time)) || '::' || count(*)) AS summary_digest,
       md5(string_agg(lat_cell || '::' || lon_cell, ';' ORDER BY time, point_id)) AS geometry_digest,
       md5(string_agg('0101000000' || {_double_hex("lon")} || {_double_hex("lat")}, ',' ORDER BY time, point_id)
           FILTER ({POSITIONED})) AS exact_geometry_digest
FROM (SELECT *, {cell(100000)} FROM timed) GROUP BY {TRACK}"""

DUPLICATE_TRACKS = f"""
WITH {TRACKED_CTES}, {span_ctes("timed")}
SELECT {TRACK}, points, keeper AS keeper_by_times, count(*) OVER (PARTITION BY archive_id, times) AS copies_by_times,
       min(track_uid) OVER alike AS keeper_by_summary, count(*) OVER alike AS copies_by_summary
FROM spans WINDOW alike AS (PARTITION BY archive_id, start_time, end_time, points)"""

SUBTRACK_PAIRS = f"""
WITH {TRACKED_CTES}, {span_ctes("timed")}
SELECT c.archive_id, c.track_uid AS child_uid, p.track_uid AS parent_uid,
       CASE WHEN {LASTS_LONGER} THEN 'longer' WHEN p.points > c.points THEN 'more_points'
            WHEN p.points = c.points THEN 'tie' ELSE 'fewer_points' END AS relation
FROM spans c JOIN spans p ON {COVERS}"""

SUBTRACK_FLAGS = f"""
WITH {TRACKED_CTES}, {span_ctes("timed")}
SELECT c.archive_id, c.track_uid, c.start_time, c.end_time, c.points,
       coalesce(bool_or({LASTS_LONGER} OR p.points > c.points), false) AS sub_strict,
       sub_strict OR coalesce(bool_or(p.points = c.points AND p.track_uid > c.track_uid), false) AS sub_by_uid,
       count(p.track_uid) > 0 AS sub_any
FROM originals c LEFT JOIN originals p ON {COVERS} GROUP BY 1, 2, 3, 4, 5"""

SAME_SHAPE_TRACKS = f"""
WITH {TRACKED_CTES},
shapes AS (
    SELECT {TRACK}, list([lat_cell, lon_cell] ORDER BY time NULLS LAST, point_id) AS shape, min(point_id) AS first_id
    FROM (SELECT *, {cell(100000)} FROM tracked WHERE {POSITIONED}) GROUP BY ALL HAVING count(*) >= 2)
SELECT {TRACK}, min(first_id) OVER w AS group_id, count(*) OVER w AS tracks,
       count(DISTINCT archive_id) OVER w AS archives, len(shape) AS points
FROM shapes WINDOW w AS (PARTITION BY shape) QUALIFY tracks > 1"""

OVERLAPPING_TRACK_GROUPS = f"""
WITH RECURSIVE {TRACKED_CTES},
instants AS (SELECT *, count(*) OVER (PARTITION BY {TRACK}) AS size FROM (SELECT DISTINCT {TRACK}, time FROM timed)),
links AS (
    SELECT archive_id, a.track_uid, b.track_uid AS other, b.size
    FROM instants a JOIN instants b USING (archive_id, time)
    GROUP BY archive_id, a.track_uid, b.track_uid, a.size, b.size HAVING 2 * count(*) >= a.size + b.size - count(*)),
reached AS (
    SELECT * FROM links
    UNION SELECT r.archive_id, r.track_uid, l.other, l.size
          FROM reached r JOIN links l ON l.archive_id = r.archive_id AND l.track_uid = r.other)
SELECT {TRACK}, min(other) AS group_uid, count(*) AS group_size,
       first(other ORDER BY size DESC, other) = track_uid AS is_fullest
FROM reached GROUP BY {TRACK}"""

SIMILAR_ROUTES = f"""
WITH {TRACKED_CTES},
visits AS (
    SELECT *, count(*) OVER (PARTITION BY {TRACK}) AS size
    FROM (SELECT DISTINCT {TRACK}, {cell(1000)} FROM tracked WHERE {POSITIONED}) QUALIFY size >= 10)
SELECT a.archive_id AS archive_a, a.track_uid AS track_uid_a, b.archive_id AS archive_b, b.track_uid AS track_uid_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM visits a JOIN visits b USING (lat_cell, lon_cell)
WHERE (a.archive_id, a.track_uid) < (b.archive_id, b.track_uid)
GROUP BY 1, 2, 3, 4, a.size, b.size HAVING similarity >= 0.8"""

STAGE_ELEVATIONS = f"""
WITH {TRIPS},
heights AS (
    SELECT 'deduplicated' AS stage, ele FROM timed SEMI JOIN originals USING ({TRACK})
    UNION ALL SELECT 'uncontained', ele FROM measured
    UNION ALL SELECT 'split', ele FROM split
    UNION ALL SELECT 'repaired', ele FROM ({TIMELINE_REPAIR}))
SELECT stage, count(*) AS row_count, count(ele) AS known, count(*) - count(ele) AS missing,
       count(*) FILTER (ele < 0) AS negative, count(*) FILTER (ele > 4000) AS too_high
FROM heights GROUP BY stage
UNION ALL BY NAME
SELECT 'tracks' AS stage, count(*) AS row_count FROM trips"""

AREA_VISITS = f"""
WITH {TRIPS},
tested AS (
    SELECT archive_id, piece AS track_uid, time, lat, lon, unnest(['town', 'region', 'island']) AS area_name,
           unnest([lat BETWEEN 41.28 AND 41.33 AND lon BETWEEN -4.63 AND -4.58,
                   lat BETWEEN 40 AND 47 AND lon BETWEEN -5 AND 10,
                   lat BETWEEN -16.85 AND -16.75 AND abs(lon) >= 179.98]) AS inside
    FROM split SEMI JOIN trips USING (archive_id, piece) WHERE {POSITIONED}),
marked AS (
    SELECT *, inside AND NOT lag(inside, 1, false) OVER w AS enters,
           {haversine("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")} AS metres
    FROM tested WINDOW w AS (PARTITION BY area_name, {TRACK} ORDER BY time))
SELECT area_name, {TRACK}, visit_no, min(time) AS entry_time, max(time) AS exit_time, count(*) AS points,
       sum(if(enters, 0, metres)) AS distance_m
FROM (SELECT *, count(*) FILTER (enters) OVER (PARTITION BY area_name, {TRACK} ORDER BY time) AS visit_no FROM marked)
WHERE inside GROUP BY ALL"""
