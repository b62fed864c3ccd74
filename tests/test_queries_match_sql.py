"""Check every query that can be expressed in plain SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from cairnway.queries import (
    files,
    files_sql,
    heights,
    heights_sql,
    learning,
    learning_sql,
    movement,
    movement_sql,
    reports,
    reports_sql,
    tracks,
    tracks_sql,
    updates,
    updates_sql,
)
from cairnway.session import TASK_ROWS_CONF
from cairnway.sources.keyed import PART_ROWS_CONF
from tests import awkward
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    files.stage_csv_points: files_sql.CSV_POINTS,
    files.csv_to_daily_gpx: files_sql.DAILY_TRACKS,
    files.export_deduplicated_csv: files_sql.DEDUPLICATED_CSV,
    files.write_sorted_points: files_sql.ROW_NUMBERS,
    tracks.build_tracks: tracks_sql.TRIP_LINES,
    tracks.split_track_points: tracks_sql.TRIP_POINTS,
    tracks.track_lineage: tracks_sql.TRACK_LINEAGE,
    tracks.build_all_stages: tracks_sql.STAGE_COUNTS,
    tracks.stage_height_totals: tracks_sql.STAGE_ELEVATIONS,
    tracks.find_area_visits: tracks_sql.AREA_VISITS,
    tracks.clean_points: tracks_sql.CLEAN_POINTS,
    tracks.cleaning_audit: tracks_sql.CLEANING_AUDIT,
    tracks.cleaned_track_summary: tracks_sql.CLEANED_SUMMARY,
    tracks.track_identities: tracks_sql.TRACK_IDENTITIES,
    tracks.track_digests: tracks_sql.TRACK_DIGESTS,
    tracks.find_duplicate_tracks: tracks_sql.DUPLICATE_TRACKS,
    tracks.subtrack_pairs: tracks_sql.SUBTRACK_PAIRS,
    tracks.flag_subtracks: tracks_sql.SUBTRACK_FLAGS,
    tracks.same_geometry_tracks: tracks_sql.SAME_SHAPE_TRACKS,
    tracks.group_overlapping_copies: tracks_sql.OVERLAPPING_TRACK_GROUPS,
    tracks.similar_routes_approx: tracks_sql.SIMILAR_ROUTES,
    movement.track_summary: movement_sql.TRACK_SUMMARY,
    movement.track_step_stats: movement_sql.STEP_STATISTICS,
    movement.point_speed_and_slope: movement_sql.SPEED_AND_SLOPE,
    movement.gradient_bands: movement_sql.GRADIENT_BANDS,
    movement.split_at_gaps_and_jumps: movement_sql.GAP_AND_JUMP_SEGMENTS,
    movement.split_until_stable: movement_sql.STABLE_SEGMENTS,
    movement.detect_stops: movement_sql.STOPS,
    movement.remove_speed_spikes: movement_sql.SPIKE_VERDICTS,
    movement.simplify_track_lines: movement_sql.SIMPLIFIED_VERTICES,
    movement.fuse_simultaneous_fixes: movement_sql.MERGED_FIXES,
    movement.timeline_fine: movement_sql.FINE_TIMELINE,
    movement.timeline_coarse: movement_sql.COARSE_TIMELINE,
    movement.timeline_track_totals: movement_sql.TIMELINE_TOTALS,
    movement.trip_climb_totals: movement_sql.CLIMB_TOTALS,
    movement.monthly_trip_totals: movement_sql.PERIOD_TOTALS,
    heights.elevation_grid: heights_sql.ELEVATION_GRID,
    heights.impute_elevation_grid: heights_sql.GRID_FILL,
    heights.impute_elevation_radius: heights_sql.RADIUS_FILL,
    heights.impute_elevation_nearest: heights_sql.NEAREST_FILL,
    heights.impute_elevation_terrain: heights_sql.TERRAIN_FILL,
    heights.compare_imputation_coverage: heights_sql.FILL_COMPARISON,
    heights.grid_imputation_error: heights_sql.GRID_PREDICTION_ERROR,
    heights.spread_grid_elevation: heights_sql.PROPAGATED_ELEVATIONS,
    heights.repair_elevation_timeline: heights_sql.TIMELINE_REPAIR,
    heights.repair_elevation_tracks: heights_sql.TRACK_REPAIR,
    heights.repair_elevation_midpoint: heights_sql.MIDPOINT_REPAIR,
    heights.repair_elevation_cascade: heights_sql.FALLBACK_REPAIR,
    heights.fix_negative_by_time: heights_sql.NEGATIVES_BY_TIME,
    heights.fix_negative_by_position: heights_sql.NEGATIVES_BY_POSITION,
    heights.fix_negative_per_segment: heights_sql.NEGATIVES_PER_SEGMENT,
    heights.interpolate_timeline_elevation: heights_sql.TIMELINE_INTERPOLATION,
    heights.fill_elevation_by_time: heights_sql.FILL_BY_TIME,
    heights.fill_elevation_by_distance: heights_sql.FILL_BY_DISTANCE,
    heights.fill_elevation_extrapolated: heights_sql.FILL_EXTRAPOLATED,
    heights.track_elevation_bias: heights_sql.TERRAIN_BIAS,
    heights.level_track_elevations: heights_sql.TRACK_LEVELS,
    reports.extract_time_ranges: reports_sql.TIME_RANGES,
    reports.extract_from_dated_points: reports_sql.TIME_RANGES,
    reports.filter_by_track_type: reports_sql.CYCLING_POINTS,
    reports.check_repaired_points: reports_sql.CHECK_REPORT,
    reports.elevation_quality: reports_sql.ELEVATION_QUALITY,
    reports.find_repeated_times: reports_sql.REPEATED_TIMES,
    reports.profile_points: reports_sql.COLUMN_PROFILE,
    reports.cell_visit_density: reports_sql.VISIT_DENSITY,
    reports.busiest_cells_approx: reports_sql.BUSIEST_CELLS,
    reports.find_frequent_places: reports_sql.FREQUENT_PLACES,
    updates.upsert_point_arrivals: updates_sql.MERGED_POINTS,
    updates.refresh_tracks: updates_sql.TRIP_CHANGES,
    updates.publish_current_tables: updates_sql.RELEASE_TOTALS,
    updates.refresh_elevation_grid: updates_sql.MERGED_GRID,
    updates.stream_first_fix_per_time: updates_sql.FIRST_FIXES,
    updates.stream_trip_sessions: updates_sql.TRIP_SESSIONS,
    updates.stream_speed_alerts: updates_sql.SPEED_ALERTS,
    updates.stream_fill_elevation: updates_sql.REPAIRED_FIXES,
    updates.stream_hourly_quality: updates_sql.HOURLY_QUALITY,
    updates.stream_late_arrivals: updates_sql.LATE_ARRIVALS,
    learning.score_unusual_tracks: learning_sql.UNUSUAL_TRACKS,
    learning.fit_speed_by_slope: learning_sql.SPEED_BY_SLOPE,
}


@contextmanager
def started(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since each uses only about one core on tables this small."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    selected_queries = [item.callspec.params["query"] for item in test_items]

    def run_query_and_reference(query):
        return query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL[query], data_dir)

    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            query: pool.submit(run_query_and_reference, query)
            for query in selected_queries
        }
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample_data(request, spark, data_dir):
    with started(request, spark, data_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, tmp_path_factory):
    small_task_session = spark.newSession()
    small_task_session.conf.set(TASK_ROWS_CONF, "60")
    small_task_session.conf.set(PART_ROWS_CONF, "60")
    with started(
        request,
        small_task_session,
        awkward.write_tables(tmp_path_factory.mktemp("awkward")),
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(on_sample_data, query):
    assert_same_rows(*on_sample_data[query].result())


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_hot_keys_split(on_odd_rows, query):
    assert_same_rows(*on_odd_rows[query].result())
