"""Tests for thresholds and tie-breaking rules, using inputs small enough to verify by hand."""

from itertools import accumulate, combinations
from random import Random
from statistics import median

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cairnway.operators.containment import (
    find_covering_tracks,
    drop_subtracks,
    flag_subtracks,
    find_subtrack_pairs,
    drop_contained_spans,
)
from cairnway.operators.copies import deduplicate_tracks
from cairnway.operators.overlaps import find_overlap_groups
from cairnway.operators.points import (
    TimeRange,
    extract_time_ranges,
    filter_time,
    stage_points,
)
from cairnway.operators.segments import find_stops
from cairnway.operators.spikes import flag_speed_spikes
from cairnway.operators.stable_split import compute_stable_segments
from cairnway.operators.timeline import merge_simultaneous_fixes
from cairnway.plans.cleaning import CleaningResult
from cairnway.plans.timeline import compute_fine_tracks
from tests.builders import (
    METRES_PER_DEGREE,
    at,
    column,
    frame,
    points,
    collect_rows,
    seconds_since_start,
    make_track,
)


def make_spans_df(spark, tracks):
    rows = [
        {
            "archive_id": 1,
            "track_uid": uid,
            "start_time": at(start),
            "end_time": at(end),
            "points": point_count,
        }
        for uid, (start, end, point_count) in tracks.items()
    ]
    schema = "archive_id long, track_uid string, start_time timestamp, end_time timestamp, points long"
    return frame(spark, rows, schema)


def north(*offsets_m):
    return [40 + offset_m / METRES_PER_DEGREE for offset_m in offsets_m]


def collect_uid_suffixes(df):
    return [uid[36:] for uid in column(df, "track_uid")]


@pytest.mark.parametrize(
    ("ties", "kept"), [("keep", "ADE"), ("uid", "DE"), ("drop", "E")]
)
def test_tie_breaking_for_equal_spans(spark, ties, kept):
    tracks = {
        "A": (0, 100, 11),
        "B": (10, 50, 5),
        "C": (0, 100, 6),
        "D": (0, 100, 11),
        "E": (90, 150, 7),
    }
    assert column(
        drop_contained_spans(make_spans_df(spark, tracks), ties),
        "track_uid",
        "track_uid",
    ) == list(kept)


TIME_OFFSETS = st.sampled_from([-2e9, -1, 0, 1, 2, 1073, 1074, 9000, 1e5, 1e7, 1e9])


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(TIME_OFFSETS, TIME_OFFSETS, st.integers(1, 2)),
        min_size=25,
        max_size=40,
    )
)
def test_subtrack_pairs_match_brute_force(spark, spans):
    tracks = {
        f"t{i:02d}": (min(a, b), max(a, b), point_count)
        for i, (a, b, point_count) in enumerate(spans)
    }
    actual = [
        (row["child_uid"], row["parent_uid"])
        for row in collect_rows(find_subtrack_pairs(make_spans_df(spark, tracks)))
    ]
    assert sorted(actual) == [
        (child_uid, parent_uid)
        for child_uid, child_span in tracks.items()
        for parent_uid, parent_span in tracks.items()
        if child_uid != parent_uid
        and parent_span[0] <= child_span[0]
        and child_span[1] <= parent_span[1]
    ]


def test_selects_smallest_uid_among_overlapping_covering_tracks(spark):
    rng = Random(3)
    parent_tracks = {
        f"s{track_number:02d}": (i, i + 25, 9)
        for i, track_number in enumerate(rng.sample(range(60), 60))
    }
    starts = [rng.randrange(59) for _ in range(80)]
    subtracks = {
        f"x{i}": (start, start + rng.randrange(26), 2) for i, start in enumerate(starts)
    }
    covered_df = find_covering_tracks(
        flag_subtracks(make_spans_df(spark, parent_tracks | subtracks))
    )
    assert {
        row["track_uid"]: row["covered_by"] for row in collect_rows(covered_df)
    } == {
        uid: min(
            parent_uid
            for parent_uid, (parent_start, parent_end, _) in parent_tracks.items()
            if parent_start <= start and end <= parent_end
        )
        for uid, (start, end, _) in subtracks.items()
    }


def test_deduplicates_tracks_by_timestamps_and_by_summary(spark):
    points_df = points(
        spark,
        make_track("a", [0, 1, 5]),
        make_track("b", [5, 0, 1], lat=7.0),
        make_track("c", [0, 2, 5]),
        make_track("d", [0, 1, 1, 5]),
    )
    deduplicated_df = deduplicate_tracks(points_df)
    assert (
        deduplicated_df.count(),
        deduplicate_tracks(deduplicated_df).count(),
        deduplicate_tracks(points_df, "summary").count(),
    ) == (10, 10, 7)


def test_strict_subtracks_are_always_dropped_and_equal_spans_follow_tie_rule(spark):
    points_df = points(
        spark,
        make_track("a", [0, 1, 9]),
        make_track("twin", [0, 2, 9]),
        make_track("excerpt", [3, 4, None]),
    )
    assert [
        drop_subtracks(points_df, ties).count() for ties in ("keep", "uid", "drop")
    ] == [6, 3, 0]


def test_cleaning_splits_only_at_gaps_above_1000_times_median(spark):
    points_df = points(
        spark,
        make_track("a", [0, 1, 2, 3, 1004]),
        make_track("b", [0, 1, 2, 3, 1003], archive_id=2),
    )
    cleaned = collect_rows(CleaningResult.of(points_df).points(), "point_id")
    assert [row["track_uid"][36:] for row in cleaned] == ["_seg0"] * 4 + ["_seg1"] + [
        "_seg0"
    ] * 5
    assert (
        cleaned[4]["is_break"],
        cleaned[4]["time_delta"],
        cleaned[4]["distance_meters"],
    ) == (True, None, 0)
    assert list(cleaned[0])[: len(points_df.columns)] == points_df.columns


def test_skewed_track_splits_at_equal_gaps_only_while_remainder_is_unstable(
    spark, limit_task_rows
):
    def compute_segment_sizes(gaps):
        if gaps and max(gaps) > 1000 * median(gaps):
            split_index = gaps.index(max(gaps))
            return compute_segment_sizes(gaps[:split_index]) + compute_segment_sizes(
                gaps[split_index + 1 :]
            )
        return [len(gaps) + 1]

    limit_task_rows(48)
    gaps = [1, 1, 1, 1, 1500] * 60 + [5] * 40
    points_df = points(spark, make_track("a", [0, *accumulate(gaps)]))
    assert column(
        compute_stable_segments(points_df), "points", "segment_id"
    ) == compute_segment_sizes(gaps)


@pytest.mark.parametrize(
    ("keep_breaks", "ids"), [(False, [1, 1, 1]), (True, [1, 1, 2])]
)
def test_implausible_step_splits_track_only_with_keep_breaks(spark, keep_breaks, ids):
    points_df = points(spark, make_track("a", [0, 1, 2, 3], lat=north(0, 1, 500, 501)))
    assert column(compute_fine_tracks(points_df, keep_breaks), "track_id") == ids


def test_merging_simultaneous_fixes_rounds_elevations_before_averaging(spark):
    (merged_row,) = collect_rows(
        merge_simultaneous_fixes(
            points(spark, make_track("a", [0, 0, 0], ele=[100.4, 101.4, None]))
        )
    )
    assert merged_row["ele"] == 100.5


def test_fix_after_speed_spike_is_accepted(spark):
    points_df = points(
        spark, make_track("a", range(6), lat=north(0, 5, 9000, 9005, 20, 25))
    )
    actual = [
        (row["accepted"], row["from_point_id"])
        for row in collect_rows(flag_speed_spikes(points_df), "point_id")
    ]
    assert actual == [
        (True, None),
        (True, 1),
        (False, 2),
        (False, 2),
        (True, 2),
        (True, 5),
    ]


def test_consecutive_rejected_fixes_can_span_multiple_blocks(spark, limit_task_rows):
    limit_task_rows(32)
    points_df = points(
        spark,
        make_track(
            "a",
            range(60),
            lat=north(*(50_000 if 10 <= i < 22 else i for i in range(60))),
        ),
    )
    assert column(flag_speed_spikes(points_df), "accepted") == [
        not 10 <= i < 22 for i in range(60)
    ]


def test_stops_exceed_five_minutes_and_exclude_long_gaps(spark):
    points_df = points(
        spark, make_track("a", [0, 300, 301, 602, 4203], lat=north(0, 0, 20, 20, 20))
    )
    (stop,) = collect_rows(find_stops(points_df))
    assert (
        seconds_since_start(stop["start_time"]),
        stop["duration_s"],
        stop["points"],
    ) == (301, 301, 2)


def test_overlap_groups_match_brute_force(spark):
    rng = Random(5)
    times = {f"t{i}": set(rng.sample(range(16), rng.randint(1, 5))) for i in range(45)}
    groups = {uid: {uid} for uid in times}
    for a, b in combinations(times, 2):
        if 2 * len(times[a] & times[b]) >= len(times[a] | times[b]):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    points_df = points(
        spark, *(make_track(uid, sorted(seconds)) for uid, seconds in times.items())
    )
    actual = collect_rows(
        find_overlap_groups(points_df.selectExpr("*", "source_file AS track_uid"))
    )
    assert {
        row["track_uid"]: (row["group_uid"], row["group_size"]) for row in actual
    } == {uid: (min(group), len(group)) for uid, group in groups.items()}


def test_staging_casts_columns_to_expected_types(spark):
    points_df = points(spark, make_track("a", [0, 1, 2], ele=[float("nan"), 5.0, 6.0]))
    string_time_expr = "elt(int(point_id), '2020-06-01T10:00:00+0200', ' 2020-06-01 08:00:01 ', 'soon') AS time"
    staged = collect_rows(
        stage_points(
            points_df.selectExpr(
                "* EXCEPT (time, lat)", string_time_expr, "string(lat) AS lat"
            )
        ),
        "point_id",
    )
    assert [(row["time"], row["lat"], row["ele"]) for row in staged] == [
        (at(0), 40, None),
        (at(1), 40, 5),
    ]


def test_time_range_bounds_can_be_inclusive_or_exclusive(spark):
    points_df = points(spark, make_track("a", [0, 1, 2, None]))
    ranges = {
        "open": TimeRange(at(0), at(2), include_start=False),
        "closed": TimeRange(at(0), at(2), include_end=True),
    }
    actual = [
        (row["range_name"], row["point_id"])
        for row in collect_rows(extract_time_ranges(points_df, ranges))
    ]
    assert sorted(actual) == [("closed", 1), ("closed", 2), ("closed", 3), ("open", 2)]
    assert column(
        filter_time(points_df, TimeRange(at(0).replace(tzinfo=None), at(2))), "point_id"
    ) == [1, 2]
