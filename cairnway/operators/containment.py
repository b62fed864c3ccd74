"""Detect subtracks: tracks whose time span is contained in that of another track in the same archive.

An archive's owner cannot be in two places at once, so such a track is an excerpt and positions need not be compared.
Containment is computed on spans, one row per track (see `copies.compute_track_spans`).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cairnway.operators.copies import compute_track_spans
from cairnway.operators.pairing import join_many_to_many
from cairnway.operators.points import ensure_track_uid
from cairnway.operators.sequences import (
    Sequences,
    after,
    before,
    max_before,
    running_count,
)
from cairnway.operators.skew import join_summary, skew_join
from cairnway.schemas import ARCHIVE_KEY, HAS_TIME, TRACK_KEY
from cairnway.session import checkpoint

# Tie-breaking for tracks with equal span and point count: keep all, keep the largest id, or drop all.
# The "drop" rule also drops a track whose span equals that of a track with fewer points.
TieRule = Literal["keep", "uid", "drop"]
FLAG_COLUMN_BY_TIE_RULE = {"keep": "sub_strict", "uid": "sub_by_uid", "drop": "sub_any"}

_SPAN_COLUMNS = ("start_time", "end_time")

# Time bins for the interval join grow eightfold per level, from about 17 minutes to wider than any span.
_FINEST_BIN_BITS = 30
_BITS_PER_LEVEL = 3
_COARSEST_BIN_BITS = 63


def flag_subtracks(
    spans: DataFrame,
    source_rows: int | None = None,
    within: Sequence[str] = ARCHIVE_KEY,
) -> DataFrame:
    """Add the flags `sub_strict`, `sub_by_uid` and `sub_any`, indicating whether each tie rule drops the track.

    Uses a sweep instead of a self-join. With tracks sorted by start time, longest first, a containing track
    precedes its subtracks, so the running maximum end time determines containment. Equal spans are adjacent.
    """
    sort_keys = ("start_time", "-unix_micros(end_time)", "-points", "track_uid")
    coverage_key = "named_struct('finish', end_time, 'head_start', -unix_micros(start_time), 'points', points)"
    same_span = "{0}.start_time = start_time AND {0}.end_time = end_time"
    scanned = Sequences.of(spans, within, sort_keys, source_rows).scan(
        _furthest=max_before(coverage_key),
        _before=before("struct(start_time, end_time)"),
        _after=after("struct(start_time, end_time, points)"),
    )
    return (
        scanned.with_columns(sub_strict=f"(_furthest > {coverage_key}) IS TRUE")
        .with_columns(
            sub_by_uid=f"sub_strict OR ({same_span.format('_after')} AND _after.points = points) IS TRUE",
            sub_any=f"sub_strict OR ({same_span.format('_before')} OR {same_span.format('_after')}) IS TRUE",
        )
        .drop("_furthest", "_before", "_after")
        .rows
    )


def drop_contained_spans(
    spans: DataFrame, tie_rule: TieRule = "keep", source_rows: int | None = None
) -> DataFrame:
    """Return the spans that are not contained in any other span."""
    return (
        flag_subtracks(spans, source_rows)
        .where(f"NOT {FLAG_COLUMN_BY_TIE_RULE[tie_rule]}")
        .select(spans.columns)
    )


def drop_flagged_tracks(
    points: DataFrame, flagged: DataFrame, tie_rule: TieRule = "keep"
) -> DataFrame:
    """Return the timestamped points of tracks that `flag_subtracks` did not flag under `tie_rule`."""
    timed_points = ensure_track_uid(points.where(HAS_TIME))
    retained_tracks = flagged.where(f"NOT {FLAG_COLUMN_BY_TIE_RULE[tie_rule]}").select(
        *TRACK_KEY
    )
    return join_summary(timed_points, retained_tracks, TRACK_KEY, "left_semi").select(
        timed_points.columns
    )


def drop_subtracks(points: DataFrame, tie_rule: TieRule = "keep") -> DataFrame:
    """Return the timestamped points of tracks that are not contained in any other track."""
    return drop_flagged_tracks(
        points, flag_subtracks(compute_track_spans(points), points.count()), tie_rule
    )


def find_subtrack_pairs(spans: DataFrame, source_rows: int | None = None) -> DataFrame:
    """Return every (`child_uid`, `parent_uid`) pair within an archive where the parent's span contains the child's.

    `relation` indicates whether the parent is longer or, for equal spans, how its point count compares. Each
    parent is assigned to the one or two time bins it overlaps, at a bin width close to its duration. Only
    tracks known to have a parent are joined, each probing a single bin per width.
    """
    flagged = checkpoint(
        flag_subtracks(spans.select(*TRACK_KEY, *_SPAN_COLUMNS, "points"), source_rows)
    )
    start = "unix_micros(start_time)"
    end = "unix_micros(end_time)"
    bin_level = (
        f"ceil((log2({end} - {start} + 1) - {_FINEST_BIN_BITS}) / {_BITS_PER_LEVEL})"
    )
    bin_bits = f"CAST({_FINEST_BIN_BITS} + {_BITS_PER_LEVEL} * greatest({bin_level}, 0) AS int)"
    track_struct = "struct(track_uid, start_time, end_time, points)"
    parents = flagged.withColumn("bits", expr(bin_bits)).selectExpr(
        *ARCHIVE_KEY,
        "bits",
        f"explode(sequence(shiftright({start}, bits), shiftright({end}, bits))) AS bin",
        f"{track_struct} AS parent",
    )
    children = (
        flagged.where("sub_any")
        .withColumn(
            "bits",
            expr(
                f"explode(sequence({bin_bits}, {_COARSEST_BIN_BITS}, {_BITS_PER_LEVEL}))"
            ),
        )
        .selectExpr(
            *ARCHIVE_KEY,
            "bits",
            f"shiftright({start}, bits) AS bin",
            f"{track_struct} AS child",
        )
    )
    return (
        join_many_to_many(children, parents, (*ARCHIVE_KEY, "bits", "bin"))
        .where(
            "parent.start_time <= child.start_time AND child.end_time <= parent.end_time"
        )
        .where("child.track_uid != parent.track_uid")
        .selectExpr(
            *ARCHIVE_KEY,
            "child.track_uid AS child_uid",
            "parent.track_uid AS parent_uid",
            """CASE WHEN parent.start_time < child.start_time OR parent.end_time > child.end_time THEN 'longer'
                    WHEN parent.points > child.points THEN 'more_points'
                    WHEN parent.points = child.points THEN 'tie'
                    ELSE 'fewer_points' END AS relation""",
        )
    )


def find_covering_tracks(
    flagged: DataFrame, source_rows: int | None = None
) -> DataFrame:
    """For each track flagged `sub_strict`, return `covered_by`: the smallest id of a retained track containing it.

    Retained spans are never nested, so they sort the same by start time as by end time, and those containing
    a given track form a contiguous range. The smallest id is found with a range minimum query on a segment
    tree, at logarithmic cost regardless of how many retained spans overlap.
    """
    spans = flagged.groupBy(
        *ARCHIVE_KEY,
        *_SPAN_COLUMNS,
        "sub_strict",
        expr("if(sub_strict, track_uid, NULL) AS child"),
    )
    spans = spans.agg(F.min("track_uid").alias("track_uid"))
    retained_count = running_count("NOT sub_strict")
    by_start = Sequences.of(
        spans, ARCHIVE_KEY, ("start_time", "sub_strict", "track_uid"), source_rows
    )
    ranked_by_start = by_start.scan(started=retained_count).rows
    by_end = Sequences.of(
        ranked_by_start,
        ARCHIVE_KEY,
        ("end_time", "NOT sub_strict", "track_uid"),
        by_start.size,
    )
    ranked = checkpoint(by_end.scan(ended=retained_count).rows)

    # The retained spans containing a flagged track have zero-based indices in [`ended`, `started`).
    max_range_size = ranked.selectExpr("coalesce(max(started - ended), 0)").first()[0]
    by_level = ranked.withColumn(
        "level",
        expr(f"explode(sequence(0, {max(max_range_size, 1).bit_length() - 1}))"),
    )
    segment_tree = (
        by_level.where("NOT sub_strict")
        .groupBy(*ARCHIVE_KEY, "level", expr("shiftright(started - 1, level) AS node"))
        .agg(F.min("track_uid").alias("covered_by"))
    )
    boundary_nodes = (
        by_level.where("sub_strict")
        .selectExpr(
            *TRACK_KEY,
            "level",
            "-shiftright(-ended, level) AS low",
            "shiftright(started, level) - 1 AS high",
        )
        .where("low <= high")
        .selectExpr(*TRACK_KEY, "level", "explode(array(low, high)) AS node")
    )
    matches = skew_join(
        boundary_nodes,
        segment_tree,
        (*ARCHIVE_KEY, "level", "node"),
        "inner",
        spread_by=("track_uid",),
    )
    return matches.groupBy(*TRACK_KEY).agg(F.min("covered_by").alias("covered_by"))
