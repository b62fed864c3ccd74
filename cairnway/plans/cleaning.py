"""Clean the point table: deduplicate timestamps and tracks, drop subtracks, then split at long and outlier gaps.

This intentionally differs from `plans.tracks`: track identity ignores the track name, timestamps are
deduplicated before tracks are compared, one of two fully tied tracks is dropped, and every segment gets a suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cairnway.functions import named_columns
from cairnway.operators.containment import flag_subtracks
from cairnway.operators.copies import with_canonical_track
from cairnway.operators.digests import summary_digest
from cairnway.operators.movement import deduplicate_timestamps, with_steps
from cairnway.operators.points import with_track_uuid5
from cairnway.operators.segments import MAX_GAP_S, OUTLIER_GAP_FACTOR
from cairnway.operators.sequences import Sequences, running_count
from cairnway.operators.summaries import (
    STEP_STATISTICS,
    TOTAL_COLUMNS,
    assess_gaps,
    compute_climb_totals,
    describe_tracks,
)
from cairnway.plans.elevation import repair_tracks
from cairnway.schemas import ARCHIVE_KEY, TIME_ORDER, HAS_TIME, TRACK_KEY
from cairnway.session import checkpoint
from cairnway.sources.geoparquet import write_geoparquet
from cairnway.sources.warehouse import Warehouse

_MEASUREMENT_COLUMNS = (*TRACK_KEY, *TIME_ORDER, "lat", "lon", "ele")


@dataclass(frozen=True)
class CleaningResult:
    """The input points, their steps, and one row per track with its statistics and keep/drop flags."""

    source: DataFrame
    steps: Sequences
    tracks: DataFrame
    max_gap_s: float

    @classmethod
    def of(
        cls,
        points: DataFrame,
        max_gap_s: float = MAX_GAP_S,
        gap_factor: float = OUTLIER_GAP_FACTOR,
        with_summary: bool = False,
        carry: Sequence[str] | None = None,
        with_points: bool = True,
    ) -> CleaningResult:
        """Determine which tracks to keep and where to split them.

        `with_summary` also computes the statistics required by `summary()` in the same pass.
        `carry` lists the passthrough columns besides IDs, time, position and elevation (default: all).
        `with_points` materializes the shuffled and sorted points so that `points()` does not repeat that work.
        """
        columns = dict.fromkeys(
            [*(points.columns if carry is None else carry), *_MEASUREMENT_COLUMNS]
        )
        fixes = Sequences.of(
            with_track_uuid5(points).select(*columns), TRACK_KEY, TIME_ORDER
        )
        if with_points:
            fixes = fixes.stored()
        steps = with_steps(deduplicate_timestamps(fixes.where(HAS_TIME)))
        compute_stats = describe_tracks if with_summary else assess_gaps
        track_stats = compute_stats(
            steps,
            gap_factor,
            gap_breaks=f"count_if(time_delta > {max_gap_s})",
            after_largest_gap="min_by(time, nvl2(time_delta, struct(-time_delta, time), NULL))",
        )
        with_duplicate_flag = with_canonical_track(
            track_stats, "times", steps.size
        ).selectExpr("*", "track_uid != keeper_by_times AS is_copy")
        flagged_tracks = flag_subtracks(
            with_duplicate_flag, steps.size, within=(*ARCHIVE_KEY, "is_copy")
        )
        tracks = checkpoint(
            flagged_tracks.selectExpr("*", "NOT (is_copy OR sub_by_uid) AS is_kept")
        )
        return cls(fixes.rows, steps, tracks, max_gap_s)

    def points(self) -> DataFrame:
        """Return the retained points with passthrough columns, a segment-level `track_uid` and step metrics.

        A new segment starts after any gap over `max_gap_s`, and after a track's largest gap if it is an
        outlier. The first point of a segment has a null `time_delta` and a `distance_meters` of 0.
        """
        split_time_expr = "if(is_split_candidate, after_largest_gap, NULL) AS _cut"
        retained_tracks = self.tracks.where("is_kept").selectExpr(
            *TRACK_KEY, split_time_expr
        )
        is_break = f"(time_delta > {self.max_gap_s} OR time = _cut) IS TRUE"
        segments = (
            self.steps.attach(retained_tracks)
            .with_columns(is_break=is_break)
            .scan(segment_id=running_count("is_break"))
        )
        return segments.rows.select(
            *(name for name in self.source.columns if name != "track_uid"),
            *named_columns(
                track_uid="track_uid || '_seg' || segment_id",
                time_delta="if(is_break, NULL, time_delta)",
                distance_meters="if(is_break OR previous_time IS NULL, 0, distance_m)",
            ),
            "is_break",
            "segment_id",
        )

    def summary(self) -> DataFrame:
        """Return totals, step statistics and fingerprints for each retained track. Requires `with_summary`."""
        retained_tracks = self.tracks.where("is_kept").withColumn(
            "summary_digest", summary_digest()
        )
        return retained_tracks.select(
            *TRACK_KEY,
            *TOTAL_COLUMNS,
            "steps",
            *STEP_STATISTICS,
            "summary_digest",
            "times_fingerprint",
        )

    def audit(self) -> DataFrame:
        """Return per-archive counts of points and tracks at each cleaning rule, and of segment breaks."""
        aggregates = {
            "points_distinct": "sum(points)",
            "tracks_in": "count(*)",
            "copies": "count_if(is_copy)",
            "subtracks": "count_if(NOT is_copy AND NOT is_kept)",
            "tracks_kept": "count_if(is_kept)",
            "points_kept": "sum(if(is_kept, points, 0))",
            "gap_breaks": "sum(if(is_kept, gap_breaks, 0))",
            "adaptive_breaks": "count_if(is_kept AND is_split_candidate AND gap_breaks = 0)",
        }
        input_counts = self.source.groupBy(*ARCHIVE_KEY).agg(
            *named_columns(points_in="count(*)", points_timed="count(time)")
        )
        return input_counts.join(
            self.tracks.groupBy(*ARCHIVE_KEY).agg(*named_columns(**aggregates)),
            list(ARCHIVE_KEY),
            "left",
        ).fillna(0)


def clean_points(points: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write `clean_points`, `track_summary` and `cleaning_audit`, log the totals and return the cleaned points."""
    result = CleaningResult.of(points, with_summary=True, carry=points.columns)
    cleaned_points = warehouse.store("clean_points", result.points())
    warehouse.store("track_summary", result.summary())
    audit = result.audit()
    warehouse.store(
        "cleaning_audit",
        audit,
        counted=[F.sum(name).alias(name) for name in audit.drop(*ARCHIVE_KEY).columns],
    )
    return cleaned_points


def compute_trip_climbs(points: DataFrame) -> DataFrame:
    """Clean the points, repair their elevations and return each trip's ascent and descent."""
    cleaned_points = checkpoint(
        CleaningResult.of(points, carry=()).points().select(*_MEASUREMENT_COLUMNS)
    )
    return compute_climb_totals(repair_tracks(cleaned_points))


def finalize_points(
    loaded_points: DataFrame,
    warehouse: Warehouse,
    tie_breaker: str = "struct(file_id, point_no)",
) -> DataFrame:
    """Clean the loaded points, repair elevations per trip, then export and return `finished_points`.

    `tie_breaker` orders fixes with the same timestamp, so the result is independent of load order.
    """
    rekeyed_points = loaded_points.withColumns(
        {"loaded_id": col("point_id"), "point_id": expr(tie_breaker)}
    )
    cleaned_points = warehouse.store(
        "cleaned_recordings",
        CleaningResult.of(rekeyed_points, carry=rekeyed_points.columns).points(),
    )
    final_points = (
        repair_tracks(cleaned_points)
        .rows.withColumn("point_id", col("loaded_id"))
        .drop("loaded_id")
    )
    warehouse.export(
        "finished_points",
        lambda output_dir: write_geoparquet(final_points, output_dir, "Point"),
    )
    return warehouse.read("finished_points")
