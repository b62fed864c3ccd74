"""Streaming sessionization and speed alerts for live tracks, updated when late fixes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cairnway.functions import named_columns
from cairnway.functions.times import seconds_between
from cairnway.operators.movement import MAX_SPEED_KMH, with_steps
from cairnway.operators.points import drop_incomplete, with_track_uid
from cairnway.operators.segments import MAX_GAP_S
from cairnway.operators.sequences import Sequences, max_before, running_count
from cairnway.operators.skew import first_per_key, join_summary
from cairnway.schemas import HAS_TIME, TRACK_KEY
from cairnway.session import checkpoint
from cairnway.sources.appended import AppendedTable
from cairnway.sources.keyed import KeyedTable
from cairnway.sources.warehouse import Warehouse
from cairnway.streaming.fixes import RECEIPT_ORDER, merge_first_received
from cairnway.streaming.runner import with_deduplication, start_query

_TRACK_TIME_KEY = (*TRACK_KEY, "time")


def maintain_sessions(
    arrivals: DataFrame,
    warehouse: Warehouse,
    max_gap_s: float = MAX_GAP_S,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each track into `trip_sessions`, splitting at gaps longer than `max_gap_s`.

    `session_window` would drop fixes older than the watermark. Instead, each new timestamp becomes a
    single-point session and is merged with its track's stored sessions, so a fix of any age can close a gap.
    """
    timestamps = with_track_uid(arrivals.where(HAS_TIME)).select(*_TRACK_TIME_KEY)
    table = KeyedTable(warehouse, "trip_sessions", TRACK_KEY)
    seen_keys = AppendedTable(warehouse, "track_instants", "time")

    def commit_batch(batch_df: DataFrame, batch: int) -> None:
        if table.has_batch(batch):
            return
        sessions = batch_df.selectExpr(
            *TRACK_KEY, "time AS start_time", "time AS end_time", "1L AS points"
        )
        existing = None
        if table.exists:
            track_keys = checkpoint(batch_df.select(*TRACK_KEY).distinct())
            existing = checkpoint(
                join_summary(
                    table.around(track_keys),
                    track_keys,
                    TRACK_KEY,
                    "left_semi",
                    ("start_time",),
                )
            )
            sessions = sessions.unionByName(existing)
        table.merge(
            merge_sessions(sessions, max_gap_s),
            (*TRACK_KEY, "start_time"),
            existing,
            batch,
        )

    return start_query(
        timestamps,
        warehouse,
        "trip_sessions",
        with_deduplication(commit_batch, seen_keys, _TRACK_TIME_KEY),
        every,
    )


def merge_sessions(sessions: DataFrame, max_gap_s: float) -> DataFrame:
    """Merge each track's sessions that overlap or are at most `max_gap_s` apart, summing their point counts."""
    return (
        Sequences.of(sessions, TRACK_KEY, ("start_time",))
        .scan(reached=max_before("end_time"))
        .with_columns(gap=seconds_between("reached", "start_time"))
        .scan(session=running_count(f"gap > {max_gap_s}"))
        .rows.groupBy(*TRACK_KEY, "session")
        .agg(
            *named_columns(
                start_time="min(start_time)",
                end_time="max(end_time)",
                points="sum(points)",
            )
        )
        .drop("session")
    )


def raise_speed_alerts(
    arrivals: DataFrame,
    warehouse: Warehouse,
    max_kmh: float = MAX_SPEED_KMH,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `speed_alerts`: the fixes whose speed from the previous fix, by event time, exceeds `max_kmh`.

    `track_fixes` stores the first fix received for each track and timestamp. After each batch, speeds
    are recomputed over the affected time range of each track, which may add or retract alerts.
    """
    fixes = with_track_uid(drop_incomplete(arrivals)).select(
        *_TRACK_TIME_KEY, *RECEIPT_ORDER, "lat", "lon", "ele"
    )
    track_fixes, alerts = (
        KeyedTable(warehouse, name, TRACK_KEY)
        for name in ("track_fixes", "speed_alerts")
    )

    def commit_batch(batch_df: DataFrame, batch: int) -> None:
        merge_first_received(track_fixes, _TRACK_TIME_KEY, batch_df, batch)
        if alerts.has_batch(batch):
            return
        affected_fixes = _get_fixes_around_changes(
            track_fixes.around(batch_df), batch_df
        )
        steps = with_steps(
            Sequences.of(affected_fixes, TRACK_KEY, ("time",))
        ).rows.where("previous_time IS NOT NULL")
        speeds = checkpoint(
            steps.select(
                "arrival_id", *_TRACK_TIME_KEY, "time_delta", "distance_m", "speed_kmh"
            )
        )
        alerts.merge(
            speeds.where(f"speed_kmh > {max_kmh}"), _TRACK_TIME_KEY, speeds, batch
        )

    return start_query(fixes, warehouse, "speed_alerts", commit_batch, every)


def _get_fixes_around_changes(fixes: DataFrame, changed_fixes: DataFrame) -> DataFrame:
    """Return each track's fixes within its changed time range, plus the nearest fix on either side."""
    bounds = changed_fixes.groupBy(*TRACK_KEY).agg(
        *named_columns(first="min(time)", last="max(time)")
    )
    offset_expr = "unix_micros(time) - unix_micros(least(greatest(time, first), last))"
    joined = join_summary(
        fixes, bounds, TRACK_KEY, "inner", spread_by=("time",)
    ).withColumn("beyond", expr(offset_expr))
    # Each in-range fix gets a unique key. Out-of-range fixes share one key per side, so only the nearest is kept.
    candidates = joined.selectExpr(
        "*", "sign(beyond) AS side", "if(beyond = 0, time, NULL) AS slot"
    )
    return checkpoint(
        first_per_key(
            candidates, (*TRACK_KEY, "side", "slot"), ("abs(beyond)",)
        ).select(fixes.columns)
    )
