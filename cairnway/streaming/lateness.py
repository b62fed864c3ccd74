"""Route late-arriving fixes to a separate table so that the affected trips can be rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cairnway.functions import named_columns
from cairnway.functions.times import seconds_between
from cairnway.operators.segments import MAX_GAP_S
from cairnway.operators.sequences import Sequences, max_before
from cairnway.operators.skew import skew_join
from cairnway.schemas import ARCHIVE_KEY
from cairnway.session import checkpoint, row_count
from cairnway.sources.appended import AppendedTable
from cairnway.sources.keyed import KeyedTable
from cairnway.sources.warehouse import Warehouse
from cairnway.streaming.runner import start_deduplicated_query

_RECEIPT_KEY = (*ARCHIVE_KEY, "received_at")
_WATERMARK_AGGS = {
    "newest_so_far": "max(newest_so_far)",
    "newest_time": "max(newest_time)",
}


def separate_late_fixes(
    arrivals: DataFrame,
    warehouse: Warehouse,
    max_behind_s: float = MAX_GAP_S,
    every: str | None = None,
) -> StreamingQuery:
    """Append each arrival exactly once to either `late_fixes` or `timely_fixes`.

    A fix is late if it is more than `max_behind_s` behind its watermark, `newest_time`: the latest event time
    in its archive received strictly before it. The feed must be ordered by `received_at`, except for
    redeliveries. Rows with the same `received_at` may span several batches, so `archive_marks` stores each
    archive's latest `received_at` with the watermarks both excluding and including those rows.
    """
    watermarks = KeyedTable(warehouse, "archive_marks", ARCHIVE_KEY)
    late_fixes = AppendedTable(warehouse, "late_fixes", "received_at")
    timely_fixes = AppendedTable(warehouse, "timely_fixes", "received_at")

    def commit_batch(batch_df: DataFrame, batch: int) -> None:
        if watermarks.has_batch(batch):
            return
        size = row_count(batch_df)
        receipts = checkpoint(
            _compute_receipt_watermarks(
                batch_df,
                watermarks.around(batch_df) if watermarks.exists else None,
                size,
            )
        )
        joined = skew_join(
            batch_df,
            receipts.select(*_RECEIPT_KEY, "newest_time"),
            _RECEIPT_KEY,
            "inner",
            ("arrival_id",),
            size,
        )
        lateness = seconds_between("time", "newest_time").alias("behind_s")
        joined = joined.select(*batch_df.columns, "newest_time", lateness)
        is_late = f"(behind_s > {max_behind_s}) IS TRUE"
        late_fixes.append(joined.where(is_late), batch)
        timely_fixes.append(
            joined.where(f"NOT {is_late}").select(batch_df.columns), batch
        )
        # Commit the watermarks last so that a replayed batch is compared with the same values.
        latest = receipts.groupBy(*ARCHIVE_KEY).agg(
            *named_columns(received_at="max(received_at)", **_WATERMARK_AGGS)
        )
        watermarks.merge(latest, ARCHIVE_KEY, batch=batch)

    return start_deduplicated_query(
        arrivals, warehouse, "late_fixes", commit_batch, every
    )


def _compute_receipt_watermarks(
    batch_df: DataFrame, watermarks: DataFrame | None, size: int
) -> DataFrame:
    """Return the latest event time before (`newest_time`) and at (`newest_so_far`) each `received_at`, per archive."""
    receipts = batch_df.selectExpr(
        *_RECEIPT_KEY, "time AS newest_so_far", "timestamp(NULL) AS newest_time"
    )
    if watermarks is not None:
        receipts = receipts.unionByName(
            watermarks.join(batch_df.select(*ARCHIVE_KEY).distinct(), list(ARCHIVE_KEY))
        )
    return (
        Sequences.of(
            receipts.groupBy(*_RECEIPT_KEY).agg(*named_columns(**_WATERMARK_AGGS)),
            ARCHIVE_KEY,
            ("received_at",),
            size + 1,
        )
        .scan(earlier=max_before("newest_so_far"))
        .with_columns(newest_time="greatest(newest_time, earlier)")
        .rows.drop("earlier")
    )
