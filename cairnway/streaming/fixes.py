"""Streaming jobs that deduplicate, repair and monitor GPS fixes from the live feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.streaming import StreamingQuery

from cairnway.functions import named_columns
from cairnway.functions.numbers import grid_cell
from cairnway.functions.times import seconds_between
from cairnway.operators.grid import (
    GRID_CELLS_PER_DEGREE,
    NEEDS_ELEVATION,
    with_terrain_elevation,
)
from cairnway.operators.points import mask_elevation, union_sources
from cairnway.operators.skew import first_per_key, join_summary, skew_join
from cairnway.schemas import (
    ARCHIVE_KEY,
    CELL_KEY,
    HAS_VALID_ELEVATION,
    HAS_POSITION,
    HAS_TIME,
)
from cairnway.session import checkpoint, row_count
from cairnway.sources.appended import AppendedTable
from cairnway.sources.keyed import KeyedTable
from cairnway.sources.warehouse import Warehouse
from cairnway.streaming.runner import start_deduplicated_query, start_query

RECEIPT_ORDER = ("received_at", "arrival_id")


def merge_first_received(
    table: KeyedTable, key: Sequence[str], fixes: DataFrame, batch: int
) -> None:
    """Upsert `fixes` into `table`, keeping the earliest received fix per key across existing and new rows."""
    candidates = (
        fixes.unionByName(table.matching(fixes, key)) if table.exists else fixes
    )
    table.merge(first_per_key(candidates, key, RECEIPT_ORDER), key, batch=batch)


def keep_first_fixes(
    arrivals: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate arrivals into `first_fixes`, keeping the earliest received per archive and timestamp."""
    dedup_key = (*ARCHIVE_KEY, "time")
    fixes = arrivals.where(HAS_TIME).select(
        *dedup_key, *RECEIPT_ORDER, "point_id", "lat", "lon", "ele"
    )
    table = KeyedTable(warehouse, "first_fixes", ("unix_seconds(time) DIV 600",))
    return start_query(
        fixes,
        warehouse,
        "first_fixes",
        partial(merge_first_received, table, dedup_key),
        every,
    )


def repair_elevations(
    arrivals: DataFrame,
    grid: KeyedTable,
    terrain: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each arrival once to `repaired_fixes`, imputing missing or invalid elevations from the grid or terrain.

    `grid` is keyed by cell. The `method` column is 'kept', 'grid', 'terrain' or 'none'.
    """
    table = AppendedTable(warehouse, "repaired_fixes", "received_at")

    def commit_batch(batch_df: DataFrame, batch: int) -> None:
        fixes = mask_elevation(batch_df)
        to_impute = with_terrain_elevation(
            fixes.where(NEEDS_ELEVATION), terrain
        ).withColumns(grid_cell(GRID_CELLS_PER_DEGREE))
        cell_keys = checkpoint(to_impute.select(*CELL_KEY).distinct())
        cells = join_summary(
            grid.around(cell_keys), cell_keys, CELL_KEY, "left_semi", spread_by=CELL_KEY
        )
        enriched = skew_join(
            to_impute,
            cells.select(*CELL_KEY, "ele_mean"),
            CELL_KEY,
            "left",
            ("arrival_id",),
            row_count(batch_df),
        )
        enriched = union_sources(fixes.where(f"NOT ({NEEDS_ELEVATION})"), enriched)
        method_expr = """CASE WHEN ele IS NOT NULL THEN 'kept' WHEN ele_mean IS NOT NULL THEN 'grid'
                         WHEN ground IS NOT NULL THEN 'terrain' ELSE 'none' END"""
        repaired = enriched.withColumns(
            {"method": expr(method_expr), "ele": coalesce("ele", "ele_mean", "ground")}
        )
        table.append(repaired.select(*batch_df.columns, "method"), batch)

    return start_deduplicated_query(
        arrivals, warehouse, "repaired_fixes", commit_batch, every
    )


def monitor_quality(
    arrivals: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of missing and implausible values per source and arrival hour in `hourly_quality`."""
    group_key = ("hour_start", "source")
    table = KeyedTable(warehouse, "hourly_quality", ("hour_start",))
    conditions = {
        "arrivals": "true",
        "null_time": "time IS NULL",
        "null_position": f"NOT ({HAS_POSITION})",
        "null_ele": "ele IS NULL",
        "bad_ele": f"({HAS_VALID_ELEVATION}) IS FALSE",
    }

    def commit_batch(batch_df: DataFrame, batch: int) -> None:
        hour_start = "timestamp_micros(unix_micros(received_at) - pmod(unix_micros(received_at), 3600000000))"
        indicators = {
            name: f"bigint({condition})" for name, condition in conditions.items()
        }
        delay = seconds_between("time", "received_at")
        counts = batch_df.select(
            *named_columns(
                hour_start=hour_start, source="source", **indicators, max_delay_s=delay
            )
        )
        if table.exists:
            counts = counts.unionByName(table.matching(counts, group_key))
        aggs = named_columns(
            **{name: f"sum({name})" for name in conditions},
            max_delay_s="max(max_delay_s)",
        )
        table.merge(counts.groupBy(*group_key).agg(*aggs), group_key, batch=batch)

    return start_deduplicated_query(
        arrivals, warehouse, "hourly_quality", commit_batch, every
    )
