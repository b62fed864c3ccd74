"""Row-level transformations of the point table: type casts, IDs, geometry and filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when
from pyspark.sql.types import TimestampType

from cairnway.functions.geometry import point_wkb
from cairnway.functions.identity import track_uid, track_uuid5
from cairnway.functions.times import parse_time
from cairnway.schemas import FIX_TYPES, MAX_ELEVATION_M, MIN_ELEVATION_M, HAS_TIME

ACTIVITIES = ("cycling", "hiking", "running", "driving")


def normalize_time(points: DataFrame) -> DataFrame:
    """Convert `time` to a timestamp. Values without a time zone are UTC; unparseable values become null."""
    if points.schema["time"].dataType == TimestampType():
        return points
    return points.withColumn(
        "time", parse_time("trim(CAST(time AS string))", short_zones=True)
    )


def stage_points(points: DataFrame) -> DataFrame:
    """Cast point columns to their declared types, replace NaN with null and drop rows without a timestamp."""
    casts = {
        name: expr(
            f"nanvl(CAST({name} AS double), NULL)"
            if data_type == "double"
            else f"CAST({name} AS {data_type})"
        )
        for name, data_type in FIX_TYPES.items()
    }
    return normalize_time(points).withColumns(casts).where(HAS_TIME)


def drop_incomplete(
    points: DataFrame, required: Sequence[str] = ("time", "lat", "lon")
) -> DataFrame:
    """Drop rows with a null in any required column. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return points.where(" AND ".join(f"`{name}` IS NOT NULL" for name in required))


def with_track_uid(points: DataFrame) -> DataFrame:
    """Add `track_uid` from source, file, track name and track number."""
    return points.withColumn("track_uid", track_uid())


def with_track_uuid5(points: DataFrame) -> DataFrame:
    """Add `track_uid` from source, file and track number, ignoring the name."""
    return points.withColumn("track_uid", track_uuid5())


def ensure_track_uid(points: DataFrame) -> DataFrame:
    """Add `track_uid` using `with_track_uid` unless the column already exists."""
    return points if "track_uid" in points.columns else with_track_uid(points)


def with_geometry(points: DataFrame) -> DataFrame:
    """Set `geometry` to the WKB point of `lon` and `lat`."""
    return points.withColumn("geometry", point_wkb())


def mask_elevation(
    points: DataFrame, low: float = MIN_ELEVATION_M, high: float = MAX_ELEVATION_M
) -> DataFrame:
    """Set elevations outside the inclusive range [`low`, `high`] to null."""
    return points.withColumn("ele", when(col("ele").between(low, high), col("ele")))


def normalize_activity(track_type: str = "track_type") -> Column:
    """Return the trimmed, lowercased track type if it is a known activity, otherwise null."""
    normalized = expr(f"lower(trim({track_type}))")
    return when(normalized.isin(*ACTIVITIES), normalized)


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union point tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where `column` equals `value`. Case and whitespace are significant; null never matches."""
    return df.where(col(column) == lit(value))


@dataclass(frozen=True)
class TimeRange:
    """A time interval. Naive datetime bounds are treated as UTC."""

    start: datetime
    end: datetime
    include_start: bool = True
    include_end: bool = False

    @property
    def first(self) -> datetime:
        """The earliest timestamp within the range, in UTC."""
        return _to_utc(self.start) + timedelta(
            microseconds=0 if self.include_start else 1
        )

    @property
    def last(self) -> datetime:
        return _to_utc(self.end) - timedelta(microseconds=0 if self.include_end else 1)

    def holds(self, time: Column) -> Column:
        return time.between(self.first, self.last)


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def filter_time(points: DataFrame, time_range: TimeRange) -> DataFrame:
    """Keep the points that fall within `time_range`."""
    return points.where(time_range.holds(col("time")))


def extract_time_ranges(
    points: DataFrame, ranges: Mapping[str, TimeRange]
) -> DataFrame:
    """Extract several time ranges in one scan, returning one row per point and matching `range_name`."""
    predicates = {
        name: time_range.holds(col("time")) for name, time_range in ranges.items()
    }
    matching_names = array_compact(
        array(*(when(predicate, name) for name, predicate in predicates.items()))
    )
    return points.where(reduce(or_, predicates.values())).select(
        explode(matching_names).alias("range_name"), "*"
    )
