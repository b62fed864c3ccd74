"""Partitioning by UTC year, month, day or hour, so an extract reads only the files for its time range.

Partition values are ISO timestamp prefixes: `period=2013`, `period=2013-01-09T11`. Rows with a null
timestamp go to `period=none`.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, substring

from cairnway.functions.times import format_iso_time
from cairnway.operators.points import TimeRange
from cairnway.sources.filesystem import Folder

PeriodUnit = Literal["year", "month", "day", "hour"]

PERIOD_COLUMN = "period"
PERIOD_UNIT_CONF = "spark.cairnway.period"
PERIOD_NAME_LENGTHS = {"year": 4, "month": 7, "day": 10, "hour": 13}


def get_period_unit(spark: SparkSession) -> PeriodUnit:
    """Return the configured partition granularity for new append-only tables."""
    if (unit := spark.conf.get(PERIOD_UNIT_CONF, "month")) not in PERIOD_NAME_LENGTHS:
        raise ValueError(
            f"{PERIOD_UNIT_CONF} must be one of {', '.join(PERIOD_NAME_LENGTHS)}"
        )
    return unit


def format_period(time_column: str, unit: PeriodUnit) -> Column:
    return coalesce(
        substring(format_iso_time(time_column), 1, PERIOD_NAME_LENGTHS[unit]),
        lit("none"),
    ).alias(PERIOD_COLUMN)


def rebalance_by_period(df: DataFrame, time_column: str, unit: PeriodUnit) -> DataFrame:
    """Add the `period` column and rebalance on it for writing. Spark splits large partitions across tasks."""
    return df.select("*", format_period(time_column, unit)).hint(
        "rebalance", PERIOD_COLUMN
    )


def prune_period_partitions(
    spark: SparkSession, path: str, time_ranges: Collection[TimeRange]
) -> list[str] | None:
    """Return the paths of partitions overlapping any of `time_ranges`, or None if the table has no period partitions."""
    table_dir = Folder(spark, path)
    if not (partition_names := table_dir.names(f"{PERIOD_COLUMN}=*")):
        return None
    bounds = [
        [
            f"{PERIOD_COLUMN}={timestamp.isoformat()}"
            for timestamp in (time_range.first, time_range.last)
        ]
        for time_range in time_ranges
    ]
    matching_names = (
        name
        for name in partition_names
        if any(lower[: len(name)] <= name <= upper for lower, upper in bounds)
    )
    return [f"{table_dir.uri}/{name}" for name in matching_names]
