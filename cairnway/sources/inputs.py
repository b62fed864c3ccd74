"""Read the input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cairnway import schemas
from cairnway.operators.points import TimeRange
from cairnway.sources.filesystem import Folder
from cairnway.sources.periods import PERIOD_COLUMN, prune_period_partitions
from cairnway.sources.warehouse import BATCH_NO_COLUMN

_BYTES_PER_CORE = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its schema in `schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `recording_files`. Decoding costs far more than reading, so a small table is repartitioned across all cores."""
    files = read_table(spark, data_dir, "recording_files")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, table_path(data_dir, "recording_files")).size()
        < num_cores * _BYTES_PER_CORE
    )
    return files.repartition(num_cores, "file_id") if is_small else files


def read_points(
    spark: SparkSession,
    path: str,
    geometry: bool = True,
    during: Collection[TimeRange] | None = None,
) -> DataFrame:
    """Read a Parquet or GeoParquet point table, with or without its geometry column.

    `during` filters the points to the given time ranges. If the table is partitioned by period, only
    the overlapping partitions are read.
    """
    reader = spark.read.schema(schemas.POINTS)
    if (
        during is not None
        and (partition_paths := prune_period_partitions(spark, path, during))
        is not None
    ):
        points = reader.option("basePath", path).parquet(*partition_paths)
    else:
        points = reader.parquet(path)
    if during is not None:
        points = points.where(
            reduce(
                or_,
                (time_range.holds(col("time")) for time_range in during),
                lit(False),
            )
        )
    points = points.drop(PERIOD_COLUMN, BATCH_NO_COLUMN)
    return points if geometry else points.drop("geometry")
