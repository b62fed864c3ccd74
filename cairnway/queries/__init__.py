"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory contains the tables in `schemas.TABLE_SCHEMAS` as `<name>.parquet`. Queries that
write intermediate tables or exports also take an `output` directory. If it is omitted, they use a
scratch directory in the cluster's shared storage, which exists for the lifetime of the application.

Each query module has a matching `*_sql` module with naive reference implementations in DuckDB SQL.
The tests validate the query results against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.sources.inputs import read_table
from cairnway.sources.warehouse import Warehouse

# Number of batches used to replay a stored feed.
REPLAY_BATCHES = 3


def read_gps_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_points")


def get_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse.scratch(spark) if output is None else Warehouse(spark, output)
