"""Register Parquet data in the Spark catalog. All tables are external, so no files are copied or deleted."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cairnway.sources.masks import (
    IS_MASKED,
    MASKS_SCHEMA,
    ROW_POSITION_EXPRS,
    choose_join_hint,
)

_DEFINITION_PROPERTY = "cairnway.definition"
_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class BucketSpec:
    """A table layout of `count` buckets, hashed on the `by` columns and sorted on `by`, then `order`.

    Joins, aggregations and window functions keyed on `by` need no shuffle on such a table.
    """

    count: int
    by: Sequence[str]
    order: Sequence[str]

    @property
    def clause(self) -> str:
        bucket_cols = ", ".join(self.by)
        sort_cols = ", ".join([*self.by, *self.order])
        return f"CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {self.count} BUCKETS"

    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` as bucketed Parquet. Partition it to match first, as each task writes one file per bucket."""
        with _temp_table_name(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.count, *self.by).sortBy(
                *self.by, *self.order
            )
            writer.saveAsTable(table_name, "parquet", path=folder)

    def read(self, spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
        with _temp_table_name(spark) as table_name:
            create_or_relocate_table(spark, table_name, schema, self.clause, folder)
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog. A DataFrame stays usable after its table is dropped.
    """
    name = f"cairnway_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_or_relocate_table(
    spark: SparkSession, name: str, schema: StructType, layout_clause: str, folder: str
) -> bool:
    """Create table `name` at `folder`, or atomically update its location. Return True if it was created."""
    definition = f"({schema.toNullable().toDDL()}) USING parquet {layout_clause}"
    checksum = str(crc32(definition.encode()))
    if is_new := not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} {definition} LOCATION {_quote_sql_string(folder)} TBLPROPERTIES ({_DEFINITION_PROPERTY} '{checksum}')"
        )
    elif (
        spark.sql(f"SHOW TBLPROPERTIES {name} ({_DEFINITION_PROPERTY})").first().value
        == checksum
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(folder)}")
    else:
        raise ValueError(
            f"The catalog's {name} has other columns or another layout. Drop it or choose another name."
        )
    return is_new


@dataclass(frozen=True)
class FolderSet:
    """The folders under `root` listed in the Parquet manifest at `listed_in`, excluding any masked rows."""

    columns: StructType
    root: str
    listed_in: str
    masks_in: str | None = None
    mask_count: int = 0


def publish_tables(
    spark: SparkSession, tables: Mapping[str, FolderSet], release_view: str
) -> None:
    """Publish each folder set as a view, switching all views to the new release atomically.

    Every folder ever published is a partition of the table `<name>_folders`. The view `<name>` selects
    the partitions listed in `release_view` and applies the masks listed there. A release therefore registers
    only its new folders, which stay invisible to readers until a single update to `release_view` commits them.
    """
    for name, table in tables.items():
        schema = StructType([*table.columns]).add("folder", "string")
        is_new = create_or_relocate_table(
            spark, f"{name}_folders", schema, "PARTITIONED BY (folder)", table.root
        )
        new_folders = spark.read.schema("folder string").parquet(table.listed_in)
        if not is_new and spark.catalog.tableExists(release_view):
            new_folders = new_folders.join(
                spark.table(release_view).where(f"name = {_quote_sql_string(name)}"),
                "folder",
                "left_anti",
            )
        for batch in batched(
            (row.folder for row in new_folders.toLocalIterator()),
            _PARTITIONS_PER_STATEMENT,
        ):
            partition_specs = (
                f"PARTITION (folder = {_quote_sql_string(folder)}) LOCATION {_quote_sql_string(f'{table.root}/{folder}')}"
                for folder in batch
            )
            spark.sql(
                f"ALTER TABLE {name}_folders ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
    _create_or_alter_view(
        spark,
        release_view,
        " UNION ALL ".join(
            _build_manifest_query(name, table) for name, table in tables.items()
        ),
    )
    for name, table in tables.items():
        manifest_clause = f"FROM {release_view} WHERE name = {_quote_sql_string(name)}"
        # Dynamic partition pruning only applies if the subquery filters on a column of its own files.
        active_folders_query = f"SELECT folder {manifest_clause} AND rows > 0"
        view_query = f"""SELECT /*+ {choose_join_hint(table.mask_count)}(masks) */ * EXCEPT (folder, _file, _row)
                    FROM (SELECT *, {", ".join(ROW_POSITION_EXPRS)} FROM {name}_folders WHERE folder IN ({active_folders_query}))
                    ANTI JOIN (SELECT mask.* {manifest_clause} AND mask IS NOT NULL) masks ON {IS_MASKED}"""
        _create_or_alter_view(spark, name, view_query)


def _build_manifest_query(name: str, table: FolderSet) -> str:
    """Build a query that returns one row per `folder` and one row per `mask` of a table."""

    def build_select(columns: str, path: str) -> str:
        return f"SELECT {_quote_sql_string(name)} AS name, {columns} FROM parquet.`{path.replace('`', '``')}`"

    folders_query = build_select(
        f"folder, rows, CAST(NULL AS struct<{MASKS_SCHEMA}>) AS mask", table.listed_in
    )
    return (
        f"{folders_query} UNION ALL {build_select('NULL, 0L, struct(*)', table.masks_in)}"
        if table.mask_count
        else folders_query
    )


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view or alter it in place. Unlike CREATE OR REPLACE, this never leaves the view briefly missing."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
