"""Versioned storage for job output tables and exports.

Each write goes to a new folder and becomes visible through a small commit file, written last:

    <root>/<name>/v000002-1f0c9a7e/part-....parquet
    <root>/<name>/_commits/000002.json

As a result, a rerun replaces an output atomically, a failed job exposes no partial data, and stored
files are never modified or deleted. `Table.superseded` lists the folders eligible for retention cleanup.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cairnway.functions import named_columns
from cairnway.session import observe
from cairnway.sources import catalog
from cairnway.sources.catalog import BucketSpec, FolderSet
from cairnway.sources.filesystem import Folder, create_scratch_folder
from cairnway.sources.masks import (
    MASKS_SCHEMA,
    ROW_POSITION_EXPRS,
    apply_deletion_masks,
)
from cairnway.sources.periods import PERIOD_COLUMN

log = logging.getLogger(__name__)

Result = TypeVar("Result")

BATCH_NO_COLUMN = "batch_no"
ROW_COUNT_METRIC = {"rows": "count(*)"}


@dataclass(frozen=True)
class Commit:
    """Metadata for one output version, including its write metrics (`counts`). Small regardless of the data size.

    A table can be bucketed (`buckets`), split into `parts` (see `keyed`), or append-only (`is_appended`) and
    optionally partitioned by `period` (see `appended`). Keyed tables may have deletion `masks` for replaced rows.
    """

    version: int
    folder: str
    batch: int = -1
    schema: dict | None = None
    label: str | None = None
    counts: dict[str, int] = field(default_factory=dict)
    buckets: BucketSpec | None = None
    parts: int | None = None
    is_appended: bool = False
    period: str | None = None
    masks: int = 0

    @classmethod
    def read_from(cls, folder: Folder, version: int) -> Commit | None:
        if not folder.holds(_commit_file_name(version)):
            return None
        commit = cls(**json.loads(folder.read_text(_commit_file_name(version))))
        return replace(commit, buckets=commit.buckets and BucketSpec(**commit.buckets))

    def write_to(self, folder: Folder) -> None:
        folder.publish_text(_commit_file_name(self.version), json.dumps(asdict(self)))

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def partitions(self) -> StructType:
        """The partition columns of an append-only table."""
        return (
            StructType().add(PERIOD_COLUMN, "string") if self.period else StructType()
        ).add(BATCH_NO_COLUMN, "long")


def _commit_file_name(version: int) -> str:
    return f"{version:06d}.json"


class Table:
    """A versioned job output with a single writer. See `KeyedTable` and `AppendedTable` for incremental writes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._commits = Folder(spark, f"{path}/_commits")
        self._uri = self._commits.uri.rpartition("/")[0]

    @property
    def head(self) -> Commit | None:
        """The latest commit. Versions are contiguous, so a binary search finds it without listing them all."""
        upper = 1
        while self._has_version(upper):
            upper *= 2
        count = bisect_left(
            range(upper),
            True,
            lo=upper // 2,
            key=lambda version: not self._has_version(version),
        )
        return Commit.read_from(self._commits, count - 1) if count else None

    @property
    def exists(self) -> bool:
        return self._has_version(0)

    @property
    def counts(self) -> dict[str, int]:
        """The row count (`rows`) and any other metrics recorded at write time. No data is read."""
        return self._current().counts

    @property
    def locations(self) -> list[str]:
        """The data folders of the current version, for tools that read the files directly."""
        if (head := self._current()).masks:
            raise FileNotFoundError(
                f"The files of {self._uri} also hold replaced rows. Compact the table first."
            )
        return self._locations_of(head)

    @property
    def location(self) -> str:
        """The data folder of the current version. Raises unless there is exactly one."""
        if len(locations := self.locations) != 1:
            raise FileNotFoundError(f"No single folder holds {self._uri}")
        return locations[0]

    def has_batch(self, batch: int | None) -> bool:
        return batch is not None and self.exists and batch <= self.head.batch

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        batch: int = -1,
        counted: Sequence[Column] = (),
        buckets: BucketSpec | None = None,
    ) -> None:
        """Overwrite the table with `rows`, recording the row count and the `counted` aggregates during the write."""
        commit = self._next(
            batch=batch, schema=rows.schema.jsonValue(), label=label, buckets=buckets
        )
        rows, get_metrics = observe(
            rows, [*named_columns(**ROW_COUNT_METRIC), *counted]
        )
        if buckets:
            buckets.write(rows, f"{self._uri}/{commit.folder}")
        else:
            rows.write.parquet(f"{self._uri}/{commit.folder}")
        self._publish(replace(commit, counts=get_metrics()))

    def export(
        self, write: Callable[[str], Result], label: str | None = None
    ) -> Result:
        """Call `write` with a new folder and commit its files as the next version of the output."""
        commit = self._next(label=label)
        result = write(f"{self._uri}/{commit.folder}")
        self._publish(commit)
        return result

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later writes do not affect it."""
        head = self._current()
        if head.buckets:
            return head.buckets.read(
                self._spark, head.columns, *self._locations_of(head)
            )
        return self._load(head, self._locations_of(head))

    def register(self, name: str) -> None:
        """Register the current version in the catalog as `name`. Call again to expose a newer version."""
        head = self._current()
        if head.parts:
            catalog.publish_tables(
                self._spark, {name: self.as_folder_set()}, f"{name}_release"
            )
        elif head.is_appended:
            schema = StructType([*head.columns, *head.partitions])
            layout = ", ".join(head.partitions.names)
            catalog.create_or_relocate_table(
                self._spark, name, schema, f"PARTITIONED BY ({layout})", self.location
            )
            self._spark.catalog.recoverPartitions(name)
        else:
            layout = (
                head.buckets.clause
                if head.buckets
                else "OPTIONS (recursiveFileLookup true)"
            )
            catalog.create_or_relocate_table(
                self._spark, name, self.read().schema, layout, self.location
            )

    def as_folder_set(self) -> FolderSet:
        if not (head := self._current()).parts:
            raise ValueError(f"{self._uri} is not a table that batches are merged into")
        return FolderSet(
            head.columns,
            self._uri,
            self._list_of(head),
            self._masks_at(head),
            head.masks,
        )

    def superseded(self) -> list[str]:
        """List folders the current version does not reference: old versions, old parts and uncommitted writes."""
        head = self._current()
        root = Folder(self._spark, self._uri)
        candidates = chain(
            *map(
                root.names,
                ("v*/rows/part=*", "v*/folders", "v*/masks") if head.parts else ("v*",),
            )
        )
        referenced = {
            *self._locations_of(head),
            self._list_of(head),
            self._masks_at(head),
        }
        return [
            folder
            for name in candidates
            if (folder := f"{self._uri}/{name}") not in referenced
        ]

    def _has_version(self, version: int) -> bool:
        return self._commits.holds(_commit_file_name(version))

    def _current(self) -> Commit:
        if (head := self.head) is None:
            raise FileNotFoundError(f"Nothing has been committed to {self._uri}")
        return head

    def _next(self, **metadata: object) -> Commit:
        version = self.head.version + 1 if self.exists else 0
        return Commit(version, f"v{version:06d}-{uuid.uuid4().hex[:8]}", **metadata)

    def _publish(self, commit: Commit) -> None:
        commit.write_to(self._commits)
        log.info(
            "Committed version %d of %s %s",
            commit.version,
            self._uri,
            commit.counts or "",
        )

    def _list_of(self, commit: Commit) -> str:
        return f"{self._uri}/{commit.folder}/folders"

    def _folders(self, commit: Commit) -> DataFrame:
        """Read the manifest: each `folder` with its `part`, live row count (`rows`) and masked row count (`hidden`)."""
        reader = self._spark.read.schema(
            "part bigint, folder string, rows bigint, hidden bigint"
        )
        return reader.parquet(self._list_of(commit)).fillna(0, "hidden")

    def _masks_at(self, commit: Commit) -> str:
        return f"{self._uri}/{commit.folder}/masks"

    def _masks(self, commit: Commit) -> DataFrame:
        return self._spark.read.schema(MASKS_SCHEMA).parquet(self._masks_at(commit))

    def _locations_of(self, commit: Commit) -> list[str]:
        entries = self._folders(commit).collect() if commit.parts else [commit]
        return sorted(f"{self._uri}/{entry.folder}" for entry in entries)

    def _load_with_places(self, commit: Commit, locations: Sequence[str]) -> DataFrame:
        df = self._load(replace(commit, masks=0), locations).selectExpr(
            "*", *ROW_POSITION_EXPRS
        )
        return (
            apply_deletion_masks(df, self._masks(commit), commit.masks)
            if commit.masks
            else df
        )

    def _load(self, commit: Commit, locations: Sequence[str]) -> DataFrame:
        if commit.masks:
            return self._load_with_places(commit, locations).select(
                commit.columns.names
            )
        if not commit.is_appended:
            reader = self._spark.read.option("recursiveFileLookup", True)
            return (reader.schema(commit.columns) if commit.schema else reader).parquet(
                *locations
            )
        reader = self._spark.read.option("basePath", f"{self._uri}/{commit.folder}")
        df = reader.schema(StructType([*commit.columns, *commit.partitions])).parquet(
            *locations
        )
        return df.where(f"{BATCH_NO_COLUMN} <= {commit.batch}").select(
            commit.columns.names
        )


class Warehouse:
    """The output location of a job: named tables and exports under one root folder.

    `label` identifies the input of a run. Stages already committed with the same label are skipped,
    so an interrupted run resumes where it stopped. Without a label, every stage is rebuilt.
    """

    def __init__(self, spark: SparkSession, root: str, label: str | None = None):
        self.spark = spark
        self.root = str(root)
        self.label = label

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse on the cluster's shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def labelled(self, label: str) -> Warehouse:
        return Warehouse(self.spark, self.root, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names(self) -> list[str]:
        """List the names of committed tables and exports."""
        return [
            name.partition("/")[0]
            for name in Folder(self.spark, self.root).names(
                f"*/_commits/{_commit_file_name(0)}"
            )
        ]

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(
        self, name: str, rows: DataFrame, **options: Sequence[Column] | BucketSpec
    ) -> DataFrame:
        """Overwrite a table and read it back. The `counted` and `buckets` options are passed to `Table.replace`."""
        self.table(name).replace(rows, self.label, **options)
        return self.read(name)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        **options: Sequence[Column] | BucketSpec,
    ) -> DataFrame:
        """Like `store`, but return the existing table without calling `build` if this run has already committed it."""
        return (
            self.read(name)
            if self.is_finished(name)
            else self.store(name, build(), **options)
        )

    def export(self, name: str, write: Callable[[str], Result]) -> Result | None:
        """Overwrite an export by calling `write` with a new folder, unless this run has already committed it."""
        return (
            None
            if self.is_finished(name)
            else self.table(name).export(write, self.label)
        )

    def is_finished(self, name: str) -> bool:
        head = self.table(name).head if self.label else None
        return head is not None and head.label == self.label

    def register(self, name: str, catalog_name: str) -> None:
        """Register a table's current version as `catalog_name`, visible to every session that shares the catalog."""
        self.table(name).register(catalog_name)

    def publish(self, catalog_names: Mapping[str, str], release: str) -> None:
        """Register several keyed tables in a single atomic update. See `catalog.publish_tables`."""
        tables = {
            catalog_name: self.table(name).as_folder_set()
            for name, catalog_name in catalog_names.items()
        }
        catalog.publish_tables(self.spark, tables, release)


def register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Register `rows` as a session-scoped temporary view and return the DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows
