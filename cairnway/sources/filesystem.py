"""Shared file system access, using Hadoop on the driver and Arrow on executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from cairnway.functions.identity import multiset_fingerprint
from cairnway.session import get_shared_folder

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_scope: ContextVar[list[Folder] | None] = ContextVar("scratch_tables", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system. `uri` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri = self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob pattern, or an empty list if the folder does not exist."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        statuses = self._fs.globStatus(self._new_path(f"{escaped_uri}/{pattern}")) or ()
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def move(self, pattern: str, target: str) -> None:
        """Move matching files into `target`, preserving their relative paths. Safe to retry if interrupted."""
        self._fs.mkdirs(self._new_path(target))
        for name in self.names(pattern):
            target_path = self._new_path(f"{target}/{name}")
            self._fs.mkdirs(target_path.getParent())
            if not self._fs.rename(self._new_path(f"{self.uri}/{name}"), target_path):
                raise OSError(f"Cannot move {self.uri}/{name} to {target}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. The file must not already exist."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"Another writer has already published {self.uri}/{name}"
            )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def new_scratch(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        scratch_path = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(scratch_path)
        self._fs.deleteOnExit(scratch_path)
        return scratch_path.toString()


def compute_table_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when any file of the table at `path` is added, rewritten, moved or deleted."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return str(
        files.select(
            multiset_fingerprint("path", "length", "modificationTime")
        ).first()[0]
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the cluster's shared folder for output needed only during the session."""
    return Folder(spark, get_shared_folder(spark)).new_scratch(prefix)


def checkpoint_as_table(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` as a Parquet table so that Spark has accurate size statistics for it.

    `session.checkpoint` keeps the original plan's size estimate. Joins multiply estimates, so in a loop
    that joins a table to data derived from it, they grow until query planning becomes prohibitively slow.
    """
    folder = f"{create_scratch_folder(frame.sparkSession, 'table')}/rows"
    frame.write.parquet(folder, compression="zstd")
    if (scope := _scope.get()) is not None:
        scope.append(Folder(frame.sparkSession, folder))
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


class ScratchTableScope:
    """Tracks tables created by `checkpoint_as_table` in a `with` block so they can be deleted after their last use."""

    def __init__(self):
        self._folders: list[Folder] = []

    def __enter__(self) -> ScratchTableScope:
        self._outer = _scope.set(self._folders)
        return self

    def __exit__(self, *_: object) -> None:
        _scope.reset(self._outer)

    def free(self) -> None:
        for folder in self._folders:
            folder._fs.delete(folder._path, True)


def get_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a `Folder.uri` to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    filesystem, base_path = arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, base_path.rstrip("/") + path


@contextmanager
def task_output(filesystem: arrow_fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for task output and rename it to `path` once the write succeeds.

    A failed task leaves only a hidden file behind, and a retry commits to the same final path.
    """
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
