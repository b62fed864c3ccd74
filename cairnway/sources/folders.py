"""Folder trees of recordings, laid out as `<root>/<archive_id>/<any folders>/<file>`."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from cairnway.functions.identity import multiset_fingerprint
from cairnway.operators.sequences import Sequences, running_count
from cairnway.schemas import FILE_KEY
from cairnway.sources.decoded import BadRecording
from cairnway.sources.filesystem import Folder, get_arrow_filesystem, task_output
from cairnway.sources.recordings import FILE_FORMAT, IS_RECORDING, decode_files

# Target input size per task. Each file counts as its size plus a fixed open cost.
_TASK_BYTES = 128 * 2**20
_OPEN_COST_BYTES = 64 * 2**10

_ENTRY = "stored_path string, is_folder boolean, bytes bigint, modified_ns bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "stored_path": "string",
        "is_folder": "bool",
        "bytes": "int64",
        "modified_ns": "int64",
    }
)

LISTING_SCHEMA = (
    "file_id bigint, archive_id bigint, path string, stored_path string, bytes bigint, modified_ns bigint, "
    "file_no bigint"
)

FILE_NOT_FOUND_REASON = "the file is gone"

# Matches a path component that file systems store unchanged.
_SAFE_NAME_PATTERN = r"(?!\.\.?(/|\z))[^/\\\p{Cntrl}]+"
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 700


@dataclass(frozen=True)
class RecordingFolder:
    """A folder tree of GPX and FIT files.

    If `archive_id` is set, the whole tree belongs to that archive and has no `<archive_id>` level. An optional
    `catalog` (see `build_unpack_catalog`) maps files to their existing IDs and original paths.
    """

    spark: SparkSession
    root: str
    archive_id: int | None = None
    catalog: DataFrame | None = None

    @property
    def uri(self) -> str:
        return Folder(self.spark, self.root).uri

    def snapshot(self) -> DataFrame:
        """Return one row per recording with its `archive_id`, `path`, `stored_path`, `bytes` and `modified_ns`."""
        return self._identified(list_files(self.spark, self.root, (".gpx", ".fit")))

    def listing(self, known: DataFrame | None = None) -> DataFrame:
        """Return one `LISTING_SCHEMA` row per recording, with `file_no` numbered from 1 in load order.

        If a previous listing `known` is given, exclude its files and continue from its highest `file_no`.
        """
        files, max_file_no = self.snapshot(), 0
        if known is not None:
            files = files.join(known, "stored_path", "left_anti").select(files.columns)
            max_file_no = known.selectExpr("coalesce(max(file_no), 0)").first()[0]
        ordered_files = Sequences.of_whole(files, ("file_id", "archive_id", "path"))
        numbered_files = (
            ordered_files.scan(file_no=running_count())
            .with_columns(file_no=f"file_no + {max_file_no}")
            .rows
        )
        return numbered_files.withColumn("file_id", coalesce("file_id", "file_no"))

    def decode(self, listing: DataFrame) -> DataFrame:
        """Decode the listed files with `decode_files`. Only metadata is shuffled, so files can be of any size.

        Rows with a null `stored_path` produce no points.
        """
        cost_bytes = listing.selectExpr(
            f"coalesce(sum(bytes + {_OPEN_COST_BYTES}), 0)"
        ).first()[0]
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, cost_bytes // _TASK_BYTES
        )
        files = listing.repartition(num_partitions, *FILE_KEY)
        return decode_files(
            files.withColumnRenamed("stored_path", "content"), _FileOpener(self.uri)
        )

    def signature(self, listing: DataFrame) -> str:
        """Return a fingerprint of the listing that changes when a recording is added, rewritten, moved or deleted."""
        return f"{self.uri} {listing.select(multiset_fingerprint('stored_path', 'bytes', 'modified_ns')).first()[0]}"

    def _identified(self, files: DataFrame) -> DataFrame:
        """Add `file_id` (null without a catalog), `archive_id` and `path` to files with a `stored_path`."""
        if self.catalog is not None:
            not_in_catalog_error = "raise_error('Not in the catalog: ' || stored_path)"
            joined_df = files.join(self.catalog, "stored_path", "left")
            return joined_df.withColumn(
                "file_id", expr(f"coalesce(file_id, {not_in_catalog_error})")
            )
        archive_id_expr = f"{self.archive_id}L"
        path_expr = "stored_path"
        if self.archive_id is None:
            invalid_archive_error = "raise_error('No archive id was given, and the top folder is no number: ' || stored_path)"
            archive_id_expr = f"coalesce(try_cast(substring_index(stored_path, '/', 1) AS bigint), {invalid_archive_error})"
            path_expr = "substr(stored_path, instr(stored_path, '/') + 1)"
        return files.selectExpr(
            "bigint(NULL) AS file_id",
            f"{archive_id_expr} AS archive_id",
            f"{path_expr} AS path",
            "*",
        )


def list_files(spark: SparkSession, root: str, endings: tuple[str, ...]) -> DataFrame:
    """Recursively list files with a suffix in `endings` (lowercase) as `stored_path`, `bytes` and `modified_ns`.

    Listing runs on the executors, so it is not limited by one machine's memory. Unlike Spark's file
    sources, it includes empty files and names that start with a dot or an underscore.
    """
    if not (folder := Folder(spark, root)).exists():
        raise FileNotFoundError(f"There is no folder {folder.uri}")
    entries = spark.sql(
        "SELECT '' AS stored_path, true AS is_folder, 0L AS bytes, 0L AS modified_ns"
    )
    # Expand the top levels one at a time to distribute a large archive across tasks.
    for recursive in (False, False, True):
        expand_level = partial(
            _expand_folders, uri=folder.uri, endings=endings, recursive=recursive
        )
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "stored_path"
        )
        entries = entries.mapInArrow(expand_level, _ENTRY)
    return entries.where("NOT is_folder").drop("is_folder")


def diff_snapshots(previous_df: DataFrame | None, current_df: DataFrame) -> DataFrame:
    """Return the paths that changed between two snapshots, with their `change_type` and current metadata.

    A path is 'added', 'deleted' or 'modified'. Any change in size or modification time counts, including a decrease.
    """
    metadata_cols = ("stored_path", "bytes", "modified_ns")
    if previous_df is None:
        return current_df.selectExpr(
            *FILE_KEY, "'added' AS change_type", *metadata_cols
        )
    joined_df = current_df.join(
        previous_df.selectExpr(*FILE_KEY, "struct(bytes, modified_ns) AS was"),
        list(FILE_KEY),
        "full",
    )
    change_type_expr = """CASE WHEN was IS NULL THEN 'added' WHEN stored_path IS NULL THEN 'deleted'
                          WHEN was != struct(bytes, modified_ns) THEN 'modified' END AS change_type"""
    return joined_df.selectExpr(*FILE_KEY, change_type_expr, *metadata_cols).where(
        "change_type IS NOT NULL"
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    endings: tuple[str, ...],
    recursive: bool,
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its matching files and, if not `recursive`, its immediate subfolders."""
    filesystem, root = get_arrow_filesystem(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        expanded_entries = [entry]
        if entry["is_folder"]:
            selector = arrow_fs.FileSelector(
                f"{root}/{entry['stored_path']}".rstrip("/"), recursive=recursive
            )
            expanded_entries = [
                {
                    "stored_path": info.path[len(root) + 1 :],
                    "is_folder": not info.is_file,
                    "bytes": info.size,
                    "modified_ns": info.mtime_ns,
                }
                for info in filesystem.get_file_info(selector)
                if (info.is_file and info.path.lower().endswith(endings))
                or (info.type == arrow_fs.FileType.Directory and not recursive)
            ]
        yield pa.RecordBatch.from_pylist(expanded_entries, _ENTRY_ARROW_SCHEMA)


@dataclass
class _FileOpener:
    """Opens files under `uri` from a task, reusing a single file system connection."""

    uri: str

    @cached_property
    def _place(self) -> tuple[arrow_fs.FileSystem, str]:
        return get_arrow_filesystem(self.uri)

    def __call__(self, stored_path: pa.Scalar) -> pa.NativeFile:
        filesystem, root = self._place
        try:
            return filesystem.open_input_stream(
                f"{root}/{stored_path.as_py()}", compression=None, buffer_size=2**20
            )
        except FileNotFoundError as error:
            raise BadRecording(FILE_NOT_FOUND_REASON) from error


def with_stored_path(files: DataFrame) -> DataFrame:
    """Add `stored_path`, each file's location in the tree, sanitized so it cannot escape its archive's folder."""
    fallback_path = (
        f"'renamed/' || md5(path) || coalesce('.' || lower({FILE_FORMAT}), '')"
    )
    is_safe_path = rf"""octet_length(path) <= {_MAX_PATH_BYTES} AND path RLIKE r'^({_SAFE_NAME_PATTERN}/)*{_SAFE_NAME_PATTERN}\z'
                 AND forall(split(path, '/'), name -> octet_length(name) <= {_MAX_NAME_BYTES})"""
    return files.withColumn(
        "stored_path",
        expr(f"archive_id || '/' || if({is_safe_path}, path, {fallback_path})"),
    )


def build_unpack_catalog(files: DataFrame) -> DataFrame:
    """Map the `stored_path` that `unpack_files` uses for each recording to its IDs and original path."""
    return with_stored_path(files.where(IS_RECORDING)).select(
        "stored_path", "file_id", "archive_id", "path"
    )


def unpack_files(files: DataFrame, root: str) -> int:
    """Write a table of files (`archive_id`, `path`, `content`) to a folder tree and return the file count.

    Paths that are unsafe or that a file system would alter are replaced with a hash-based name.
    """
    uri = Folder(files.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = get_arrow_filesystem(uri)
        for batch in batches:
            for stored_path, content in zip(*batch.columns, strict=True):
                with task_output(filesystem, f"{folder}/{stored_path}") as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"written": [batch.num_rows]})

    counts_df = (
        with_stored_path(files)
        .select("stored_path", "content")
        .mapInArrow(write_partition, "written bigint")
    )
    return counts_df.selectExpr("coalesce(sum(written), 0)").first()[0]
