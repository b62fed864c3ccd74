"""Tables that support upserts by key, at a cost that scales with batch size rather than table size.

Data is stored as Parquet in numbered hash partitions (`part`). A row's partition is computed from its
hash, and the table grows by splitting one partition at a time (linear hashing; Litwin, VLDB 1980). Each
batch writes its rows to new folders and marks the rows it replaces as deleted (merge-on-read). Rewriting
a folder is normally deferred until half of its rows are deleted:

    <table>/v000002-1f0c9a7e/rows/part=17/
    <table>/v000002-1f0c9a7e/folders/        manifest: a small table of all data folders in this version
    <table>/v000002-1f0c9a7e/masks/          deletion masks for those folders (see `masks`)

The manifest is filtered with a Spark join, so the driver only collects entries for the partitions a batch affects.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import groupby
from operator import attrgetter
from statistics import mean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr

from cairnway.functions import named_columns
from cairnway.operators.bloom import bloom_semi_join
from cairnway.operators.skew import filter_by_keys
from cairnway.session import checkpoint, observe, row_count, task_rows
from cairnway.sources.masks import (
    MASK_ROWS,
    MASKED_FOLDER,
    merge_deletion_masks,
    build_deletion_masks,
    apply_deletion_masks,
)
from cairnway.sources.warehouse import Commit, Table, Warehouse

PART_ROWS_CONF = "spark.cairnway.partRows"
DEFAULT_PART_ROWS = 2_000_000

# Once a partition has this many folders, the next batch that affects it compacts the smaller ones.
MAX_FOLDERS_PER_PART = 8


class KeyedTable(Table):
    """A warehouse table that is hash-partitioned on the `by` expressions.

    Choose expressions with low cardinality within a batch, such as an hour rather than a timestamp. Every
    DataFrame passed to a method must contain the columns they reference, with the same types as the table.
    """

    def __init__(self, warehouse: Warehouse, name: str, by: Sequence[str]):
        super().__init__(warehouse.spark, warehouse.path(name))
        self._hash = f"xxhash64({', '.join(by)})"

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain the keys in `keys_df`. All other partitions are pruned."""
        head = self._current()
        partition_ids = keys_df.select(_assign_part(self._hash, head.parts)).distinct()
        return self._rows_in(
            head, (entry.folder for entry in self._folders_of(head, partition_ids))
        )

    def close_to(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose `by` values appear in `keys_df`, without shuffling them.

        Uses a Bloom filter, so the result may include a few false positives.
        """
        keys_df = checkpoint(keys_df)
        # The explode prevents the filter from recomputing a row's hash for every bit it tests.
        existing_df = self.around(keys_df).withColumn(
            "_by", expr(f"explode(array({self._hash}))")
        )
        return bloom_semi_join(
            existing_df,
            keys_df.select(*named_columns(_by=self._hash)),
            "_by",
            row_count(keys_df),
        ).drop("_by")

    def matching(self, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows that match a row of `keys_df` on the `key` columns."""
        keys_df = checkpoint(keys_df)
        existing_df = self.around(keys_df)
        distinct_keys = keys_df.select(*key).distinct()
        return filter_by_keys(
            existing_df, distinct_keys, key, existing_df.columns, row_count(keys_df)
        ).select(existing_df.columns)

    def start(self, rows: DataFrame, batch: int | None = None) -> None:
        """Create or overwrite the table with `rows`, counting them first to choose the number of partitions."""
        commit = self._next(
            schema=rows.schema.jsonValue(), parts=self._parts_for(row_count(rows))
        )
        self._add(
            commit if batch is None else replace(commit, batch=batch),
            self._placed(rows, commit),
        )

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        deleted: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Delete existing rows that match `rows` or `deleted` on the `key` expressions, then insert `rows`.

        The merge is atomic. If a row moves to another partition, `deleted` must contain its previous
        version. `batch` numbers must increase; a batch that has already been committed is skipped.
        """
        if self.has_batch(batch):
            return
        rows = checkpoint(rows)
        if (head := self.head) is None:
            self.start(rows, batch)
            return
        key_columns = {f"_key_{i}": expression for i, expression in enumerate(key)}
        changes_df = (
            rows if deleted is None else rows.select(deleted.columns).union(deleted)
        )
        changes_df = checkpoint(
            changes_df.select(
                *named_columns(**key_columns), _assign_part(self._hash, head.parts)
            ).distinct()
        )

        affected_entries = self._folders_of(head, changes_df.select("part").distinct())
        existing_df = self._places_in(
            head, (entry.folder for entry in affected_entries)
        ).select("_file", "_row", *named_columns(**key_columns))
        deleted_positions = filter_by_keys(
            existing_df,
            changes_df.drop("part"),
            list(key_columns),
            ("_row",),
            row_count(changes_df),
        )
        new_masks = checkpoint(build_deletion_masks(deleted_positions))
        deletion_stats = new_masks.groupBy(*named_columns(folder=MASKED_FOLDER)).agg(
            *named_columns(lost="sum(hidden)", masks="count(*)")
        )
        stats_by_folder = {stats.folder: stats for stats in deletion_stats.collect()}
        masks = (
            new_masks.drop("hidden").union(self._masks(head))
            if head.masks
            else new_masks.drop("hidden")
        )
        mask_count = head.masks + sum(stats.masks for stats in stats_by_folder.values())

        folders_to_rewrite = _select_small_folders_to_compact(affected_entries)
        folders_to_rewrite |= {
            entry.folder
            for entry in affected_entries
            if entry.folder in stats_by_folder
            and _should_compact(entry, stats_by_folder[entry.folder])
        }
        num_rows = (
            head.counts["rows"]
            + row_count(rows)
            - sum(stats.lost for stats in stats_by_folder.values())
        )
        if (num_partitions := max(head.parts, self._parts_for(num_rows))) > head.parts:
            partitions_to_split = self._spark.range(head.parts, num_partitions).select(
                _assign_part("id", head.parts)
            )
            folders_to_rewrite |= {
                entry.folder for entry in self._folders_of(head, partitions_to_split)
            }
        if folders_to_rewrite:
            rows = rows.unionByName(
                apply_deletion_masks(
                    self._places_in(head, folders_to_rewrite), masks, mask_count
                ).select(rows.columns)
            )
        commit = self._next(
            schema=head.schema,
            parts=num_partitions,
            batch=head.batch if batch is None else batch,
        )
        retained_entries = self._folders(head).where(
            ~col("folder").isin(folders_to_rewrite)
        )
        if newly_masked_folders := stats_by_folder.keys() - folders_to_rewrite:
            retained_entries = retained_entries.join(
                broadcast(deletion_stats), "folder", "left"
            ).fillna(0, "lost")
            retained_entries = retained_entries.selectExpr(
                "part", "folder", "rows - lost AS rows", "hidden + lost AS hidden"
            )
        if newly_masked_folders or head.masks:
            commit = self._with_masks(
                commit,
                merge_deletion_masks(
                    masks.where(~expr(MASKED_FOLDER).isin(folders_to_rewrite))
                ),
            )
        self._add(commit, self._placed(rows, commit), retained_entries)

    def compact(self) -> None:
        """Rewrite folders to purge deleted rows, so external tools can read `locations`. Does not use `by`."""
        if (head := self._current()).masks:
            manifest = self._folders(head)
            rows = self._places_in(
                head, (entry.folder for entry in manifest.where("hidden > 0").collect())
            )
            partitioned_df = rows.select(
                *head.columns.names,
                *named_columns(part="bigint(regexp_extract(_file, 'part=([0-9]+)'))"),
            )
            commit = self._next(schema=head.schema, parts=head.parts, batch=head.batch)
            self._add(commit, partitioned_df, manifest.where("hidden = 0"))

    def _placed(self, rows: DataFrame, commit: Commit) -> DataFrame:
        return rows.select(
            *commit.columns.names, _assign_part(self._hash, commit.parts)
        )

    def _with_masks(self, commit: Commit, masks: DataFrame) -> Commit:
        masks.write.parquet(self._masks_at(commit))
        return replace(commit, masks=self._masks(commit).count())

    def _add(
        self,
        commit: Commit,
        partitioned_df: DataFrame,
        retained_entries: DataFrame | None = None,
    ) -> None:
        """Write `partitioned_df` by its `part` column and commit a manifest of the new folders plus `retained_entries`."""
        data_path = f"{self._uri}/{commit.folder}/rows"
        partitioned_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            data_path, compression="zstd"
        )
        partition_counts = (
            self._spark.read.schema("part bigint")
            .parquet(data_path)
            .groupBy("part")
            .count()
        )
        entry_columns = named_columns(
            folder=f"'{commit.folder}/rows/part=' || part", rows="count", hidden="0L"
        )
        manifest = partition_counts.select("part", *entry_columns)
        manifest = (
            manifest if retained_entries is None else manifest.union(retained_entries)
        )
        manifest = manifest.coalesce(
            math.ceil(commit.parts * MAX_FOLDERS_PER_PART / task_rows(self._spark))
        )
        manifest, get_counts = observe(
            manifest, named_columns(rows="coalesce(sum(rows), 0)")
        )
        manifest.write.parquet(self._list_of(commit))
        self._publish(replace(commit, counts=get_counts()))

    def _parts_for(self, rows: int) -> int:
        return max(
            1,
            math.ceil(
                rows / int(self._spark.conf.get(PART_ROWS_CONF, str(DEFAULT_PART_ROWS)))
            ),
        )

    def _folders_of(self, head: Commit, partition_ids: DataFrame) -> list[Row]:
        manifest = self._folders(head)
        return (
            manifest
            if head.parts == 1
            else manifest.join(partition_ids, "part", "left_semi")
        ).collect()

    def _rows_in(self, head: Commit, folders: Iterable[str]) -> DataFrame:
        return self._load(head, [f"{self._uri}/{folder}" for folder in folders])

    def _places_in(self, head: Commit, folders: Iterable[str]) -> DataFrame:
        return self._load_with_places(
            head, [f"{self._uri}/{folder}" for folder in folders]
        )


def _assign_part(hash_sql: str, num_partitions: int) -> Column:
    """Map a hash to a partition by its low bits, dropping the highest of them if that partition does not exist yet."""
    modulus = 1 << (num_partitions - 1).bit_length()
    return expr(
        f"if({hash_sql} & {modulus - 1} < {num_partitions}, {hash_sql} & {modulus - 1}, {hash_sql} & {modulus // 2 - 1}) AS part"
    )


def _should_compact(entry: Row, deletion_stats: Row) -> bool:
    """Return whether rewriting a folder's live rows is trivial or costs no more than writing its deleted rows did."""
    return entry.rows - deletion_stats.lost <= max(
        entry.hidden + deletion_stats.lost, MASK_ROWS
    )


def _select_small_folders_to_compact(manifest_entries: list[Row]) -> set[str]:
    small_folders = set()
    for _, entries in groupby(sorted(manifest_entries), attrgetter("part")):
        if (
            len(sizes := {entry.folder: entry.rows for entry in entries})
            >= MAX_FOLDERS_PER_PART
        ):
            small_folders |= {
                folder for folder, size in sizes.items() if size <= mean(sizes.values())
            }
    return small_folders
