"""Skew-tolerant window functions over ordered groups of any size.

A plain Spark window sends each group to one task, and one track or archive can hold a third of all
points. `Sequences` range-partitions such a hot group into blocks of similar size and runs the window
within each block. Cross-block state (the previous fix, a running sum) comes from a small summary
table with one row per block. Groups of ordinary size are a single block, and when no group is hot
the plan is just the plain window.

Any number of chained scans shuffles the table only once, by key and block. Before that, the table
is read once for sampling, and its hot groups are checkpointed once, sorted within their blocks. Each
scan builds its summary table from that checkpoint, without another sort or shuffle. If a group is so
large that even its sample or summary table exceeds the task row limit, that table is split recursively.

    tracks = Sequences.of(points, keys=("archive_id", "track_uid"), order=("time", "point_id"))
    rises = tracks.scan(earlier=before("ele")).with_columns(rise="greatest(ele - earlier, 0)")
    rises.scan(ascent=running_sum("rise")).rows
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from cairnway.functions import as_column, named_columns
from cairnway.operators.skew import (
    MAX_BLOCKS,
    SizeEstimate,
    with_range_index,
    estimate_size,
)
from cairnway.session import (
    checkpoint,
    checkpoint_sorted,
    estimate_num_partitions,
    row_count,
    task_rows,
)

# Block ID: 0 for unsplit groups. Otherwise numbered from 1 across all hot groups, in each group's sort order.
BLOCK = "_block"
IN_HOT_GROUP = f"{BLOCK} > 0"

_WHOLE = "_whole"
_MAX_PREFILTER_VALUES = 10_000
# Lower bound on the task row limit for samples, so that each recursion level is far smaller than the one below.
_MIN_SAMPLE_LIMIT = 1024
_BLOCKS_PER_FILE = 8

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four SQL templates.

    `within` runs over the rows of a block. `summary` aggregates a block to one value, `across` runs
    over those values, and `merge` combines the within-block and cross-block results.
    """

    value: Column | str
    within: str
    summary: str
    across: str
    merge: str


def before(value: Column | str) -> Scan:
    """Build a scan for the previous non-null value. A struct is never null, so it yields the previous row."""
    lag_sql = "lag({value}) IGNORE NULLS OVER ({window})"
    last_value_sql = "max_by({value}, if({value} IS NULL, NULL, {place}))"
    return Scan(value, lag_sql, last_value_sql, lag_sql, "coalesce({within}, {across})")


def after(value: Column | str) -> Scan:
    """Build a scan for the next non-null value."""
    lead_sql = "lead({value}) IGNORE NULLS OVER ({window})"
    first_value_sql = "min_by({value}, if({value} IS NULL, NULL, {place}))"
    return Scan(
        value, lead_sql, first_value_sql, lead_sql, "coalesce({within}, {across})"
    )


def _make_aggregate_scan(
    function: str, value: Column | str, rows: str, blocks: str, merge: str
) -> Scan:
    agg_sql = function + "({value})"
    return Scan(
        value,
        f"{agg_sql} OVER ({{window}} {rows})",
        agg_sql,
        f"{agg_sql} OVER ({{window}} {blocks})",
        merge,
    )


def running_sum(value: Column | str) -> Scan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return _make_aggregate_scan(
        "sum",
        value,
        _RUNNING_FRAME,
        _PRECEDING_FRAME,
        "coalesce({within}, 0) + coalesce({across}, 0)",
    )


def running_count(condition: str = "true") -> Scan:
    """Build a scan for the cumulative count of rows matching `condition`, including the current row."""
    return running_sum(f"if({condition}, 1, 0)")


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum over all preceding rows."""
    return _make_aggregate_scan(
        "max", value, _PRECEDING_FRAME, _PRECEDING_FRAME, "greatest({within}, {across})"
    )


def group_sum(value: Column | str) -> Scan:
    """Build a scan for the sum over the whole group."""
    return _make_aggregate_scan(
        "sum", value, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, "coalesce({across}, {within})"
    )


def group_min(value: Column | str) -> Scan:
    """Build a scan for the minimum over the whole group."""
    return _make_aggregate_scan(
        "min", value, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, "coalesce({across}, {within})"
    )


@dataclass(frozen=True)
class BlockBoundaries:
    """Range boundaries of the hot groups. `places` holds the sort key `_place` per `_group` and 1-based `_cut_no`.

    `outline` is a sparse index, small enough to broadcast, with each group's `_first_block` and every `stride`-th
    boundary in `_cuts`. `prefilter` matches all rows of hot groups and can be pushed down to the Parquet scan.
    """

    places: DataFrame
    outline: DataFrame
    stride: int
    most: int
    prefilter: Column


@dataclass(frozen=True)
class HotGroups:
    """The `_first_block` and `_last_block` of each hot `_group`. Rows that already have block IDs need no `cuts`."""

    groups: DataFrame
    blocks: int
    cuts: BlockBoundaries | None = None

    @property
    def are_few(self) -> bool:
        return self.blocks <= MAX_BLOCKS

    def per_block(self, table: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with at most one row per block, if the block count is small enough."""
        return broadcast(table) if self.are_few else table


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by `keys` and ordered by `order`, ascending with nulls first.

    `order` must be unique within a group. Null keys compare equal. `size` is an upper estimate of
    the row count, and any group that may exceed `limit` rows is split into blocks.
    `hot_rows` returns the rows of `frame` that are in hot groups, checkpointing them on the first call.
    If `is_partitioned`, the frame is partitioned by key and block and has the block column even if no group is hot.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    size: int
    limit: int
    hot: HotGroups | None = None
    hot_rows: Callable[[], DataFrame] | None = None
    is_partitioned: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        source_rows: int | None = None,
        limit: int | None = None,
    ) -> Sequences:
        """Group and order `rows`, splitting hot groups. See `skew.estimate_size` for `source_rows` and `limit`."""
        estimate = estimate_size(
            rows,
            [*keys, *named_columns(_place=_sort_key_sql(order))],
            source_rows,
            limit,
        )
        unsplit = cls(
            estimate.frame, tuple(keys), tuple(order), estimate.size, estimate.limit
        )
        hot = None if estimate.fits_one_task else _find_hot_groups(estimate, keys)
        return replace(unsplit, hot=hot).over(estimate.frame)

    @classmethod
    def of_whole(
        cls, rows: DataFrame, order: Sequence[str], source_rows: int | None = None
    ) -> Sequences:
        """Checkpoint `rows` and treat them as one global group, split like any other if it is large."""
        return cls.of(
            checkpoint(rows.withColumn(_WHOLE, lit(0))), (_WHOLE,), order, source_rows
        )

    @classmethod
    def of_partitioned(
        cls,
        frame: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int,
        blocks: int,
    ) -> Sequences:
        """Wrap the output of `partitioned`, read back from a bucketed table. No block ID may exceed `blocks`."""
        unsplit = cls(
            frame,
            tuple(keys),
            tuple(order),
            size,
            task_rows(frame.sparkSession),
            is_partitioned=True,
        )
        if not blocks:
            return unsplit
        hot_rows = frame.where(IN_HOT_GROUP)
        block_bounds = named_columns(
            _first_block=f"min({BLOCK})", _last_block=f"max({BLOCK})"
        )
        groups = unsplit._with_group(hot_rows).groupBy("_group").agg(*block_bounds)
        return replace(
            unsplit, hot=HotGroups(groups, blocks), hot_rows=lambda: hot_rows
        )

    @property
    def rows(self) -> DataFrame:
        """The rows as a plain DataFrame."""
        return self.frame.drop(BLOCK, _WHOLE)

    @property
    def is_cut(self) -> bool:
        """Whether any group spans multiple blocks. If so, `frame` has the block column."""
        return self.hot is not None

    @property
    def block_keys(self) -> list[str]:
        """Columns that partition `frame` into groups small enough for one task."""
        return (
            [*self.keys, BLOCK]
            if self.is_cut or self.is_partitioned
            else list(self.keys)
        )

    @property
    def ordinary_groups(self) -> Sequences:
        """The groups that consist of a single block."""
        return self.where(f"NOT {IN_HOT_GROUP}") if self.is_cut else self

    @property
    def hot_groups(self) -> Sequences:
        """The groups that span multiple blocks. Requires `is_cut`."""
        return replace(self, frame=self.hot_rows())

    def over(self, rows: DataFrame) -> Sequences:
        """Apply the same grouping and block boundaries to a derived DataFrame, without resampling."""
        if not self.is_cut:
            return replace(self, frame=rows)
        candidates = rows.where(self.hot.cuts.prefilter)
        hot_rows = cache(
            lambda: self._sorted(self._in_blocks(candidates).where(IN_HOT_GROUP))
        )
        return replace(self, frame=self._in_blocks(rows), hot_rows=hot_rows)

    def stored(self) -> Sequences:
        """Eagerly shuffle, sort and checkpoint all rows, for jobs that reuse them for several outputs."""
        frame = self._sorted(self.frame)
        return replace(
            self,
            frame=frame,
            hot_rows=(lambda: frame.where(IN_HOT_GROUP)) if self.is_cut else None,
        )

    def partitioned(self, count: int) -> Sequences:
        """Repartition by key and block into `count` partitions, for writing to the same number of buckets."""
        # A literal would be constant-folded into the partitioning, so joins on the block column could not reuse it.
        frame = (
            self.frame
            if self.is_cut
            else self.frame.withColumn(BLOCK, expr("explode(array(0L))"))
        )
        return replace(
            self, frame=frame.repartition(count, *self.keys, BLOCK), is_partitioned=True
        )

    def where(self, condition: Column | str) -> Sequences:
        return self._map(lambda frame: frame.where(condition))

    def drop(self, *names: str) -> Sequences:
        return self._map(lambda frame: frame.drop(*names))

    def with_columns(self, **columns: Column | str) -> Sequences:
        new_columns = {name: as_column(value) for name, value in columns.items()}
        return self._map(lambda frame: frame.withColumns(new_columns))

    def scan(self, **scans: Scan) -> Sequences:
        """Add one column per scan, as if each group were a single window partition."""
        input_cols = {name: f"_input_{name}" for name in scans}
        prepared = self.with_columns(
            **{input_cols[name]: scan.value for name, scan in scans.items()}
        )
        window = f"PARTITION BY {', '.join(self.block_keys)} ORDER BY {', '.join(self.order)}"
        window_exprs = {
            name: scan.within.format(value=input_cols[name], window=window)
            for name, scan in scans.items()
        }
        scanned = prepared.with_columns(**window_exprs).drop(*input_cols.values())
        if not self.is_cut:
            return scanned
        # All ordinary groups share block 0, so a shuffle join also needs the group in its join key to avoid skew.
        join_keys = [BLOCK] if self.hot.are_few else [BLOCK, "_group"]
        cross_block_state = self.hot.per_block(
            prepared._across_blocks(scans, input_cols).select(
                *join_keys, *input_cols.values()
            )
        )
        merge_exprs = {
            name: expr(scan.merge.format(within=name, across=input_cols[name]))
            for name, scan in scans.items()
        }
        return scanned._map(
            lambda frame: self._with_group(frame)
            .join(cross_block_state, join_keys, "left")
            .withColumns(merge_exprs)
            .select(frame.columns)
        )

    def scan_blocks(self, blocks: DataFrame, **scans: Scan) -> DataFrame:
        """Run `scan` on a table with at most one row per hot-group block, splitting it recursively if it is large."""
        parent_level = _build_parent_level(
            blocks.withColumnRenamed(BLOCK, "_place"),
            self.keys,
            self.hot.blocks,
            self.limit,
        )
        return parent_level.scan(**scans).rows.withColumnRenamed("_place", BLOCK)

    def attach(self, table: DataFrame, how: str = "inner") -> Sequences:
        """Join a table with one row per group, preserving the partitioning that the windows require."""
        if self.is_cut:
            blocks = self.hot.groups.selectExpr(
                "_group", "sequence(_first_block, _last_block) AS _blocks"
            )
            with_blocks = self._with_group(table).join(
                self.hot.per_block(blocks), "_group", "left"
            )
            table = checkpoint(
                with_blocks.selectExpr(
                    *table.columns, f"explode(coalesce(_blocks, array(0L))) AS {BLOCK}"
                )
            )
        elif self.is_partitioned:
            table = table.withColumn(BLOCK, expr("explode(array(0L))"))
        if self.is_partitioned:
            # A broadcast join would make Spark disable the bucketed scan.
            table = table.hint("shuffle_hash")

        def join_table(frame: DataFrame) -> DataFrame:
            joined = frame.join(table, self.block_keys, how)
            return joined.select(
                *frame.columns,
                *(name for name in joined.columns if name not in frame.columns),
            )

        return self._map(join_table)

    def sorted_rows(self, *columns: str) -> DataFrame:
        """Select `columns` for writing after a scan. Read in partition order, each group is contiguous and sorted.

        Ordinary groups keep the scan's partitioning. Only hot-group blocks are shuffled, several per partition.
        """
        sort_cols = list(map(expr, self.order))
        # This matches the scan's output ordering, so Spark skips the sort.
        ordinary_rows = self.ordinary_groups.frame.sortWithinPartitions(
            *self.block_keys, *sort_cols
        ).select(*columns)
        if not self.is_cut:
            return ordinary_rows
        partition_id = expr(f"int(({BLOCK} - 1) DIV {_BLOCKS_PER_FILE})")
        hot_rows = self.hot_rows().repartitionById(
            math.ceil(self.hot.blocks / _BLOCKS_PER_FILE), partition_id
        )
        return ordinary_rows.union(
            hot_rows.sortWithinPartitions(BLOCK, *self.keys, *sort_cols).select(
                *columns
            )
        )

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Sequences:
        hot_rows = cache(lambda: transform(self.hot_rows())) if self.is_cut else None
        return replace(self, frame=transform(self.frame), hot_rows=hot_rows)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return checkpoint_sorted(
            rows,
            estimate_num_partitions(rows.sparkSession, self.size),
            self.block_keys,
            self.order,
        )

    def _with_group(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_group", expr(_group_key_sql(self.keys)))

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        boundaries = self.hot.cuts
        sort_key = _sort_key_sql(self.order)
        with_boundaries = self._with_group(rows).join(
            broadcast(boundaries.outline), "_group", "left"
        )
        indexed = with_range_index(
            with_boundaries, sort_key, boundaries.most // boundaries.stride
        )
        if boundaries.stride > 1:
            # The sparse index splits groups into sections, each small enough to shuffle-join with its own boundaries.
            section_bounds = boundaries.places.where(
                f"_cut_no % {boundaries.stride} != 0"
            )
            section_bounds = section_bounds.groupBy(
                "_group", expr(f"int(_cut_no DIV {boundaries.stride}) AS _section")
            )
            section_bounds = section_bounds.agg(
                expr("sort_array(collect_list(_place)) AS _cuts")
            )
            sections = indexed.drop("_cuts").withColumnRenamed("_passed", "_section")
            indexed = with_range_index(
                sections.join(section_bounds, ["_group", "_section"], "left"),
                sort_key,
                boundaries.stride - 1,
            )
            indexed = indexed.withColumn(
                "_passed", expr(f"_section * {boundaries.stride} + _passed")
            )
        return indexed.select(
            *rows.columns, expr(f"coalesce(_first_block + _passed, 0) AS {BLOCK}")
        )

    def _across_blocks(
        self, scans: dict[str, Scan], input_cols: dict[str, str]
    ) -> DataFrame:
        """Return one row per hot-group block with the cross-block state for each scan."""
        summary_exprs, block_scans = {}, {}
        for name, scan in scans.items():
            summary_exprs[input_cols[name]] = scan.summary.format(
                value=input_cols[name], place=_sort_key_sql(self.order)
            )
            block_scans[input_cols[name]] = replace(
                scan, value=input_cols[name], within=scan.across
            )
        blocks = (
            self.hot_rows()
            .groupBy(*self.block_keys)
            .agg(*named_columns(**summary_exprs))
            .withColumnRenamed(BLOCK, "_place")
        )
        scanned = (
            _build_parent_level(blocks, self.keys, self.hot.blocks, self.limit)
            .scan(**block_scans)
            .rows
        )
        return checkpoint(
            scanned.select(
                *named_columns(**{BLOCK: "_place"}, _group=_group_key_sql(self.keys)),
                *block_scans,
            )
        )


def _group_key_sql(keys: Sequence[str]) -> str:
    return f"struct({', '.join(keys)})"


def _sort_key_sql(order: Sequence[str]) -> str:
    return f"struct({', '.join(f'{column} AS place_{i}' for i, column in enumerate(order))})"


def _build_parent_level(
    rows: DataFrame, keys: Sequence[str], size: int, limit: int
) -> Sequences:
    """Build `Sequences` ordered by `_place` over a sample or block summary table of at most `size` rows."""
    return Sequences.of(rows, keys, ("_place",), size, max(limit, _MIN_SAMPLE_LIMIT))


def _find_hot_groups(estimate: SizeEstimate, keys: Sequence[str]) -> HotGroups | None:
    step = estimate.samples_per_block
    group_sql = f"{_group_key_sql(keys)} AS _group"
    boundaries = checkpoint(
        _build_parent_level(
            estimate.sample, keys, row_count(estimate.sample), estimate.limit
        )
        .scan(_rank=running_count(), _sampled=group_sum("1"))
        .rows.where(f"_sampled > {estimate.hot_samples} AND _rank % {step} = 0")
        .selectExpr(
            group_sql,
            "_place",
            f"_rank DIV {step} AS _cut_no",
            f"_sampled DIV {step} + 1 AS _blocks",
        )
    )
    groups = boundaries.where("_cut_no = 1").selectExpr(
        f"_cut_no AS {_WHOLE}", "_group AS _place", "_blocks"
    )
    prefilter_values_sql = (
        f"slice(collect_set(_place.{keys[0]}), 1, {_MAX_PREFILTER_VALUES + 1})"
    )
    num_groups, num_blocks, max_group_blocks, prefilter_values = groups.selectExpr(
        "count(*)", "sum(_blocks)", "max(_blocks)", prefilter_values_sql
    ).first()
    if not num_groups:
        return None
    block_ranges = (
        _build_parent_level(groups, (_WHOLE,), num_groups, estimate.limit)
        .scan(_last_block=running_sum("_blocks"))
        .rows
    )
    block_ranges = block_ranges.selectExpr(
        "_place AS _group", "_last_block - _blocks + 1 AS _first_block", "_last_block"
    )
    stride = math.ceil(num_blocks / MAX_BLOCKS)
    sparse_boundaries = expr(
        f"sort_array(collect_list(if(_cut_no % {stride} = 0, _place, NULL))) AS _cuts"
    )
    sparse_index = checkpoint(
        block_ranges.join(boundaries.groupBy("_group").agg(sparse_boundaries), "_group")
    )
    prefilter = (
        col(keys[0]).isin(prefilter_values)
        if len(prefilter_values) <= _MAX_PREFILTER_VALUES
        else lit(True)
    )
    return HotGroups(
        sparse_index,
        num_blocks,
        BlockBoundaries(
            boundaries,
            sparse_index,
            stride,
            max_group_blocks - 1,
            prefilter | col(keys[0]).isNull(),
        ),
    )
