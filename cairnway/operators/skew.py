"""Hot key detection and salted joins that avoid straggler tasks on skewed data.

Hot keys, which have too many rows for one task, are detected by sampling. The sample only affects
how work is partitioned, so results do not depend on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit, xxhash64

from cairnway.operators.bloom import bloom_semi_join
from cairnway.session import SHUFFLE_PARTITIONS_CONF, checkpoint, row_count, task_rows

# A hot key is split into blocks, several per task to balance the load. Tables with one row per
# hot key or per block are broadcast only up to this row count.
MAX_BLOCKS = 2**18
_BLOCKS_PER_TASK = 8
_SAMPLES_PER_BLOCK = 16

_SKETCHING_TASKS = 8192


@dataclass(frozen=True)
class SizeEstimate:
    """A DataFrame with an upper estimate of its row count and the maximum rows per key that a task should process.

    `sample` is None if the DataFrame was already known to fit in one task.
    """

    frame: DataFrame
    size: int
    limit: int
    sample: DataFrame | None = None

    @property
    def fits_one_task(self) -> bool:
        return self.size <= self.limit

    @property
    def block_rows(self) -> int:
        return max(1, self.limit // _BLOCKS_PER_TASK)

    @property
    def samples_per_block(self) -> int:
        return min(self.block_rows, _SAMPLES_PER_BLOCK)

    @property
    def sampled_share(self) -> float:
        return self.samples_per_block / self.block_rows

    @property
    def hot_samples(self) -> int:
        """The sampled row count above which a key may be too large for one task."""
        expected = self.limit * self.sampled_share
        return int(expected - self.sampling_error(expected))

    def sampling_error(self, sample_count: float) -> float:
        """Return the error margin of a sampled count: four standard deviations."""
        return 4 * math.sqrt((sample_count + 1) * (1 - self.sampled_share))


def estimate_size(
    df: DataFrame,
    sample_cols: Sequence[Column | str],
    source_rows: int | None = None,
    limit: int | None = None,
) -> SizeEstimate:
    """Estimate the row count before grouping, from a single-pass sample of `sample_cols` kept for skew detection.

    For a DataFrame that is expensive to compute, pass `source_rows` as an upper bound on the rows per
    key. If it is within the limit, sampling is skipped; otherwise the DataFrame is checkpointed so that
    sampling does not recompute it. `limit` overrides the session's rows per task.
    """
    limit = limit or task_rows(df.sparkSession)
    if source_rows is not None:
        if source_rows <= limit:
            return SizeEstimate(df, source_rows, limit)
        df = checkpoint(df)
    sampling_params = SizeEstimate(df, 0, limit)
    sample = checkpoint(
        df.sample(sampling_params.sampled_share, seed=0).select(*sample_cols)
    )
    sample_count = row_count(sample)
    return SizeEstimate(
        df,
        math.ceil(
            (sample_count + sampling_params.sampling_error(sample_count))
            / sampling_params.sampled_share
        ),
        limit,
        sample,
    )


class SaltedRows:
    """Rows prepared for joins on `keys`, with each hot key salted across several tasks.

    `spread_by` names columns that distinguish rows with the same key. The salt is their hash, so it
    is deterministic across task retries.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        source_rows: int | None = None,
    ):
        estimate = estimate_size(rows, keys, source_rows)
        self._keys = list(keys)
        self._rows = estimate.frame
        self._hot = None
        if (
            not estimate.fits_one_task
            and not (hot_keys := checkpoint(_find_keys_to_salt(estimate))).isEmpty()
        ):
            self._hot = hot_keys
            salt_sql = f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_blocks, 1))"
            self._rows = self._with_salt(self._rows, salt_sql)

    def join(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Join a table with few rows per key; `how` is inner, left, left_semi or left_anti."""
        if self._hot is None:
            return self._rows.join(table, self._keys, how)
        replicated = self._with_salt(
            table, "explode(sequence(0L, coalesce(_blocks, 1) - 1))"
        )
        return self._rows.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def with_share(self, output_col: str) -> DataFrame:
        """Add `output_col` with a hash of each row's key, including the salt for hot keys."""
        hash_cols = self._keys if self._hot is None else [*self._keys, "_salt"]
        return self._rows.withColumn(output_col, xxhash64(*hash_cols)).drop("_salt")

    def _with_salt(self, df: DataFrame, salt_sql: str) -> DataFrame:
        with_block_counts = df.join(broadcast(self._hot), self._keys, "left")
        return with_block_counts.withColumn("_salt", expr(salt_sql)).drop("_blocks")


def _find_keys_to_salt(estimate: SizeEstimate) -> DataFrame:
    """Return the keys to salt, each with its number of salt values in `_blocks`.

    A join streams its rows, so a key with less than 1 / `MAX_BLOCKS` of them causes no straggler
    and is left unsalted. This bounds the size of the result.
    """
    threshold = max(
        estimate.hot_samples, estimate.size * estimate.sampled_share / MAX_BLOCKS
    )
    counts = (
        estimate.sample.groupBy(*estimate.sample.columns)
        .count()
        .where(f"count > {threshold}")
    )
    return counts.selectExpr(
        *estimate.sample.columns, f"count DIV {estimate.samples_per_block} AS _blocks"
    )


def with_range_index(rows: DataFrame, sort_key: str, max_boundaries: int) -> DataFrame:
    """Add `_passed`: the number of boundaries in the sorted array `_cuts` below `sort_key`, or 0 if `_cuts` is null."""
    rows = rows.withColumn("_passed", lit(0))
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        is_past_boundary = f"get(_cuts, _passed + {step - 1}) < {sort_key}"
        rows = rows.withColumn(
            "_passed", expr(f"if({is_past_boundary}, _passed + {step}, _passed)")
        )
    # The explode stops predicate pushdown from inlining this binary search, whose expression size triples per step.
    return rows.withColumn("_passed", explode(array("_passed")))


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("point_id",),
    source_rows: int | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a table of any size with few rows per key, salting hot keys."""
    return SaltedRows(rows, keys, spread_by, source_rows).join(table, how)


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str] = ("point_id",),
    size: int | None = None,
) -> DataFrame:
    """Like `skew_join`, for a narrow table that is far smaller than `rows`, such as a list of tracks.

    Unless `size` bounds its row count, the summary is checkpointed and counted first. If it is within a
    quarter of the task row limit, it is broadcast to avoid shuffling `rows`.
    """
    if size is None:
        summary = checkpoint(summary)
        size = row_count(summary)
    if _can_broadcast(summary, size):
        return rows.join(broadcast(summary), list(keys), how)
    return skew_join(rows, summary, keys, how, spread_by)


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    size: int,
) -> DataFrame:
    """Run a selective semi-join against `keys_df` (at most `size` rows), shuffling almost no unmatched rows."""
    if not _can_broadcast(keys_df, size):
        # Equal values produce the same hash only if they have the same type.
        cast_keys_df = keys_df.select(
            *(col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys)
        )
        rows = bloom_semi_join(rows, cast_keys_df, ", ".join(keys), size)
    return join_summary(rows, keys_df, keys, "left_semi", spread_by, size)


def _can_broadcast(summary: DataFrame, size: int) -> bool:
    return size <= task_rows(summary.sparkSession) // 4


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out. The explicit count stops AQE from coalescing the small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF)), *keys
    )


def limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count before a global sketch aggregation, since one task merges all partial sketches."""
    return rows.coalesce(
        max(_SKETCHING_TASKS, rows.sparkSession.sparkContext.defaultParallelism)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`. Partial aggregation reduces hot keys before the shuffle."""
    return _pick_per_key(rows, keys, order, "min_by")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`."""
    return _pick_per_key(rows, keys, order, "max_by")


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols_sql = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    agg_expr = expr(
        f"{agg_func}(struct({value_cols_sql}), struct({', '.join(order)})) AS _row"
    )
    return (
        rows.groupBy(*keys).agg(agg_expr).select(*keys, "_row.*").select(*rows.columns)
    )
