"""The operators' input type, and shared helpers for checkpointing, joining and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, pmod, struct, xxhash64

from cairnway.llm.arrays import CHUNK_BYTES, change_mask, iter_chunks, run_offsets
from cairnway.operators.skew import repartition_for_fanout
from cairnway.session import SHUFFLE_PARTITIONS_CONF, setting_held, task_rows
from cairnway.sources.filesystem import ScratchTableScope, checkpoint_as_table

# Operations that do not benefit from large batches run fastest on arrays that fit in the CPU cache.
CACHED_BYTES = 2**18

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_GROUP_BATCH_BYTES = 2**16
_MAX_SHRINK_FACTOR = 16


@dataclass(frozen=True)
class Corpus:
    """Documents with unique ids, along with their row count and total text size in bytes."""

    rows: DataFrame
    size: int
    text_bytes: int

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def texts(self) -> DataFrame:
        """`doc_id` and non-null `text`. A corpus of only a few chunks is repartitioned to use all cores."""
        texts = self.rows.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
        cores = self.spark.sparkContext.defaultParallelism
        return (
            texts.repartition(cores, "doc_id")
            if 1 < self.text_bytes / CHUNK_BYTES < 2 * cores
            else texts
        )

    def without(self, dropped: DataFrame) -> DataFrame:
        """Return the documents whose `doc_id` is not in `dropped`, keeping all columns."""
        dropped = prepare_join_side(dropped.select("doc_id"))
        return self.rows.join(
            dropped, self.rows["doc_id"] == dropped["doc_id"], "left_anti"
        )


Documents = DataFrame | Corpus


def as_corpus(docs: Documents) -> Corpus:
    """Drop documents with a null id, deduplicate by id and compute size statistics.

    Reuse the result across operators to compute the statistics only once. If the session does not
    configure the Arrow batch size, it is lowered to suit long texts.
    """
    if isinstance(docs, Corpus):
        return docs
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES, CHUNK_BYTES)
    valid_docs = docs.where("doc_id IS NOT NULL")
    id_stats = valid_docs.groupBy("doc_id").agg(
        expr("count(*) AS copies"), expr("max(octet_length(text)) AS bytes")
    )
    size, text_bytes, has_duplicates = id_stats.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)", "any(copies > 1)"
    ).first()
    if has_duplicates:
        row_structs = valid_docs.select(struct("*").alias("row"))
        max_row = expr("max_by(row, struct(string(row.text), to_json(row))) AS row")
        valid_docs = row_structs.groupBy("row.doc_id").agg(max_row).select("row.*")
    return Corpus(valid_docs, size, text_bytes)


def stored(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` as a table in the shared folder, and let Spark clean up its shuffle files."""
    with setting_held(frame.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return checkpoint_as_table(frame)


def stored_alone(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `step` to checkpoint its result and then release its intermediate tables."""

    @wraps(step)
    def wrapper(*args: object) -> DataFrame:
        with ScratchTableScope() as scratch_scope:
            result = step(*args)
        result = stored(result)
        scratch_scope.free()
        return result

    return wrapper


def prepare_join_side(table: DataFrame, size_expr: str = "1") -> DataFrame:
    """Checkpoint the smaller side of a join, and broadcast it if `size_expr` sums to at most half of `task_rows`.

    A larger table is shuffled. Checkpointing it allows Spark's skew handling to split hot keys.
    """
    table = stored(table)
    total_size = table.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    return (
        broadcast(table) if total_size <= task_rows(table.sparkSession) // 2 else table
    )


def map_chunks(
    texts: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `work` to chunks of about `chunk_bytes` bytes of `text`, producing the columns of `schema`."""
    return texts.mapInArrow(
        lambda batches: (
            pa.record_batch(work(chunk)) for chunk in iter_chunks(batches, chunk_bytes)
        ),
        schema,
    )


def assign_blocks(
    members: DataFrame,
    id_cols: Sequence[str],
    weight: str,
    target_weight: float,
    min_members: int = 1,
    cost_power: int | None = None,
) -> DataFrame:
    """Hash-partition each `cell` into `blocks` blocks of about `target_weight`, and add each member's `block`.

    If a cell's cost scales as its weight raised to `cost_power`, blocks also shrink until none exceeds one
    shuffle partition's even share of the total cost, so that a large cell is spread over more tasks.
    """
    cells = members.groupBy("cell").agg(
        expr("count(*) AS members"), expr(f"sum({weight}) AS weight")
    )
    cells = prepare_join_side(cells.where(f"members >= {min_members}"))
    if cost_power:
        total_cost = cells.selectExpr(
            f"coalesce(sum(pow(weight, {cost_power})), 0)"
        ).first()[0]
        partition_weight = (
            total_cost / int(members.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
        ) ** (1 / cost_power)
        target_weight = min(
            target_weight, max(partition_weight, target_weight / _MAX_SHRINK_FACTOR)
        )
    with_counts = members.join(
        cells.selectExpr(
            "cell", f"least(members, ceil(weight / {target_weight}D)) AS blocks"
        ),
        "cell",
    )
    return with_counts.withColumn("block", pmod(xxhash64(*id_cols), col("blocks")))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply `work` to batches of complete groups. Like `applyInArrow` on integer keys, but for many small groups."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(work(batch)) for batch in _iter_group_batches(batches, keys)
        )

    return (
        repartition_for_fanout(rows, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def _iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = group_offsets(rows, keys)[:-1]
        split_offsets = group_starts[
            change_mask(
                group_starts * rows.nbytes // (rows.num_rows * _GROUP_BATCH_BYTES)
            )
        ]
        for start, end in pairwise(split_offsets):
            yield rows.slice(start, end - start)
        pending = [rows.slice(split_offsets[-1])]
    yield from pending
