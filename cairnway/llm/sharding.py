"""Size-balanced document sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

LPT is sequential: it assigns the largest remaining group to the least-loaded shard. However, shard
loads depend only on the sizes assigned so far, not on which groups had them. The sorted groups are
therefore range-partitioned, a size histogram gives the initial loads for each range, and the ranges
are processed in parallel with one heap each. The result is identical to using a single heap. The
histogram is bounded because b total bytes allow at most sqrt(2b) distinct sizes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    expr,
    length,
    lit,
    sha2,
    spark_partition_id,
    unhex,
)

from cairnway.llm.corpus import Documents, as_corpus, stored
from cairnway.operators.skew import skew_join, repartition_for_fanout
from cairnway.session import SHUFFLE_PARTITIONS_CONF, task_rows

# Upper bound on ranges * shards, because the initial loads of every range are broadcast.
_MAX_LOADS = 2**22


def assign_shards(
    docs: Documents, shards: int, together: Column | None = None, overhead: int = 8
) -> DataFrame:
    """Assign documents to `shards` shards, co-locating those with the same `together` key (default: the text).

    Returns each document's `size` (UTF-8 bytes of the text plus `overhead`), `text_crc32`, `shard` and
    `slot`, a consecutive index within the shard ordered by id. No shard exceeds the smallest shard by more
    than the size of its own smallest group. Ties between groups are broken by digest, and ties between
    shards by lowest index. A null text or key is treated as empty, and some shards may be empty. Rows with
    a null id are dropped, and rows with the same id count as one document.
    """
    if not 1 <= shards <= _MAX_LOADS or overhead < 1:
        raise ValueError(
            f"There must be 1 to {_MAX_LOADS} shards and an overhead of at least one byte."
        )
    corpus = as_corpus(docs)
    text = expr("binary(coalesce(string(text), ''))")
    group_key = text if together is None else coalesce(together.cast("string"), lit(""))
    doc_sizes = stored(
        corpus.rows.select(
            col("doc_id").cast("bigint"),
            (length(text).cast("bigint") + overhead).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(sha2(group_key, 256)).alias("digest"),
        )
    )
    n_ranges = max(
        int(corpus.spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
        corpus.size // task_rows(corpus.spark) + 1,
    )
    groups = doc_sizes.groupBy("digest").agg(expr("sum(size) AS bytes"))
    partitioned_groups = _assign_ranges(
        groups, min(n_ranges, _MAX_LOADS // shards), desc("bytes"), "digest"
    )
    assignments = skew_join(
        doc_sizes,
        stored(_assign_groups_to_shards(partitioned_groups, shards)),
        ["digest"],
        "inner",
        ("doc_id",),
    ).drop("digest")
    return _with_slots(_assign_ranges(assignments, n_ranges, "doc_id")).select(
        *assignments.columns, "slot"
    )


def _assign_ranges(df: DataFrame, n_ranges: int, *sort_cols: Column | str) -> DataFrame:
    """Range-partition by `sort_cols` and add the partition id as `range`.

    Spark samples the range boundaries, so the result is materialized to keep them stable.
    """
    return stored(
        df.repartitionByRange(n_ranges, *sort_cols).withColumn(
            "range", spark_partition_id()
        )
    )


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    histogram = groups.groupBy("range", "bytes").count().toArrow()
    histogram = histogram.sort_by([("range", "ascending"), ("bytes", "descending")])
    loads = np.zeros(shards, np.int64)
    initial_loads = {}
    for range_id, size, count in zip(
        *(column.to_numpy() for column in histogram.columns), strict=True
    ):
        initial_loads.setdefault(int(range_id), loads)
        loads = _loads_after_assignment(loads, size, count)
    broadcast_loads = groups.sparkSession.sparkContext.broadcast(initial_loads)

    def assign_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_range_id, heap = None, []
        for batch in batches:
            shard_ids = []
            for range_id, size in zip(
                batch["range"].to_pylist(), batch["bytes"].to_pylist(), strict=True
            ):
                if range_id != current_range_id:
                    current_range_id = range_id
                    heap = sorted(
                        (load, shard)
                        for shard, load in enumerate(
                            broadcast_loads.value[range_id].tolist()
                        )
                    )
                load, shard = heap[0]
                heapq.heapreplace(heap, (load + size, shard))
                shard_ids.append(shard)
            yield pa.record_batch(
                {"digest": batch["digest"], "shard": pa.array(shard_ids, pa.int32())}
            )

    sorted_groups = repartition_for_fanout(groups, "range").sortWithinPartitions(
        "range", desc("bytes"), "digest"
    )
    return sorted_groups.mapInArrow(assign_groups, "digest binary, shard int")


def _loads_after_assignment(loads: np.ndarray, size: int, count: int) -> np.ndarray:
    """Return the shard loads after assigning `count` equal-sized groups, each to the least-loaded shard.

    This is water-filling in units of `size`: the smaller shards fill to a common level, and any remaining
    groups go to the least-loaded shards.
    """
    levels = loads // size
    fill_level = (
        (count + np.cumsum(np.sort(levels))) // np.arange(1, len(loads) + 1)
    ).min()
    assigned_counts = np.maximum(fill_level - levels, 0)
    loads = loads + size * assigned_counts
    loads[np.argsort(loads, kind="stable")[: count - assigned_counts.sum()]] += size
    return loads


def _with_slots(assignments: DataFrame) -> DataFrame:
    """Add `slot`, the row index within each shard. Rows are numbered per range so no task sorts a whole shard."""
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    offsets = (
        assignments.groupBy("shard", "range")
        .count()
        .withColumn("offset", running_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("doc_id")
    )
    return assignments.join(offsets, ["shard", "range"]).withColumn(
        "slot", col("offset") + row_number - 1
    )
