"""Helpers for reading the arrivals feed and running streaming queries that commit each batch exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cairnway.schemas import ARRIVALS_SCHEMA
from cairnway.session import checkpoint
from cairnway.sources.appended import AppendedTable
from cairnway.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Idempotent callback that writes a micro-batch, skipping batch IDs it has already committed.
CommitBatch = Callable[[DataFrame, int], None]


def read_arrivals(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream arrivals from the Parquet files in `input_dir`."""
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    return (
        spark.readStream.schema(ARRIVALS_SCHEMA).options(**options).parquet(input_dir)
    )


def start_query(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    commit_batch: CommitBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `commit_batch` with each micro-batch and its ID."""

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        commit_batch(checkpoint(batch_df), batch)
        log.info("Committed batch %d of %s", batch, name)

    return (
        stream.writeStream.option(
            "checkpointLocation", warehouse.path(f"_streams/{name}")
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
        .start()
    )


def with_deduplication(
    commit_batch: CommitBatch, seen_keys: AppendedTable, key: Sequence[str]
) -> CommitBatch:
    """Wrap `commit_batch` to deduplicate on `key` across all batches. `seen_keys` stores keys partitioned by time."""

    def commit_deduplicated(batch_df: DataFrame, batch: int) -> None:
        if seen_keys.has_batch(batch):
            return
        new_rows = batch_df.dropDuplicates(list(key))
        if seen_keys.exists:
            new_rows = new_rows.join(
                seen_keys.around(batch_df), list(key), "left_anti"
            ).select(batch_df.columns)
        new_rows = checkpoint(new_rows)
        commit_batch(new_rows, batch)
        # Commit the keys last so that a replayed batch treats the same rows as new.
        seen_keys.append(new_rows.select(*key), batch)

    return commit_deduplicated


def start_deduplicated_query(
    arrivals: DataFrame,
    warehouse: Warehouse,
    name: str,
    commit_batch: CommitBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Like `start_query`, but drop redeliveries. They retain their `received_at`, which allows partition pruning."""
    seen_keys = AppendedTable(warehouse, f"{name}_arrival_ids", "received_at")
    return start_query(
        arrivals,
        warehouse,
        name,
        with_deduplication(commit_batch, seen_keys, ("received_at", "arrival_id")),
        every,
    )


def backfill(
    batches: Iterable[DataFrame],
    input_dir: str,
    job: Callable[[DataFrame], StreamingQuery],
    schema: str = ARRIVALS_SCHEMA,
) -> None:
    """Replay historical batches into `input_dir` one at a time, running `job` to completion after each."""
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        job(
            batch_df.sparkSession.readStream.schema(schema).parquet(input_dir)
        ).awaitTermination()
