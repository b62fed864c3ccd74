"""Spark session setup, library configuration, and checkpointing to the shared working folder."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

TASK_ROWS_CONF = "spark.cairnway.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    AQE_ENABLED_CONF: "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets window functions over a bucketed table reuse the sort order of its files.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs milliseconds per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_OBSERVATION_WAIT_S = 120
# Smaller partitions are not worth the overhead of an extra task.
_MIN_PARTITION_ROWS = 2**14

# Maps each checkpointed DataFrame to its cached row count, or None if not yet counted.
_checkpoints: WeakKeyDictionary[DataFrame, int | None] = WeakKeyDictionary()
# Stack of previous values for each overridden setting; the first entry is the caller's original value.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings and, in local mode, one shuffle partition per core.

    `settings` overrides both.
    """
    builder = SparkSession.builder.appName("cairnway")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        SHUFFLE_PARTITIONS_CONF
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, sc.defaultParallelism)
    return spark


@contextmanager
def setting_held(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Threads may overlap with the same value; the last to exit restores it."""
    with _conf_lock:
        _conf_overrides.setdefault((spark, name), []).append(spark.conf.get(name, None))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            previous_value = _conf_overrides[spark, name].pop()
            if not _conf_overrides[spark, name]:
                del _conf_overrides[spark, name]
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have before it is split across tasks."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count needed to use every core and fit each partition into a task.

    The result exceeds `spark.sql.shuffle.partitions` only for large tables.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism, rows // task_rows(spark)
    )
    min_partitions = math.ceil(rows / max(task_rows(spark), _MIN_PARTITION_ROWS))
    return max(
        min_partitions,
        min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))),
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which all executors can access and which survives executor loss.

    If no checkpoint directory is set, fall back to a subfolder of the warehouse directory. Raise
    `RuntimeError` if that fallback would be on a single node's local disk in a cluster.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    return f"{warehouse_dir}/cairnway-scratch"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the shared folder and truncate its lineage. No-op if it is already a checkpoint."""
    if frame in _checkpoints:
        return frame
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    checkpointed_df = frame.checkpoint()
    _checkpoints[checkpointed_df] = None
    return checkpointed_df


def row_count(frame: DataFrame) -> int:
    """Return the row count, caching it for checkpointed DataFrames."""
    if frame not in _checkpoints:
        return frame.count()
    if _checkpoints[frame] is None:
        _checkpoints[frame] = frame.count()
    return _checkpoints[frame]


def observe(
    frame: DataFrame, aggregates: Sequence[Column]
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach the named `aggregates` to `frame` as observed metrics.

    Return the observed DataFrame and a function that fetches the metrics after the write, without an extra scan.
    """
    observation = Observation()

    def get_metrics() -> dict:
        # Metrics arrive in a listener event that an overloaded driver may drop, so recompute them on timeout.
        future = observation._jo.future()
        deadline = time.monotonic() + _OBSERVATION_WAIT_S
        while not future.isCompleted():
            if time.monotonic() > deadline:
                return frame.agg(*aggregates).first().asDict()
            time.sleep(0.002)
        return observation.get

    return frame.observe(observation, *aggregates), get_metrics


def checkpoint_sorted(
    frame: DataFrame, num_partitions: int, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Checkpoint `frame` partitioned by `keys` and sorted, so window functions over it need no shuffle or sort."""
    return checkpoint_preserving_partitioning(
        frame.repartition(num_partitions, *keys).sortWithinPartitions(
            *keys, *map(expr, order_by)
        )
    )


def checkpoint_preserving_partitioning(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame`, preserving its output partitioning and sort order for the planner."""
    # A checkpoint retains its partitioning and ordering only if it was planned with AQE disabled.
    with setting_held(frame.sparkSession, AQE_ENABLED_CONF, "false"):
        frame._jdf.queryExecution().executedPlan()
    return checkpoint(frame)
