"""Collect job execution metrics from the Spark event log."""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Record counts, plus the first join key of each join whose skewed partitions Spark split.

    `most_in_a_window` is the maximum number of shuffle records read by a task with a Window operator.
    """

    read: int = 0
    written: int = 0
    most_in_a_window: int = 0
    shuffled_by_stage: Counter[int] = field(default_factory=Counter)
    split_join_keys: set[str] = field(default_factory=set)

    @property
    def shuffled(self) -> int:
        return self.shuffled_by_stage.total()


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[JobMetrics]:
    """Yield metrics for the jobs run inside the `with` block. They are populated when the block exits."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    metrics = JobMetrics()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), uri, log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    window_stage_ids = set()
    for event in map(json.loads, (folder / log_name).read_text().splitlines()):
        if any(
            '"Window"' in rdd.get("Scope", "")
            for rdd in event.get("Stage Info", {}).get("RDD Info", ())
        ):
            window_stage_ids.add(event["Stage Info"]["Stage ID"])
        if "sparkPlanInfo" in event:
            metrics.split_join_keys.update(
                re.findall(r"\(skew=true\) \[(\w+)", str(event["sparkPlanInfo"]))
            )
        if task := event.get("Task Metrics"):
            metrics.read += task["Input Metrics"]["Records Read"]
            metrics.written += task["Output Metrics"]["Records Written"]
            metrics.shuffled_by_stage[event["Stage ID"]] += task[
                "Shuffle Write Metrics"
            ]["Shuffle Records Written"]
            if event["Stage ID"] in window_stage_ids:
                metrics.most_in_a_window = max(
                    metrics.most_in_a_window,
                    task["Shuffle Read Metrics"]["Total Records Read"],
                )
