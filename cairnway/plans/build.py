"""Build and validate all persisted stages of the track and elevation jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from cairnway.functions import named_columns
from cairnway.operators.points import ensure_track_uid, stage_points, union_sources
from cairnway.operators.quality import Check, not_negative, not_null, run_checks, unique
from cairnway.plans import elevation, tracks
from cairnway.schemas import ARCHIVE_KEY, TRACK_KEY
from cairnway.session import checkpoint
from cairnway.sources.filesystem import compute_table_fingerprint
from cairnway.sources.inputs import read_points
from cairnway.sources.warehouse import Warehouse, register_temp_view

log = logging.getLogger(__name__)

STAGES = (*tracks.STAGES, "repaired")
POINT_CHECKS = (
    not_null("time"),
    not_null("lat"),
    not_negative("ele"),
    unique("point_id"),
)


def build_all(points_path: str, warehouse: Warehouse) -> DataFrame:
    """Run `build_stages` and return row and track counts per archive and stage."""
    build_stages(points_path, warehouse)
    points = read_points(warehouse.spark, points_path)
    stages = {name: warehouse.read(name) for name in STAGES}
    return compute_stage_counts(points, {"staged": stage_points(points), **stages})


def build_stages(points_path: str, warehouse: Warehouse) -> None:
    """Build trips and repaired points from a point table.

    Stages already built from the same input are reused, so an interrupted run can simply be restarted.
    The two jobs are independent: if one fails the other still runs, and failures are raised at the end.
    """
    spark = warehouse.spark
    warehouse = warehouse.labelled(compute_table_fingerprint(spark, points_path))
    staged_points = register_temp_view(
        stage_points(read_points(spark, points_path)), "staged_points"
    )
    failures = []
    for job in (tracks.build_tracks, elevation.build_repaired_points):
        try:
            job(staged_points, warehouse)
        except Exception as exc:
            log.error("%s failed: %s", job.__name__, exc)
            failures.append(exc)
    if failures:
        raise ExceptionGroup("Some stages were not built", failures)


def get_recorded_counts(
    warehouse: Warehouse, table_names: Sequence[str] = STAGES
) -> DataFrame:
    """Return the counts recorded when each table was written (null if absent), without scanning any table."""
    metric_names = ("rows", "known", "missing", "negative", "too_high")
    rows = [
        (name, *map(warehouse.table(name).counts.get, metric_names))
        for name in table_names
    ]
    schema = ", ".join(["stage string", *(f"{name} bigint" for name in metric_names)])
    return warehouse.spark.createDataFrame(rows, schema).withColumnRenamed(
        "rows", "row_count"
    )


def compute_stage_counts(
    points: DataFrame, stages: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `row_count` and `track_count` per stage for every archive in `points`, or 0 if no rows remain."""
    stage_dfs = (
        ensure_track_uid(df).select(*TRACK_KEY, lit(name).alias("stage"))
        for name, df in stages.items()
    )
    archive_stage_pairs = (
        points.select(*ARCHIVE_KEY)
        .distinct()
        .withColumn("stage", explode(lit(list(stages))))
    )
    aggregates = named_columns(
        row_count="count(track_uid)", track_count="count(DISTINCT track_uid)"
    )
    return (
        union_sources(archive_stage_pairs, *stage_dfs)
        .groupBy(*ARCHIVE_KEY, "stage")
        .agg(*aggregates)
    )


@dataclass(frozen=True)
class CheckResults:
    """Results of data quality checks on named datasets. `report` has one row per dataset and check."""

    datasets: Mapping[str, DataFrame]
    checks: Sequence[Check]
    report: DataFrame

    @classmethod
    def of(
        cls, datasets: Mapping[str, DataFrame], checks: Sequence[Check]
    ) -> CheckResults:
        reports = (
            run_checks(datasets[name], checks).select(lit(name).alias("dataset"), "*")
            for name in datasets
        )
        return cls(datasets, checks, checkpoint(union_sources(*reports)))

    @property
    def passed(self) -> bool:
        return self.report.where("NOT passed").isEmpty()

    def failing_rows(self, dataset_name: str, check_name: str) -> DataFrame:
        return {check.name: check for check in self.checks}[check_name].failing(
            self.datasets[dataset_name]
        )


def check_repair(
    points: DataFrame, checks: Sequence[Check] = POINT_CHECKS
) -> CheckResults:
    """Run data quality checks on the points before ('raw') and after ('repaired') elevation repair."""
    required_columns = dict.fromkeys(
        ["point_id", *ARCHIVE_KEY, *(check.column for check in checks)]
    )
    repaired_points = checkpoint(
        elevation.repair_timeline(stage_points(points)).select(*required_columns)
    )
    results = CheckResults.of({"raw": points, "repaired": repaired_points}, checks)
    log.info("The data tests %s", "passed" if results.passed else "failed")
    return results
