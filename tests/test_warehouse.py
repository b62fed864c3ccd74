from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from cairnway import schemas, session
from cairnway.functions import named_columns
from cairnway.operators.quality import elevation_count_aggregates
from cairnway.plans import build
from cairnway.queries import read_gps_points
from cairnway.session import get_shared_folder
from cairnway.sources.catalog import BucketSpec
from tests.builders import (
    make_arrow_table,
    column,
    assign_point_ids,
    points,
    make_track,
)
from tests.event_log import recorded


def make_key_value_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS t(key, value)"
    )


def collect_sorted(table):
    return sorted(map(tuple, table.read().collect()))


def test_table_is_replaced_only_on_successful_write(spark, warehouse):
    table = warehouse.table("t")
    table.replace(make_key_value_df(spark, (1, "old")))
    original_location = table.location
    table.replace(make_key_value_df(spark, (2, "new")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 4, 1, 2).selectExpr(
                "id AS key", "if(id = 3, raise_error('lost'), '') AS value"
            )
        )
    assert collect_sorted(table) == [(2, "new")]
    assert original_location in table.superseded()
    assert Path(original_location.removeprefix("file:")).exists()


def test_catalog_table_reads_latest_registered_version(spark, warehouse):
    for value in ("old", "new"):
        warehouse.store("t", make_key_value_df(spark, (1, value)))
        warehouse.register("t", "registered_stage")
        assert spark.table("registered_stage").first().value == value


def test_register_preserves_bucketing_and_rejects_different_bucket_spec(
    spark, warehouse, capsys
):
    df = spark.range(100).selectExpr("id % 10 AS key", "id AS value")
    warehouse.store("t", df, buckets=BucketSpec(4, ("key",), ("value",)))
    warehouse.register("t", "registered_buckets")
    totals_df = spark.sql(
        "SELECT key, sum(value) FROM registered_buckets WHERE key = 3 GROUP BY key"
    )
    totals_df.explain()
    assert (
        totals_df.collect(),
        "SelectedBucketsCount: 1 out of 4" in capsys.readouterr().out,
    ) == ([(3, 480)], True)
    warehouse.store("t", df, buckets=BucketSpec(5, ("key",), ("value",)))
    with pytest.raises(ValueError, match="another layout"):
        warehouse.register("t", "registered_buckets")
    assert spark.catalog.listTables(pattern="cairnway_*") == []


def test_write_counts_rows_in_single_scan_and_tolerates_task_retries(
    spark, data_dir, warehouse, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    points_df = read_gps_points(spark, data_dir)
    expected = {
        "rows": points_df.count(),
        **points_df.agg(*elevation_count_aggregates()).first().asDict(),
    }
    with recorded(spark, tmp_path) as metrics:
        warehouse.store("t", points_df, counted=elevation_count_aggregates())
        assert warehouse.table("t").counts == expected
    assert metrics.read == expected["rows"]
    warehouse.store(
        "t",
        points_df.mapInArrow(fail_on_first_attempt, points_df.schema),
        counted=elevation_count_aggregates(),
    )
    assert warehouse.table("t").counts == expected


def test_counts_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(session, "_OBSERVATION_WAIT_S", 0)
    _, get_counts = session.observe(spark.range(5), named_columns(rows="count(*)"))
    assert get_counts() == {"rows": 5}


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    def resolve_folder(config_key, value):
        return get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={config_key: value})
        )

    assert resolve_folder("spark.checkpoint.dir", "/shared") == "/shared"
    assert (
        resolve_folder("spark.sql.warehouse.dir", "hdfs:/tables")
        == "hdfs:/tables/cairnway-scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_folder("spark.sql.warehouse.dir", "file:/home/someone/spark-warehouse")


def test_nested_file_rewritten_with_same_size_triggers_rebuild(tmp_path, warehouse):
    file_path = tmp_path / "points" / "year=2020" / "part.parquet"
    file_sizes = set()
    file_path.parent.mkdir(parents=True)
    for ele in (10.0, 20.0):
        pq.write_table(
            make_arrow_table(
                assign_point_ids(make_track("a", [0], ele=ele)), schemas.POINTS
            ),
            file_path,
            compression="none",
        )
        file_sizes.add(file_path.stat().st_size)
        build.build_all(str(tmp_path / "points"), warehouse)
        assert column(warehouse.read("repaired"), "ele") == [ele]
    assert len(file_sizes) == 1
