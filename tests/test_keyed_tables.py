"""Merge cost scales with the affected data, regardless of table size or commit history."""

from pathlib import Path
from random import Random

import pytest

from cairnway.session import setting_held
from cairnway.sources.filesystem import Folder
from cairnway.sources.keyed import MAX_FOLDERS_PER_PART, KeyedTable
from cairnway.sources.warehouse import Table
from tests.builders import frame
from tests.event_log import recorded

KEY = ("archive_id", "name")


@pytest.fixture
def rows(spark):
    def make_df(*records):
        row_dicts = [
            dict(zip(("archive_id", "name", "value"), record, strict=True))
            for record in records
        ]
        return frame(
            spark, row_dicts, "archive_id bigint, name string, value int"
        ).coalesce(1)

    return make_df


@pytest.fixture
def table(warehouse, limit_part_rows):
    limit_part_rows(4)
    return KeyedTable(warehouse, "t", ("archive_id",))


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_merge_matches_reference_dict_and_skips_replayed_batches(table, rows):
    rng, expected = Random(1), {}
    keys = [
        (archive_id, name)
        for archive_id in (-(2**63), *range(6), 2**63 - 1)
        for name in ("", "a", 'b"', "￿", "😀")
    ]
    for batch_id in range(7):
        upserts = [(*key, batch_id) for key in rng.sample(keys, batch_id * batch_id)]
        deletes = [(*key, None) for key in rng.sample(keys, 8)]
        table.merge(rows(*upserts), KEY, rows(*deletes), batch_id)
        table.merge(rows((5, "replayed", 0)), KEY, batch=batch_id)
        expected |= {row[:2]: row for row in deletes + upserts}
        expected_rows = sorted(row for row in expected.values() if row[2] is not None)
        assert (collect_sorted(table.read()), table.counts["rows"]) == (
            expected_rows,
            len(expected_rows),
        )
    assert table.head.parts > 8


def test_merge_reads_only_affected_partitions_and_rewrites_only_on_update(
    spark, table, rows, tmp_path, monkeypatch
):
    table.start(
        rows(*((archive_id, f"{i}", 0) for archive_id in range(50) for i in range(3)))
    )
    initial_paths = set(table.locations)
    partition_size = table.around(rows((7, None, 0))).count()
    read_paths = set()
    original_load = Table._load
    monkeypatch.setattr(
        Table,
        "_load",
        lambda self, head, paths: read_paths.update(paths)
        or original_load(self, head, paths),
    )

    with recorded(spark, tmp_path) as insert_metrics:
        table.merge(rows((7, "new", 1)), KEY)
    assert insert_metrics.written == 1 + len(table.locations)
    with recorded(spark, tmp_path) as update_metrics:
        table.merge(rows((7, "1", 1)), KEY)
    assert update_metrics.written == partition_size + len(table.locations)

    (superseded_path,) = initial_paths - set(table.locations)
    assert (partition_size < 20, read_paths & initial_paths) == (
        True,
        {superseded_path},
    )
    assert [folder for folder in table.superseded() if "part=" in folder] == [
        superseded_path
    ]
    assert collect_sorted(table.read().where("value = 1")) == [
        (7, "1", 1),
        (7, "new", 1),
    ]


def test_metadata_reads_do_not_grow_with_batch_count(
    spark, warehouse, rows, monkeypatch
):
    table = KeyedTable(warehouse, "t", ("archive_id",))
    reads_by_batch = []
    original_read_text = Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: reads_by_batch[-1].append(name)
        or original_read_text(folder, name),
    )
    for batch_id in range(20):
        reads_by_batch.append([])
        table.merge(rows((batch_id, "x", 0)), KEY, batch=batch_id)
    assert max(map(len, reads_by_batch)) == max(map(len, reads_by_batch[:10]))
    assert 1 < len(table.locations) <= MAX_FOLDERS_PER_PART
    assert spark.read.parquet(*table.locations).count() == 20
    with pytest.raises(FileNotFoundError, match="No single folder"):
        spark.read.parquet(table.location)


def test_commit_size_does_not_grow_with_table_size(table, rows, warehouse):
    for row_count in (1, 400):
        table.start(rows(*((archive_id, "x", 0) for archive_id in range(row_count))))
    small_bytes, large_bytes = (
        file.stat().st_size
        for file in sorted(Path(warehouse.path("t/_commits")).glob("*.json"))
    )
    assert (table.head.parts, large_bytes - small_bytes < 10) == (100, True)


def test_registered_table_reads_all_partitions_and_skips_superseded_data(
    spark, table, rows, tmp_path
):
    table.start(rows(*((archive_id, "x", 0) for archive_id in range(30))))
    table.register("keyed_by_name")
    table.merge(
        rows(*((archive_id, "x", 1) for archive_id in range(10))),
        KEY,
        rows((29, "x", 0)),
    )
    assert spark.table("keyed_by_name").where("value = 0").count() == 30
    table.register("keyed_by_name")
    with recorded(spark, tmp_path) as metrics:
        actual = collect_sorted(spark.newSession().table("keyed_by_name"))
    assert (actual, metrics.read) == (
        collect_sorted(table.read()),
        29 + len(table.locations),
    )


def make_range_df(spark, ids, value):
    return spark.range(ids.start, ids.stop, ids.step, 2).selectExpr(
        "id", f"{value} AS value"
    )


def test_sparse_updates_avoid_rewrites_and_are_visible_to_all_readers(
    spark, warehouse, limit_part_rows, tmp_path
):
    limit_part_rows(8000)
    table, expected = KeyedTable(warehouse, "t", ("id",)), dict.fromkeys(
        range(12_000), 0
    )
    table.start(make_range_df(spark, range(12_000), 0))
    table.register("corrected")
    for value, step in ((1, 97), (2, 194), (3, 63)):
        upsert_ids, delete_ids, previous_rows = (
            range(0, 12_000, step),
            range(value, 12_000, 1000),
            sorted(expected.items()),
        )
        with recorded(spark, tmp_path) as metrics:
            table.merge(
                make_range_df(spark, upsert_ids, value),
                ("id",),
                make_range_df(spark, delete_ids, 0),
            )
        assert (metrics.written < 500, metrics.shuffled < 1000) == (True, True)
        assert collect_sorted(spark.table("corrected")) == previous_rows
        expected = {
            k: v for k, v in expected.items() if k not in delete_ids
        } | dict.fromkeys(upsert_ids, value)
        table.register("corrected")
        assert (
            collect_sorted(spark.newSession().table("corrected"))
            == collect_sorted(table.read())
            == sorted(expected.items())
        )
        assert table.counts["rows"] == len(expected)

    assert sum(folder.endswith("/masks") for folder in table.superseded()) == 2
    with pytest.raises(FileNotFoundError, match="Compact"):
        spark.read.parquet(*table.locations)
    table.compact()
    assert collect_sorted(spark.read.parquet(*table.locations)) == sorted(
        expected.items()
    )
    assert collect_sorted(
        table.matching(make_range_df(spark, range(97, 98), 0), ("id",))
    ) == [(97, 1)]


def test_masked_rows_stay_deleted_after_split_or_compaction(
    spark, warehouse, limit_part_rows
):
    limit_part_rows(7000)
    table = KeyedTable(warehouse, "t", ("id",))
    expected = {}
    batches = [
        range(6000),
        range(0, 6000, 10),
        range(5990, 8000),
        range(0, 8000, 3),
        range(1, 8000, 3),
    ]
    for value, (ids, has_masks) in enumerate(
        zip(batches, (False, True, False, True, False), strict=True)
    ):
        table.merge(make_range_df(spark, ids, value), ("id",))
        expected |= dict.fromkeys(ids, value)
        assert (collect_sorted(table.read()), bool(table.head.masks)) == (
            sorted(expected.items()),
            has_masks,
        )


def test_batch_too_large_to_broadcast_does_not_shuffle_target_table(
    spark, warehouse, limit_task_rows, tmp_path
):
    table = KeyedTable(warehouse, "t", ("bigint(id) DIV 128",))
    ids = range(0, 50_000, 100)
    table.start(make_range_df(spark, range(50_000), 0))
    limit_task_rows(1000)
    with setting_held(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), recorded(
        spark, tmp_path
    ) as metrics:
        matched_rows = collect_sorted(
            table.matching(
                make_range_df(spark, ids, 1).selectExpr("int(id) AS id"), ("id",)
            )
        )
        table.merge(make_range_df(spark, ids, 1), ("id",))
    assert matched_rows == [(key, 0) for key in ids]
    assert collect_sorted(table.read()) == [
        (key, int(key in ids)) for key in range(50_000)
    ]
    assert metrics.shuffled < 5000
