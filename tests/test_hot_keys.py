"""Tests that skew-handling operators match their naive equivalents and distribute hot keys across tasks."""

from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, spark_partition_id

from cairnway.operators import sequences, simplify, spikes, stable_split
from cairnway.operators.components import connected_components
from cairnway.operators.in_task import map_groups
from cairnway.operators.pairing import join_many_to_many
from cairnway.operators.quantiles import aggregate_with_quantiles
from cairnway.operators.sequences import (
    Sequences,
    after,
    before,
    group_min,
    group_sum,
    max_before,
    running_sum,
)
from cairnway.operators.skew import join_summary, skew_join
from cairnway.session import SHUFFLE_PARTITIONS_CONF, TASK_ROWS_CONF
from tests.builders import frame, points, collect_rows, make_track
from tests.compare import assert_same_rows
from tests.event_log import recorded

ROWS_PER_KEY = {"hot": 900, None: 400, "small": 7, "single": 1}


@pytest.fixture(scope="module")
def rows():
    """Return each key's rows ordered by `tick` (mostly ties) and `id`. The hot key has a null run longer than a block."""
    rng = Random(1)
    return [
        {
            "key": key,
            "tick": i // 300,
            "id": i,
            "value": (
                None if 200 < i < 600 or rng.random() < 0.3 else rng.randrange(-50, 50)
            ),
        }
        for key, size in ROWS_PER_KEY.items()
        for i in range(size)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return frame(
        spark,
        Random(2).sample(rows, len(rows)),
        "key string, tick int, id bigint, value bigint",
    )


@pytest.fixture
def no_broadcasts(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("limit", "max_blocks"), [(10, 10_000), (200, 10_000), (200, 7), (10_000, 10_000)]
)
def test_scan_results_are_independent_of_block_partitioning(
    table, rows, limit_task_rows, monkeypatch, limit, max_blocks
):
    monkeypatch.setattr(sequences, "MAX_BLOCKS", max_blocks)
    limit_task_rows(limit)
    groups = Sequences.of(table, ("key",), ("tick", "id"))
    assert groups.is_cut == (limit < 900)
    scanned = groups.where("id % 5 != 3").scan(
        earlier=before("value"),
        later=after("value"),
        so_far=running_sum("id"),
        peak=max_before("value"),
        total=group_sum("id"),
        least=group_min("id"),
    )
    result = {(row["key"], row["id"]): row for row in collect_rows(scanned.rows)}
    for key in ROWS_PER_KEY:
        group = [row for row in rows if row["key"] == key and row["id"] % 5 != 3]
        running_sums = list(accumulate(row["id"] for row in group))
        for i, row in enumerate(group):
            preceding = [
                other["value"] for other in group[:i] if other["value"] is not None
            ]
            following = [
                other["value"] for other in group[i + 1 :] if other["value"] is not None
            ]
            assert result.pop((key, row["id"])) == row | {
                "earlier": preceding[-1] if preceding else None,
                "later": following[0] if following else None,
                "so_far": running_sums[i],
                "peak": max(preceding, default=None),
                "total": running_sums[-1],
                "least": 0,
            }
    assert not result


@pytest.mark.parametrize("max_blocks", [4, 10_000])
def test_block_size_stays_within_task_row_limit_for_any_block_count(
    spark, limit_task_rows, monkeypatch, max_blocks
):
    monkeypatch.setattr(sequences, "MAX_BLOCKS", max_blocks)
    limit_task_rows(5000)
    same_tick_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 100) AS key", "0 AS tick", "id"
    )
    groups = Sequences.of(same_tick_df, ("key",), ("tick", "id"))
    assert (
        groups.frame.groupBy(groups.block_keys).count().agg(F.max("count")).first()[0]
        <= 5000
    )


def test_no_task_sorts_entire_sample_or_all_blocks_of_hot_key(spark, tmp_path):
    session = spark.newSession()
    settings = {
        TASK_ROWS_CONF: 64,
        SHUFFLE_PARTITIONS_CONF: 24,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    rows = session.range(24_000).selectExpr("id DIV 23000 AS key", "id")
    with recorded(spark, tmp_path) as metrics:
        groups = Sequences.of(rows, ("key",), ("id",))
        scanned = groups.scan(
            so_far=running_sum("id"),
            later=after("if(id % 9000 = 0, id, NULL)"),
            n=group_sum("1"),
        )
        result = collect_rows(scanned.rows.where("key = 0"), "id")
    # Every row is sampled here, and the block count alone is more than twice the number of rows a task sorts.
    assert groups.hot.blocks > 3000 > 1.2 * metrics.most_in_a_window
    assert [(row["so_far"], row["later"], row["n"]) for row in result] == [
        (i * (i + 1) // 2, i // 9000 * 9000 + 9000 if i < 18_000 else None, 23_000)
        for i in range(23_000)
    ]


def test_quantiles_for_skewed_and_unskewed_keys(table, rows, limit_task_rows):
    limit_task_rows(40)
    groups = Sequences.of(table, ("key",), ("id",))
    summary_df = aggregate_with_quantiles(
        groups,
        {"value": {"median": 0.5}, "id": {"p95": 0.95, "top": 1.0}},
        size="count(*)",
    )
    for result in collect_rows(summary_df):
        values = [
            row["value"]
            for row in rows
            if row["key"] == result["key"] and row["value"] is not None
        ]
        size = ROWS_PER_KEY[result["key"]]
        assert result["median"] == (np.median(values) if values else None)
        assert (result["size"], result["p95"], result["top"]) == pytest.approx(
            (size, 0.95 * (size - 1), size - 1)
        )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_skew_join_matches_regular_join(spark, table, limit_task_rows, how):
    limit_task_rows(100)
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('hot', 2), ('small', 3), ('absent', 4) AS t(key, fact)"
    )
    assert_same_rows(
        skew_join(table, lookup_df, ("key",), how, ("id",)),
        table.join(lookup_df, "key", how),
    )


def test_join_summary_distributes_hot_key_when_too_large_to_broadcast(
    spark, table, limit_task_rows, no_broadcasts
):
    limit_task_rows(100)
    keys_df = spark.range(30).selectExpr("if(id = 0, 'hot', string(id)) AS key")
    joined_df = join_summary(table, keys_df, ("key",), "left_semi", ("id",))
    rows_per_task = Counter(
        row["task"]
        for row in collect_rows(joined_df.select(spark_partition_id().alias("task")))
    )
    assert rows_per_task.total() == 900
    assert max(rows_per_task.values()) < 500


def test_many_to_many_join_distributes_hot_key_across_tasks(
    spark, limit_task_rows, no_broadcasts
):
    limit_task_rows(400)
    left_df = spark.range(150).selectExpr("if(id < 120, 0, id) AS key", "id AS a")
    right_df = spark.range(200).selectExpr(
        "if(id < 100, 0, if(id < 140, id, 999)) AS key", "id AS b"
    )
    joined_df = join_many_to_many(left_df, right_df, ("key",))
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 0.6 * 12_000
    )


@pytest.mark.parametrize("limit", [60, 10_000])
def test_connected_components_of_chain_star_and_pair(spark, limit_task_rows, limit):
    limit_task_rows(limit)
    chain = list(range(200))
    star = list(range(1000, 1100))
    pair = [-5, 2**60]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    groups = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).groupBy("component")
    assert dict(groups.agg(sort_array(collect_list("node"))).collect()) == {
        -5: pair,
        0: chain,
        1000: star,
    }


def spy_on_calls(monkeypatch, module, name):
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: calls.append(name) or original(*args, **kwargs),
    )
    return calls


def test_outlier_first_fix_adds_one_pass_regardless_of_blocks_affected(
    spark, limit_task_rows, monkeypatch
):
    points_df = points(
        spark,
        make_track(
            "a", [*range(350), *range(10**6, 10**6 + 50)], lat=[0.0] + [40.0] * 399
        ),
    )
    expected = spikes.flag_speed_spikes(points_df).toArrow()
    limit_task_rows(80)
    passes = spy_on_calls(monkeypatch, spikes, "_walk_from")
    assert_same_rows(spikes.flag_speed_spikes(points_df), expected)
    assert (sum(expected["accepted"].to_pylist()), len(passes)) == (51, 3)


def test_increasing_gaps_are_split_in_one_pass(spark, limit_task_rows, monkeypatch):
    points_df = points(
        spark,
        make_track(
            "a", list(accumulate(1 if i % 10 else 1100 + i for i in range(600)))
        ),
    )
    expected = stable_split.compute_stable_segments(points_df).toArrow()
    limit_task_rows(80)
    passes = spy_on_calls(monkeypatch, stable_split, "_outsized_gaps")
    assert_same_rows(stable_split.compute_stable_segments(points_df), expected)
    assert (expected.num_rows, len(passes)) == (60, 1)


def test_repeated_laps_are_simplified_in_few_passes(
    spark, limit_task_rows, monkeypatch
):
    rng = Random(5)

    def make_laps(name, fixes_per_lap, num_laps, detour):
        coords = [
            (rng.randrange(50) / 1e4, rng.randrange(50) / 1e4)
            for _ in range(fixes_per_lap)
        ] * num_laps
        coords[len(coords) // 2 : 0] = detour
        return make_track(
            name,
            range(len(coords)),
            lat=[lat for lat, _ in coords],
            lon=[lon for _, lon in coords],
        )

    points_df = points(
        spark,
        make_laps("short", 4, 150, []),
        make_laps("long", 23, 30, []),
        make_laps("broken", 7, 90, [(0.0, 0.006)]),
    )
    expected = simplify.simplify_tracks(points_df).toArrow()
    limit_task_rows(80)
    passes = spy_on_calls(monkeypatch, simplify, "_farthest_fixes")
    assert_same_rows(simplify.simplify_tracks(points_df), expected)
    assert len(passes) <= 8


def test_eager_gap_splitting_matches_recursive_splitting(spark, limit_task_rows):
    rng = Random(3)

    def make_bursty_times():
        gap_patterns = (
            [1] * 25,
            [1] * 9,
            [2, 1],
            [30],
            [40, 50, 45],
            [rng.randrange(11, 99)],
            [rng.randrange(11, 999)],
        )
        return list(
            accumulate(gap for _ in range(40) for gap in rng.choice(gap_patterns))
        )

    points_df = points(
        spark, *(make_track(f"track {i}", make_bursty_times()) for i in range(30))
    )
    expected = stable_split.compute_stable_segments(points_df, factor=10).toArrow()
    limit_task_rows(200)
    assert_same_rows(
        stable_split.compute_stable_segments(points_df, factor=10), expected
    )


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    df = spark.range(70_000).selectExpr(
        "if(id < 30000, id DIV 10000, id DIV 23456 + 9) AS key", "id"
    )

    def count_group_rows(rows, group_starts):
        return rows.take(group_starts).set_column(
            1, "id", [np.diff([*group_starts, rows.num_rows])]
        )

    counts_df = map_groups(df, ("key",), ("id",), count_group_rows, "key long, id long")
    assert_same_rows(counts_df, df.groupBy("key").agg(count("*").alias("id")))
