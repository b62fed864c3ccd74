import pytest

from cairnway.operators.bloom import FILTER_WORDS, bloom_semi_join
from cairnway.operators.grid import fill_from_grid
from cairnway.session import TASK_ROWS_CONF
from tests.compare import assert_same_rows
from tests.event_log import recorded


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(1, 1), (1000, 0.05), (2**21, 0.0001)]
)
def test_bloom_join_has_no_false_negatives_and_bounded_false_positives(
    spark, words, most_strangers
):
    session = spark.newSession()
    session.conf.set(FILTER_WORDS, words)
    filtered_df = bloom_semi_join(
        session.range(-100_000, 8000), session.range(8000), "id"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert (true_positives, false_positives <= most_strangers * 100_000) == (8000, True)


def test_large_grid_fill_shuffles_only_required_cells(spark, tmp_path, limit_task_rows):
    points_df = spark.range(100_000).selectExpr(
        "id AS point_id",
        "id DIV 2 / 1e4 AS lat",
        "3D AS lon",
        "if(id % 100 = 0, NULL, id / 7) AS ele",
    )
    broadcast_result = fill_from_grid(points_df).toArrow()
    limit_task_rows(3000)
    with recorded(spark, tmp_path) as metrics:
        assert_same_rows(fill_from_grid(points_df), broadcast_result)
    # Expect about 1,000 rows each for filter words, cells and points; the full grid has 50,000 cells.
    assert metrics.shuffled < 3500


def test_grid_fill_still_filters_when_required_cells_exceed_bloom_capacity(
    spark, tmp_path
):
    def make_points_df(session):
        return session.range(100_000).selectExpr(
            "id AS point_id",
            "id DIV 2 / 1e4 AS lat",
            "-3D AS lon",
            "if(id < 4000 AND id % 2 = 0, NULL, id / 7) AS ele",
        )

    session = spark.newSession()
    session.conf.set(FILTER_WORDS, 16)
    session.conf.set(TASK_ROWS_CONF, 6000)
    with recorded(spark, tmp_path) as metrics:
        filled = fill_from_grid(make_points_df(session)).toArrow()
    assert_same_rows(fill_from_grid(make_points_df(spark)), filled)
    # Expect 2,000 cells, 2,000 points and some false positives; a saturated filter would pass all 50,000 cells.
    assert metrics.shuffled < 8000
