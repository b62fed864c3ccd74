"""Tests that approximate queries match the exact results within their stated error bounds."""

import numpy as np

from cairnway.queries import movement, reports
from cairnway.queries.common_sql import PATH_STEPS, POSITIONED, cell
from cairnway.queries.reports_sql import COLUMN_PROFILE
from tests.builders import collect_rows
from tests.compare import run_sql


def assert_rank(values, estimate, quantile, rank_error):
    tolerance = 1e-9 * abs(estimate) if abs(estimate) < 1e6 else 0
    assert np.mean(values < estimate - tolerance) <= quantile + rank_error
    assert np.mean(values <= estimate + tolerance) >= quantile - rank_error


def test_approximate_profile(spark, data_dir):
    exact = {
        row["column_name"]: row for row in run_sql(COLUMN_PROFILE, data_dir).to_pylist()
    }
    points_table = run_sql(
        "SELECT * REPLACE (epoch_us(time) / 1e6 AS time) FROM gps_points", data_dir
    )
    for row in collect_rows(reports.profile_points_approx(spark, data_dir)):
        expected = exact.pop(row["column_name"])
        assert (row["row_count"], row["null_count"]) == (
            expected["row_count"],
            expected["null_count"],
        )
        assert abs(row["distinct_estimate"] - expected["distinct_count"]) <= max(
            2, 0.05 * expected["distinct_count"]
        )
        for name, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            if expected[name] is None:
                assert row[name] is None
            else:
                assert_rank(
                    points_table[row["column_name"]].drop_null().to_numpy(),
                    row[name],
                    quantile,
                    0.01,
                )
    assert not exact


def test_step_quantiles(spark, data_dir):
    sql = f"WITH {PATH_STEPS} SELECT source, secs AS seconds, metres, kmh FROM steps WHERE time0 IS NOT NULL"
    steps = run_sql(sql, data_dir).to_pandas()
    rows = collect_rows(movement.step_quantiles_approx(spark, data_dir))
    assert len(rows) == 3 * steps.source.nunique()
    for row in rows:
        values = steps[steps.source == row["source"]][row["measure_name"]].to_numpy()
        assert row["steps"] == len(values)
        assert np.isclose(row["max_value"], values.max())
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            assert_rank(values, row[name], quantile, 0.002)


def test_cells_covered(spark, data_dir):
    sql = f"""SELECT archive_id, year, count(*) AS points, count(DISTINCT (lat_cell, lon_cell)) AS cells
              FROM (SELECT *, year(time) AS year, {cell(10000)} FROM gps_points WHERE time IS NOT NULL AND {POSITIONED})
              GROUP BY CUBE (archive_id, year)"""
    exact = {
        (row["archive_id"], row["year"]): row
        for row in run_sql(sql, data_dir).to_pylist()
    }
    for row in collect_rows(reports.cells_covered_approx(spark, data_dir)):
        expected = exact.pop((row["archive_id"], row["year"]))
        assert row["points"] == expected["points"]
        assert abs(row["cells_estimate"] - expected["cells"]) <= max(
            3, 0.05 * expected["cells"]
        )
    assert not exact
