"""Log-linear regression of speed on slope."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairnway.functions import named_columns
from cairnway.operators.summaries import get_valid_slope_steps


def speed_by_slope(
    points: DataFrame, min_distance_m: float = 5, max_slope: float = 0.3
) -> DataFrame:
    """Fit a least-squares line of ln(km/h) on slope per activity. The fit is null if either variable is constant."""
    has_variance = "min(slope) < max(slope) AND min(speed_kmh) < max(speed_kmh)"
    functions = {
        "intercept": "regr_intercept",
        "coefficient": "regr_slope",
        "r_squared": "regr_r2",
    }
    regression_aggs = {
        name: f"if({has_variance}, {function}(ln(speed_kmh), slope), NULL)"
        for name, function in functions.items()
    }
    steps = get_valid_slope_steps(points, min_distance_m).where(
        f"abs(slope) <= {max_slope}D"
    )
    return steps.groupBy("activity").agg(
        *named_columns(steps="count(*)", **regression_aggs)
    )
