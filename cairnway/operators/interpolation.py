"""Elevation interpolation from preceding and following fixes.

The input sequence determines the scope: a track, a recorded segment or an archive's whole timeline.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql.functions import coalesce, col, expr, lit, when

from cairnway.functions.geodesy import haversine_m
from cairnway.functions.numbers import round_half_away
from cairnway.operators.sequences import (
    Sequences,
    after,
    before,
    running_count,
    running_sum,
)
from cairnway.schemas import HAS_VALID_ELEVATION

# The independent variable for linear interpolation.
Axis = Literal["position", "time", "distance"]
# How to fill a row with anchors on one side only: null, its own value, the nearest elevation or linear extrapolation.
EdgeMode = Literal["empty", "keep", "hold", "extend"]

NOT_NEGATIVE = "ele >= 0"


def interpolate(
    fixes: Sequences,
    anchor_condition: str = HAS_VALID_ELEVATION,
    axis: Axis = "position",
    leading: EdgeMode = "hold",
    trailing: EdgeMode = "hold",
    fill_nulls: bool = True,
    decimals: int | None = None,
) -> Sequences:
    """Linearly interpolate `ele` for rows that fail `anchor_condition`, using the nearest rows that satisfy it.

    Adds `method`: 'kept', 'interpolated', 'edge', or 'none' if the elevation is left null. If two anchors
    have the same axis value, the earlier elevation is used. Only replaced values are rounded. If
    `fill_nulls` is false, nulls are preserved and only invalid elevations are replaced.
    """
    with_anchors = _with_axis(fixes, axis).with_columns(
        _anchor=f"if({anchor_condition}, struct(_x AS x, ele), NULL)"
    )
    with_neighbours = with_anchors.scan(
        _before=before("_anchor"), _after=after("_anchor")
    )
    if "extend" in (leading, trailing):
        with_neighbours = with_neighbours.scan(
            _before_2=before("if(_anchor IS NULL, NULL, _before)"),
            _after_2=after("if(_anchor IS NULL, NULL, _after)"),
        )
    estimate_sql = f"""CASE WHEN ele IS NULL AND NOT {fill_nulls} THEN NULL
                        WHEN _before IS NULL THEN {_edge_fill_sql(leading, "_after")}
                        WHEN _after IS NULL THEN {_edge_fill_sql(trailing, "_before")}
                        ELSE {_linear_interpolation_sql("_before", "_after")} END"""
    return (
        with_neighbours.with_columns(_estimate=estimate_sql)
        .with_columns(
            ele=coalesce("_anchor.ele", round_half_away("_estimate", decimals)),
            method="""CASE WHEN _anchor IS NOT NULL THEN 'kept'
                           WHEN _estimate IS NULL THEN 'none'
                           WHEN _before IS NULL OR _after IS NULL THEN 'edge'
                           ELSE 'interpolated' END""",
        )
        .drop(
            "_x", "_anchor", "_before", "_after", "_before_2", "_after_2", "_estimate"
        )
    )


def _with_axis(fixes: Sequences, axis: Axis) -> Sequences:
    if axis == "time":
        return fixes.with_columns(_x="unix_micros(time)")
    if axis == "position":
        return fixes.scan(_x=running_count())
    if axis == "distance":
        # Decimal sums are exact, so stationary fixes add no distance regardless of block boundaries.
        step_distance = coalesce(
            haversine_m("_from.lat", "_from.lon", "lat", "lon"), lit(0.0)
        ).cast("decimal(20, 12)")
        return (
            fixes.scan(_from=before("struct(lat, lon)"))
            .scan(_x=running_sum(step_distance))
            .drop("_from")
        )
    raise ValueError(f"Unknown axis {axis!r}")


def _linear_interpolation_sql(near: str, far: str) -> str:
    """Return SQL for the elevation on the line through two anchors, falling back to `near` if it is undefined."""
    fraction = f"try_divide(double(_x - {near}.x), double({far}.x - {near}.x))"
    return f"{near}.ele + coalesce(({far}.ele - {near}.ele) * {fraction}, 0)"


def _edge_fill_sql(mode: EdgeMode, nearest: str) -> str:
    sql_by_mode = {
        "empty": "NULL",
        "keep": "ele",
        "hold": f"{nearest}.ele",
        "extend": _linear_interpolation_sql(nearest, f"{nearest}_2"),
    }
    return sql_by_mode[mode]


def interpolate_by_adjacent_times(
    timeline: Sequences, fill_nulls: bool, decimals: int = 2
) -> Sequences:
    """Replace negative elevations with a weighted mean of the nearest non-negative ones before and after.

    The weight comes from the timestamps of the immediately adjacent rows, so a run of invalid elevations
    is not filled linearly; use `interpolate(axis="time")` for that. The result is null if those timestamps
    are equal. If `fill_nulls` is false, nulls and leading or trailing negative values are preserved.
    """
    valid_ele_sql = f"if({NOT_NEGATIVE}, ele, NULL)"
    with_neighbours = timeline.scan(
        _low=before(valid_ele_sql),
        _high=after(valid_ele_sql),
        _from=before("unix_micros(time)"),
        _to=after("unix_micros(time)"),
    )
    keep_condition = (
        NOT_NEGATIVE if fill_nulls else f"{NOT_NEGATIVE} OR ele + _low + _high IS NULL"
    )
    return (
        with_neighbours.with_columns(
            _mix="_low + (_high - _low) * try_divide(unix_micros(time) - _from, _to - _from)"
        )
        .with_columns(
            ele=when(expr(keep_condition), col("ele")).otherwise(
                round_half_away("_mix", decimals)
            )
        )
        .drop("_low", "_high", "_from", "_to", "_mix")
    )


def fill_midpoints(fixes: Sequences, decimals: int = 3) -> Sequences:
    """Replace null and negative elevations with the mean of the nearest non-null ones before and after.

    Negative neighbours are included. If only one side has a neighbour, its value is used.
    """
    midpoint = round_half_away("coalesce((_low + _high) / 2, _low, _high)", decimals)
    return (
        fixes.scan(_low=before("ele"), _high=after("ele"))
        .with_columns(ele=when(expr(NOT_NEGATIVE), col("ele")).otherwise(midpoint))
        .drop("_low", "_high")
    )
