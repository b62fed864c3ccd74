"""Rounding and grid cell indexing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

# Values this close to a rounding midpoint count as ties, so that floating-point summation order
# cannot affect how a mean is rounded.
HALF_TOLERANCE = 1e-9

# Adding exactly 0.5 would round the largest double below 0.5 up to the next integer.
_JUST_UNDER_HALF = math.nextafter(0.5, 0)
# Doubles at or above this magnitude have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = 2**52


def round_half_away(value: str, decimals: int | None) -> Column:
    """Round half away from zero, or return the value unchanged if `decimals` is None."""
    if decimals is None:
        return expr(value)
    scale = 10**decimals
    units = f"floor(abs({value}) * {scale} + {0.5 + HALF_TOLERANCE * scale}D)"
    return expr(
        f"if(abs({value}) < {_INTEGRAL_DOUBLE_THRESHOLD / scale}D, signum({value}) * {units} / {scale} + 0D, {value})"
    )


def round_to_integer(value: str) -> Column:
    """Round a value of any magnitude to the nearest integer, half away from zero, and return a double."""
    return when(
        F.abs(expr(value)) < _INTEGRAL_DOUBLE_THRESHOLD, cell_index(value, 1)
    ).otherwise(expr(value))


def cell_index(
    degrees: str, cells_per_degree: int | str, half_even: bool = False
) -> Column:
    """Return the index of the grid cell containing a coordinate.

    Recorded coordinates often lie exactly on a cell boundary. Ties round away from zero unless
    `half_even` is set. The scaled value is rounded as a double, which avoids decimal arithmetic.
    """
    scaled = f"({degrees} * {cells_per_degree})"
    if half_even:
        return expr(f"CAST(rint({scaled}) AS bigint)")
    return expr(f"CAST({scaled} + signum({degrees}) * {_JUST_UNDER_HALF}D AS bigint)")


def grid_cell(
    cells_per_degree: int | str, half_even: bool = False
) -> dict[str, Column]:
    """Return the `lat_cell` and `lon_cell` columns of a point, for `withColumns`."""
    return {
        f"{axis}_cell": cell_index(axis, cells_per_degree, half_even)
        for axis in ("lat", "lon")
    }
