"""Distances on the sphere and on the WGS84 ellipsoid. Coordinates are in degrees, results in metres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_RADIUS_M = 6_371_000

# WGS84 ellipsoid parameters.
EQUATOR_RADIUS_M = 6_378_137
FLATTENING = 1 / 298.257223563
POLE_RADIUS_M = EQUATOR_RADIUS_M * (1 - FLATTENING)
ECCENTRICITY_SQ = FLATTENING * (2 - FLATTENING)
SECOND_ECCENTRICITY_SQ = ECCENTRICITY_SQ / (1 - ECCENTRICITY_SQ)

# Up to this many degrees on each axis, the closed-form formula is accurate to nine significant digits.
_SHORT_STEP_DEGREES = 0.5
# Within this many degrees of the antipode, fixed-point iteration converges slowly or not at all.
_ANTIPODE_DEGREES = 10


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance using the Earth's mean radius, or null if any coordinate is null."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    haversine = f"({lat_term} + {lon_term})"
    return F.expr(
        f"{2 * MEAN_RADIUS_M} * atan2(sqrt({haversine}), sqrt(greatest(1 - {haversine}, 0)))"
    )


def geodesic_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the geodesic distance on the ellipsoid, or null if any coordinate is null.

    Nearly all steps in a recording are short and use a closed-form formula. Only GPS spikes and
    flights need the more expensive iterative method.
    """
    lon_diff = f"least(abs({lon2} - {lon1}), 360 - abs({lon2} - {lon1}))"
    is_short_step = f"abs({lat2} - {lat1}) <= {_SHORT_STEP_DEGREES} AND {lon_diff} <= {_SHORT_STEP_DEGREES}"
    return F.expr(
        f"""CASE WHEN {is_short_step} THEN {_mid_latitude_sql(lat1, lat2, lon_diff)}
                 WHEN {lat1} + {lat2} + {lon_diff} IS NULL THEN NULL
                 WHEN {lat1} = {lat2} AND abs({lat1}) = 90 THEN 0D
                 ELSE {_vincenty_sql(lat1, lat2, lon_diff)} END"""
    )


def to_ecef(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return the ECEF `x`, `y` and `z` columns of a position on the ellipsoid, for `withColumns`.

    ECEF coordinates are continuous at the poles and the antimeridian. Over tens of metres, the
    Euclidean distance between two points matches the geodesic distance to within a nanometre.
    """
    normal_radius = f"{EQUATOR_RADIUS_M} / sqrt(1 - {ECCENTRICITY_SQ}D * pow(sin(radians({lat})), 2))"
    return {
        "x": F.expr(f"{normal_radius} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"{normal_radius} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"{normal_radius} * {1 - ECCENTRICITY_SQ}D * sin(radians({lat}))"),
    }


def _mid_latitude_sql(lat1: str, lat2: str, lon_diff: str) -> str:
    """Build SQL for Gauss's mid-latitude formula, including its second-order terms."""
    mid_lat = f"radians(({lat1} + {lat2}) / 2)"
    d_lat = f"radians({lat2} - {lat1})"
    d_lon = f"radians({lon_diff})"
    e2 = f"{SECOND_ECCENTRICITY_SQ}D"
    eta2 = f"({e2} * pow(cos({mid_lat}), 2))"
    scaled_d_lat_sq = f"pow({d_lat} / (1 + {eta2}), 2)"
    along_parallel = f"""{d_lon} * cos({mid_lat})
        * (1 - pow({d_lon} * sin({mid_lat}), 2) / 24 + (1 + 10 * {eta2} - 9 * {e2}) * {scaled_d_lat_sq} / 24)"""
    along_meridian = f"""{d_lat} / (1 + {eta2}) * cos({d_lon} / 2)
        * (1 + (1 - 2 * {eta2}) * pow({d_lon} * cos({mid_lat}), 2) / 24 + (2 * {eta2} - {e2}) * {scaled_d_lat_sq} / 8)"""
    normal_radius = f"{EQUATOR_RADIUS_M**2 / POLE_RADIUS_M}D / sqrt(1 + {eta2})"
    return (
        f"{normal_radius} * sqrt(pow({along_parallel}, 2) + pow({along_meridian}, 2))"
    )


def _with_bindings(sql: str, **bindings: dict[str, str]) -> str:
    """Wrap `sql` in let-style bindings, evaluating each group of expressions once and in order."""
    for name, expressions in reversed(bindings.items()):
        fields = ", ".join(f"'{field}', {expr}" for field, expr in expressions.items())
        sql = f"transform(array(named_struct({fields})), {name} -> {sql})[0]"
    return sql


def _vincenty_sql(lat1: str, lat2: str, lon_diff: str) -> str:
    """Build SQL for Vincenty's inverse method (1975), using bisection near the antipode.

    Solves for `omega`, the longitude difference on the auxiliary sphere.
    """
    f = f"{FLATTENING}D"
    beta1, beta2 = (f"atan((1 - {f}) * tan(radians({lat})))" for lat in (lat1, lat2))
    endpoint_terms = {
        "sin1": f"sin({beta1})",
        "cos1": f"cos({beta1})",
        "sin2": f"sin({beta2})",
        "cos2": f"cos({beta2})",
        "east": f"radians({lon_diff})",
        "opposite": f"abs({lat1} + {lat2}) < {_ANTIPODE_DEGREES} AND {lon_diff} > {180 - _ANTIPODE_DEGREES}",
    }
    # The azimuth is undefined at exactly opposite latitudes; an epsilon of about a centimetre breaks the tie.
    arc_terms = {
        "sine": """sqrt(pow(_ends.cos2 * sin(_guess.omega), 2) + if(_ends.opposite, 4e-18, 1e-300)
            + pow(_ends.cos1 * _ends.sin2 - _ends.sin1 * _ends.cos2 * cos(_guess.omega), 2))""",
        "cosine": "_ends.sin1 * _ends.sin2 + _ends.cos1 * _ends.cos2 * cos(_guess.omega)",
        "cross": "_ends.cos1 * _ends.cos2 * sin(_guess.omega)",
    }
    cos2_azimuth = "(1 - pow(_arc.cross / _arc.sine, 2))"
    sqrt_term = f"sqrt(1 + {SECOND_ECCENTRICITY_SQ}D * {cos2_azimuth})"
    geodesic_terms = {
        "sigma": "atan2(_arc.sine, _arc.cosine)",
        "mid": f"_arc.cosine - 2 * _ends.sin1 * _ends.sin2 / greatest({cos2_azimuth}, 1e-15)",
        "c": f"{f} / 16 * {cos2_azimuth} * (4 + {f} * (4 - 3 * {cos2_azimuth}))",
        "k": f"({sqrt_term} - 1) / ({sqrt_term} + 1)",
    }
    correction = "_arc.cosine * (2 * pow(_line.mid, 2) - 1)"
    update_terms = {
        "omega": f"""_ends.east + (1 - _line.c) * {f} * _arc.cross / _arc.sine
            * (_line.sigma + _line.c * _arc.sine * (_line.mid + _line.c * {correction}))""",
        "a": "(1 + pow(_line.k, 2) / 4) / (1 - _line.k)",
        "b": "_line.k * (1 - 3 * pow(_line.k, 2) / 8)",
    }
    distance_m = f"""{POLE_RADIUS_M}D * _fit.a * (_line.sigma - _fit.b * _arc.sine * (_line.mid + _fit.b / 4
        * ({correction} - _fit.b / 6 * _line.mid * (4 * pow(_arc.sine, 2) - 3) * (4 * pow(_line.mid, 2) - 3))))"""
    bisected_omega = "_guess.omega + signum(_fit.omega - _guess.omega) * (pi() - _ends.east) / pow(2, _step)"
    next_estimate = _with_bindings(
        f"""named_struct('omega', if(_ends.opposite, {bisected_omega}, _fit.omega), 'metres', {distance_m},
                         'done', abs(_fit.omega - _guess.omega) < 1e-14)""",
        _arc=arc_terms,
        _line=geodesic_terms,
        _fit=update_terms,
    )
    return _with_bindings(
        f"""aggregate(sequence(1, if(_ends.opposite, 52, 16)),
                      named_struct('omega', _ends.east, 'metres', 0D, 'done', false),
                      (_guess, _step) -> if(_guess.done, _guess, {next_estimate})).metres""",
        _ends=endpoint_terms,
    )
