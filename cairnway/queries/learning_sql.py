"""DuckDB reference implementations of the queries in `queries.learning` that can be expressed in SQL."""

from cairnway.queries.common_sql import PATH_STEPS, TRACK
from cairnway.queries.movement_sql import VALID_SLOPE_STEPS

SPEED_BY_SLOPE = f"""
WITH {VALID_SLOPE_STEPS},
lines AS (
    SELECT activity, count(*) AS steps, min(slope) < max(slope) AND min(kmh) < max(kmh) AS varies,
           covar_pop(ln(kmh), slope) / var_pop(slope) AS b, avg(ln(kmh)) - b * avg(slope) AS a,
           pow(corr(ln(kmh), slope), 2) AS r
    FROM graded WHERE metres >= 5 AND abs(slope) <= 0.3 GROUP BY activity)
SELECT activity, steps, if(varies, a, NULL) AS intercept, if(varies, b, NULL) AS coefficient,
       if(varies, r, NULL) AS r_squared
FROM lines"""


def _gram_schmidt_step_cte(step: int) -> str:
    """Build the CTE for one Gram-Schmidt step, orthogonalising subsequent features against feature `step`."""
    residual_exprs = ", ".join(
        f"f{i} - f{step} * regr_slope(f{i}, f{step}) OVER () AS f{i}"
        for i in range(step + 1, 4)
    )
    return f"features_{step + 1} AS (SELECT * REPLACE ({residual_exprs}) FROM features_{step})"


UNUSUAL_TRACKS = f"""
WITH {PATH_STEPS},
features_0 AS (
    SELECT {TRACK}, ln(1 + median(secs)) AS f0, ln(1 + max(secs)) AS f1,
           ln(1 + median(kmh)) AS f2, ln(1 + max(kmh)) AS f3
    FROM steps GROUP BY ALL HAVING count(*) >= 10),
{", ".join(_gram_schmidt_step_cte(step) for step in range(3))}
SELECT {TRACK}, {" + ".join(f"pow(f{i} - avg(f{i}) OVER (), 2) / var_samp(f{i}) OVER ()" for i in range(4))} AS score,
       score > 18.47 AS is_unusual
FROM features_3"""
