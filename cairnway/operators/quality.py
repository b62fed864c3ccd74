"""Data quality checks, quality metrics and column profiling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import NumericType, TimestampType

from cairnway.functions import named_columns
from cairnway.operators.points import union_sources
from cairnway.operators.quantiles import compute_quantiles_from_counts
from cairnway.operators.skew import limit_sketch_partitions, join_summary
from cairnway.schemas import ARCHIVE_KEY, MAX_ELEVATION_M, MIN_ELEVATION_M, HAS_TIME
from cairnway.session import checkpoint

_MOMENTS = {
    "min_value": "min({number})",
    "max_value": "max({number})",
    "mean_value": "avg({number})",
    "std_value": "stddev_samp({number})",
}
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


@dataclass(frozen=True)
class Check:
    """A data quality check. Rows matching the `fails` predicate fail; if it is unset, `column` must be unique."""

    name: str
    column: str
    fails: str | None = None

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the failing rows or, for a uniqueness check, each duplicate value with its `count`."""
        if self.fails:
            return rows.where(self.fails)
        return (
            rows.where(f"`{self.column}` IS NOT NULL")
            .groupBy(self.column)
            .count()
            .where("count > 1")
        )


def not_null(column: str) -> Check:
    return Check(f"{column}_not_null", column, f"`{column}` IS NULL")


def not_negative(column: str) -> Check:
    return Check(f"{column}_not_negative", column, f"`{column}` < 0")


def in_range(column: str, low: float, high: float) -> Check:
    return Check(
        f"{column}_in_range", column, f"`{column}` < {low} OR `{column}` > {high}"
    )


def unique(column: str) -> Check:
    return Check(f"{column}_unique", column)


def run_checks(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return `rows_checked`, `failures` and `passed` for each check. All row-level checks share one scan."""
    row_level_counts = {
        check.name: f"count_if({check.fails})" for check in checks if check.fails
    }
    duplicate_counts = (
        check.failing(rows).agg(count("*").alias(check.name))
        for check in checks
        if not check.fails
    )
    counts = union_sources(
        rows.agg(*named_columns(rows_checked="count(*)", **row_level_counts)),
        *duplicate_counts,
    )
    return (
        counts.agg(*(F.max(name).alias(name) for name in counts.columns))
        .unpivot(
            "rows_checked", [check.name for check in checks], "check_name", "failures"
        )
        .selectExpr("check_name", "rows_checked", "failures", "failures = 0 AS passed")
    )


def elevation_count_aggregates() -> list[Column]:
    """Return aggregates that count `points` and their `known`, `missing`, `negative` and `too_high` elevations."""
    return named_columns(
        points="count(*)",
        known="count(ele)",
        missing="count(*) - count(ele)",
        negative=f"count_if(ele < {MIN_ELEVATION_M})",
        too_high=f"count_if(ele > {MAX_ELEVATION_M})",
    )


def elevation_quality(points: DataFrame) -> DataFrame:
    """Return elevation counts and percentages per archive, plus a grand total row with a null archive."""
    per_archive = points.groupBy(*ARCHIVE_KEY).agg(*elevation_count_aggregates())
    overall = per_archive.agg(
        *named_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in per_archive.columns[1:]}
        )
    )
    # Use integer arithmetic so that exact halves round up without floating-point error.
    percent_template = "((20000 * {} + points) DIV nullif(2 * points, 0)) / 100"
    percentages = named_columns(
        pct_known=percent_template.format("known"),
        pct_missing=percent_template.format("missing"),
    )
    return union_sources(per_archive, overall).select("*", *percentages)


def find_duplicate_timestamps(points: DataFrame) -> DataFrame:
    """Return each archive's duplicate timestamps, with counts of the distinct files and positions involved."""
    aggregates = named_columns(
        points="count(*)",
        files="count(DISTINCT source_file)",
        positions="count(DISTINCT lat, lon)",
        first_point_id="min(point_id)",
    )
    timestamp_key = (*ARCHIVE_KEY, "time")
    fixes = points.where(HAS_TIME).select(
        *timestamp_key, "point_id", "source_file", "lat", "lon"
    )
    duplicate_keys = (
        fixes.groupBy(*timestamp_key).count().where("count > 1").drop("count")
    )
    return (
        join_summary(fixes, duplicate_keys, timestamp_key, "left_semi")
        .groupBy(*timestamp_key)
        .agg(*aggregates)
    )


def _as_double_sql(rows: DataFrame, column: str) -> str | None:
    """Return SQL casting a numeric or timestamp column (as epoch seconds) to double, or None for other types."""
    data_type = rows.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return f"unix_micros(`{column}`) / 1e6"
    return f"double(`{column}`)" if isinstance(data_type, NumericType) else None


def _aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute one summary row per column in one scan. `aggregates` are SQL templates using `{column}` and `{number}`."""
    templates = {
        "row_count": "count(*)",
        "null_count": "count(*) - count({column})",
        **aggregates,
    }

    def build_struct_sql(name: str) -> str:
        substitutions = {
            "column": f"`{name}`",
            "number": _as_double_sql(rows, name) or "double(NULL)",
        }
        fields = ", ".join(
            f"{template.format(**substitutions)} AS {field}"
            for field, template in templates.items()
        )
        return f"struct('{name}' AS column_name, {fields})"

    return rows.selectExpr(
        f"array({', '.join(map(build_struct_sql, columns))}) AS profile"
    ).selectExpr("inline(profile)")


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null and distinct counts, range, mean, sample standard deviation and quartiles per column."""
    moments = _aggregate_per_column(rows, columns, **_MOMENTS)
    numeric_exprs = {name: _as_double_sql(rows, name) for name in columns}
    stack_args = ", ".join(
        (
            f"'{name}', string(NULL), {numeric_expr}"
            if numeric_expr
            else f"'{name}', string(`{name}`), double(NULL)"
        )
        for name, numeric_expr in numeric_exprs.items()
    )
    value_counts = checkpoint(
        rows.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, text, value)"
        )
        .where("text IS NOT NULL OR value IS NOT NULL")
        .groupBy("column_name", "text", "value")
        .count()
    )
    distinct_counts = value_counts.groupBy("column_name").agg(
        count("*").alias("distinct_count")
    )
    quartiles = compute_quantiles_from_counts(
        value_counts.where("value IS NOT NULL").drop("text"),
        ("column_name",),
        _QUARTILES,
    )
    joined = moments.join(distinct_counts, "column_name", "left").join(
        quartiles, "column_name", "left"
    )
    base_columns = ("column_name", "row_count", "null_count", "distinct_count")
    return joined.fillna(0, "distinct_count").select(
        *base_columns, *_MOMENTS, *_QUARTILES
    )


def profile_columns_approx(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null counts, and approximate distinct counts (within about 1%) and quartiles, in one scan."""
    probabilities = ", ".join(f"{probability}D" for probability in _QUARTILES.values())
    return _aggregate_per_column(
        limit_sketch_partitions(rows),
        columns,
        distinct_estimate="hll_sketch_estimate(hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), 14))",
        **{
            name: f"percentile_approx({{number}}, array({probabilities}), 1000)[{i}]"
            for i, name in enumerate(_QUARTILES)
        },
    )
