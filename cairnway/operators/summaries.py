"""Summary statistics for tracks, trips and steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from cairnway.functions import named_columns
from cairnway.functions.geodesy import geodesic_m
from cairnway.functions.numbers import round_half_away
from cairnway.functions.times import seconds_between, utc_date
from cairnway.operators.copies import span_aggregates
from cairnway.operators.movement import (
    MAX_SPEED_KMH,
    sequence_by_track,
    deduplicate_timestamps,
    compute_track_steps,
    with_steps,
)
from cairnway.operators.points import normalize_activity
from cairnway.operators.quantiles import Quantiles, aggregate_with_quantiles
from cairnway.operators.segments import OUTLIER_GAP_FACTOR, PIECE_AGGREGATES
from cairnway.operators.sequences import Sequences, before
from cairnway.operators.skew import limit_sketch_partitions
from cairnway.schemas import ARCHIVE_KEY, HAS_VALID_ELEVATION, HAS_TIME, TRACK_KEY

TOTAL_COLUMNS = (
    "points",
    "start_time",
    "end_time",
    "duration_m",
    "distance_m",
    "speed_kmh",
)
STEP_STATISTICS = (
    "time_mean_sec",
    "time_median_sec",
    "time_max_sec",
    "time_std_sec",
    "time_p95_sec",
    "dist_mean_m",
    "dist_median_m",
    "dist_max_m",
    "dist_p95_m",
)

# Measure gaps in integer microseconds so that comparisons at the outlier threshold are exact.
_GAP_MICROS = "(unix_micros(time) - unix_micros(previous_time))"


def _total_aggregates() -> dict[str, Column | str]:
    duration_s = seconds_between("min(time)", "max(time)")
    distance_m = F.expr("coalesce(sum(distance_m), 0)")
    speed_kmh = try_divide(distance_m * 3.6, duration_s)
    return {
        "duration_m": duration_s / 60,
        "distance_m": distance_m,
        "speed_kmh": speed_kmh,
    }


def summarise_tracks(points: DataFrame) -> DataFrame:
    """Return each track's point count, time span, duration in minutes, great-circle distance and mean speed."""
    steps = with_steps(deduplicate_timestamps(sequence_by_track(points)))
    aggregates = named_columns(**PIECE_AGGREGATES, **_total_aggregates())
    return (
        steps.rows.groupBy(*TRACK_KEY)
        .agg(*aggregates)
        .select(*TRACK_KEY, *TOTAL_COLUMNS)
    )


def assess_gaps(
    paths: Sequences,
    gap_factor: float = OUTLIER_GAP_FACTOR,
    quantiles: Quantiles | None = None,
    **more: Column | str,
) -> DataFrame:
    """Return each track's time span and an `is_split_candidate` flag for outlier gaps.

    A track is flagged when its largest gap exceeds `gap_factor` times its median gap. `paths` must already
    have step columns. Additional `quantiles` and the aggregates in `more` are computed in the same aggregation.
    """
    all_quantiles = dict(quantiles or {})
    all_quantiles[_GAP_MICROS] = {
        "median_gap": 0.5,
        **all_quantiles.get(_GAP_MICROS, {}),
    }
    tracks = aggregate_with_quantiles(
        paths,
        all_quantiles,
        **span_aggregates(),
        **more,
        largest_gap=f"max({_GAP_MICROS})",
    )
    return tracks.withColumn(
        "is_split_candidate",
        F.expr(f"(largest_gap > {gap_factor} * median_gap) IS TRUE"),
    )


def describe_tracks(
    steps: Sequences, gap_factor: float = OUTLIER_GAP_FACTOR, **more: Column | str
) -> DataFrame:
    """Extend the output of `assess_gaps` with each track's totals and `STEP_STATISTICS`.

    Undefined statistics default to 0. Single-point tracks have no steps, so all their step statistics are null.
    """
    tracks = assess_gaps(
        steps,
        gap_factor,
        {
            _GAP_MICROS: {"p95_gap": 0.95},
            "distance_m": {"dist_median_m": 0.5, "dist_p95_m": 0.95},
        },
        **_total_aggregates(),
        **more,
        steps="nullif(count(previous_time), 0)",
        time_mean_sec="avg(time_delta)",
        time_std_sec="stddev_samp(time_delta)",
        dist_mean_m="avg(distance_m)",
        dist_max_m="max(distance_m)",
    )
    gap_columns = {
        "time_median_sec": "median_gap",
        "time_p95_sec": "p95_gap",
        "time_max_sec": "largest_gap",
    }
    return (
        tracks.withColumns(
            {
                name: F.expr(f"{micros_col} / 1e6")
                for name, micros_col in gap_columns.items()
            }
        )
        .withColumns(
            {
                name: F.expr(f"if(steps > 0, coalesce({name}, 0), NULL)")
                for name in STEP_STATISTICS
            }
        )
        .drop(*gap_columns.values())
    )


def compute_track_step_stats(points: DataFrame) -> DataFrame:
    """Return sampling interval and step length statistics for each track, with an outlier gap flag."""
    tracks = describe_tracks(
        with_steps(deduplicate_timestamps(sequence_by_track(points)))
    )
    return tracks.select(
        *TRACK_KEY, "points", "steps", *STEP_STATISTICS, "is_split_candidate"
    )


def estimate_step_quantiles(points: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return approximate quantiles of step duration (s), distance (m) and speed (km/h) by source type.

    Uses mergeable sketches, so each task shuffles only one small row per source and measure.
    """
    unpivot_expr = "stack(3, 'seconds', time_delta, 'metres', distance_m, 'kmh', speed_kmh) AS (measure_name, value)"
    percentiles_expr = (
        f"percentile_approx(value, array(0.5D, 0.95D, 0.99D), {round(1 / rank_error)})"
    )
    quantiles = {
        name: f"{percentiles_expr}[{i}]" for i, name in enumerate(("p50", "p95", "p99"))
    }
    return (
        limit_sketch_partitions(compute_track_steps(points).rows)
        .where("previous_time IS NOT NULL")
        .selectExpr("source", unpivot_expr)
        .groupBy("source", "measure_name")
        .agg(*named_columns(steps="count(*)", max_value="max(value)", **quantiles))
    )


def get_valid_slope_steps(
    points: DataFrame, min_distance_m: float, max_seconds: float = 300
) -> DataFrame:
    """Return steps with a reliable slope, along with their `activity` ('other' if unknown).

    A valid step lasts at most `max_seconds`, covers at least `min_distance_m` so that it has a direction,
    is not a speed outlier, and has a valid elevation at both ends.
    """
    steps = compute_track_steps(
        points.withColumn("ele", F.expr(f"if({HAS_VALID_ELEVATION}, ele, NULL)"))
    ).rows
    return steps.where(
        f"""time_delta <= {max_seconds} AND ele_change IS NOT NULL
            AND distance_m >= {min_distance_m} AND speed_kmh <= {MAX_SPEED_KMH}"""
    ).withColumn("activity", coalesce(normalize_activity(), lit("other")))


def summarise_gradient_bands(points: DataFrame) -> DataFrame:
    """Aggregate step count, distance, duration and speed by activity and 5% slope band.

    Band 0 covers 0 to 5%. Slopes steeper than 25% are clamped to bands -6 and 5.
    """
    band = F.expr("CAST(greatest(least(floor(20 * slope), 5), -6) AS int) AS band")
    aggregates = named_columns(
        steps="count(*)", distance_m="sum(distance_m)", seconds="sum(time_delta)"
    )
    bands = (
        get_valid_slope_steps(points, min_distance_m=1)
        .groupBy("activity", band)
        .agg(*aggregates)
    )
    return bands.withColumn("speed_kmh", F.expr("3.6D * distance_m / seconds"))


def describe_column(groups: Sequences, column: str, **more: Column | str) -> DataFrame:
    """Return a column's count, mean, sample standard deviation, min, max and exact quartiles per group."""
    quartiles = {f"{column}_p25": 0.25, f"{column}_p50": 0.5, f"{column}_p75": 0.75}
    agg_functions = {
        "count": "count",
        "mean": "avg",
        "std": "stddev_samp",
        "min": "min",
        "max": "max",
    }
    aggregates = {
        f"{column}_{name}": f"{function}({column})"
        for name, function in agg_functions.items()
    }
    stat_columns = [
        f"{column}_{name}"
        for name in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
    ]
    return aggregate_with_quantiles(
        groups, {column: quartiles}, **more, **aggregates
    ).select(*groups.keys, *more, *stat_columns)


def summarise_daily_slopes(raw_points: DataFrame) -> DataFrame:
    """Return the slope distribution per file and UTC day for raw, uncleaned points."""
    fixes = raw_points.where(HAS_TIME).withColumn("day", utc_date("time"))
    tracks = Sequences.of(fixes, ("file_id", "day", "track_fid"), ("time", "point_no"))
    steps = with_steps(deduplicate_timestamps(tracks), geodesic_m).rows
    group_keys = ("file_id", "day", *ARCHIVE_KEY)
    daily_slopes = Sequences.of(
        steps.select(*group_keys, "point_no", "slope"),
        group_keys,
        ("point_no",),
        tracks.size,
    )
    return describe_column(daily_slopes, "slope", points="count(*)").withColumnRenamed(
        "slope_count", "slopes"
    )


def compute_climb_totals(trips: Sequences) -> DataFrame:
    """Return each trip's ascent, descent and min/max elevation. Elevations must already be repaired."""
    measures = {
        "ascent_m": "sum(greatest(rise, 0))",
        "descent_m": "sum(greatest(-rise, 0))",
        "ele_min": "min(ele)",
        "ele_max": "max(ele)",
    }
    aggregates = {
        name: round_half_away(f"if(count(ele) > 0, {expr}, NULL)", 2)
        for name, expr in measures.items()
    }
    return (
        trips.scan(earlier=before("ele"))
        .with_columns(rise="ele - earlier")
        .rows.groupBy(*trips.keys)
        .agg(
            *named_columns(
                points="count(*)",
                repaired="count_if(method NOT IN ('kept', 'none'))",
                **aggregates,
            )
        )
    )


def compute_period_totals(cleaned_points: DataFrame) -> DataFrame:
    """Roll up cleaned points into trip count, kilometres and hours per archive by month, year and overall.

    Each trip is attributed to the UTC month in which it starts. Steps above `MAX_SPEED_KMH` add no distance.
    """
    has_valid_speed = f"3.6D * distance_meters / time_delta <= {MAX_SPEED_KMH}"
    trips = (
        cleaned_points.groupBy(*TRACK_KEY)
        .agg(
            *named_columns(
                points="count(*)",
                day=utc_date("min(time)").cast("string"),
                km=f"sum(if({has_valid_speed}, distance_meters, 0)) / 1000",
                hours=seconds_between("min(time)", "max(time)") / 3600,
            )
        )
        .where("points > 1")
    )
    return (
        trips.withColumn(
            "period", F.expr("explode(array(left(day, 7), left(day, 4), 'all'))")
        )
        .groupBy(*ARCHIVE_KEY, "period")
        .agg(
            *named_columns(
                trips="count(*)",
                distance_km="sum(km)",
                hours="sum(hours)",
                longest_km="max(km)",
            )
        )
    )
