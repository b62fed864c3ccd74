"""K-means clustering of tracks by speed, distance and duration."""

from __future__ import annotations

import json
import logging

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    from_json,
    lit,
    log1p,
    posexplode,
    stddev_pop,
)

from cairnway.functions import named_columns
from cairnway.models.features import uniform_hash_sql, track_features
from cairnway.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEATURES = ("median_kmh", "distance_m", "duration_s")

# An initialization occasionally places its centroids on a few outliers, so run several and keep the best.
_NUM_STARTS = 3
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.01
# Limit scaling parameters and sums to this many decimals so that summation order does not affect the model.
_DECIMALS = 7


def fit(tracks: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Fit k-means on standardized log features and return one row with the scaling parameters and centroids.

    Each step is a single aggregation shared by all initializations and is independent of partitioning.
    """
    moments = (
        [F.round(moment(log1p(name)), _DECIMALS) for name in FEATURES]
        for moment in (avg, stddev_pop)
    )
    means, stddevs = tracks.agg(*map(array, moments)).first()
    scaled_tracks = _with_scaled_features(tracks, means, stddevs)
    centroids = _init_centroids(scaled_tracks, num_clusters)
    for _ in range(_MAX_ITERATIONS):
        prev_centroids, (centroids, costs) = centroids, _update_centroids(
            scaled_tracks, centroids
        )
        if (
            np.linalg.norm(centroids - prev_centroids, axis=2).max()
            < _CONVERGENCE_TOLERANCE
        ):
            break
    else:
        log.warning(
            "The cluster centres have not settled after %d passes; the last ones are used",
            _MAX_ITERATIONS,
        )
    best_centroids = sorted(centroids[costs.argmin()].tolist())
    model_columns = named_columns(
        means=lit(means), deviations=lit(stddevs), centres=lit(best_centroids)
    )
    return tracks.sparkSession.range(1, numPartitions=1).select(*model_columns)


def assign(model: Row, tracks: DataFrame) -> DataFrame:
    """Add the `cluster_id` of the nearest centroid. Clusters are numbered from slowest to fastest."""
    scaled_tracks = _with_scaled_features(tracks, model.means, model.deviations)
    return _assign_nearest_centroids(scaled_tracks, np.array([model.centres])).select(
        *tracks.columns, "cluster_id"
    )


def _with_scaled_features(
    tracks: DataFrame, means: list[float], stddevs: list[float]
) -> DataFrame:
    scaling = zip(FEATURES, means, stddevs, strict=True)
    scaled_features = [
        (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaling
    ]
    return tracks.withColumn("place", array(scaled_features))


def _assign_nearest_centroids(
    scaled_tracks: DataFrame, centroids: np.ndarray
) -> DataFrame:
    """Return the nearest centroid's `cluster_id` and squared `distance` per track and initialization (`start`)."""
    centroid_sets = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    distance_sql = " + ".join(
        f"pow(place[{dim}] - centre[{dim}], 2)" for dim in range(len(FEATURES))
    )
    nearest_sql = f"array_min(transform(centres, (centre, id) -> struct({distance_sql} AS distance, id AS cluster_id)))"
    exploded = scaled_tracks.select(
        "*", posexplode(centroid_sets).alias("start", "centres")
    )
    return exploded.selectExpr("*", f"inline(array({nearest_sql}))")


def _init_centroids(scaled_tracks: DataFrame, num_clusters: int) -> np.ndarray:
    """Initialize centroids with k-means++, sampling tracks by squared distance to the nearest existing centroid."""
    first_centroids = scaled_tracks.selectExpr(
        *(f"min_by(place, {uniform_hash_sql(run)})" for run in range(_NUM_STARTS))
    ).first()
    centroids = np.array(first_centroids)[:, None]
    for cluster_id in range(1, num_clusters):
        weighted_sample = expr(
            f"max_by(place, try_divide(distance, -ln({uniform_hash_sql('start', cluster_id)})))"
        )
        new_centroids = [
            vector
            for _, vector in sorted(
                _assign_nearest_centroids(scaled_tracks, centroids)
                .groupBy("start")
                .agg(weighted_sample)
                .collect()
            )
        ]
        centroids = np.hstack([centroids, np.array(new_centroids)[:, None]])
    return centroids


def _update_centroids(
    scaled_tracks: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Lloyd iteration and return the new centroids and each initialization's sum of squared distances."""
    values = ["distance", *(f"place[{dim}]" for dim in range(len(FEATURES)))]
    sums = (
        expr(f"sum(bigint({value} * 1e{_DECIMALS})) / 1e{_DECIMALS}")
        for value in values
    )
    cluster_stats = (
        _assign_nearest_centroids(scaled_tracks, centroids)
        .groupBy("start", "cluster_id")
        .agg(count("*"), *sums)
    )
    centroids, costs = centroids.copy(), np.zeros(len(centroids))
    for run, cluster_id, size, cost, *feature_sums in sorted(cluster_stats.collect()):
        centroids[run, cluster_id] = np.array(feature_sums) / size
        costs[run] += cost
    return centroids, costs


def cluster_tracks(
    points: DataFrame, warehouse: Warehouse, num_clusters: int = 4
) -> DataFrame:
    """Fit and save `cluster_model`, and return each track's features and cluster assignment."""
    tracks = track_features(points, *FEATURES)
    if tracks.isEmpty():
        return tracks.withColumn("cluster_id", lit(0))
    return assign(
        warehouse.store("cluster_model", fit(tracks, num_clusters)).first(), tracks
    )
