"""Score tracks by Mahalanobis distance to detect faulty recordings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from cairnway.models.features import track_features
from cairnway.schemas import TRACK_KEY
from cairnway.sources.warehouse import Warehouse

FEATURES = ("median_gap_s", "max_gap_s", "median_kmh", "max_kmh")
_LOG_FEATURES = [f"log1p({name})" for name in FEATURES]

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.47

# An eigenvalue below this fraction of the largest is treated as rounding noise.
_SINGULARITY_TOLERANCE = 1e-12


def fit(tracks: DataFrame) -> DataFrame:
    """Return a single-row model with the `mean` vector and sample `covariance` of the log-transformed features."""
    means = ", ".join(f"avg({feature})" for feature in _LOG_FEATURES)
    covariances = ", ".join(
        f"covar_samp({a}, {b})" for a in _LOG_FEATURES for b in _LOG_FEATURES
    )
    return tracks.selectExpr(
        f"array({means}) AS mean", f"array({covariances}) AS covariance"
    )


def score(model: Row, tracks: DataFrame) -> DataFrame:
    """Add `score` (the squared Mahalanobis distance) and `is_unusual`. Both are null if the covariance is singular."""
    distance_sql = "double(NULL)"
    if None not in model.covariance:
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.reshape(model.covariance, (len(FEATURES), -1))
        )
        if eigenvalues[0] > _SINGULARITY_TOLERANCE * max(
            eigenvalues[-1], _SINGULARITY_TOLERANCE
        ):
            centred = [
                f"({feature} - {mean}D)"
                for feature, mean in zip(_LOG_FEATURES, model.mean, strict=True)
            ]
            whitened = (
                " + ".join(
                    f"{weight}D * {feature}"
                    for weight, feature in zip(weights, centred, strict=True)
                )
                for weights in (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
            )
            distance_sql = " + ".join(f"pow({component}, 2)" for component in whitened)
    return tracks.withColumn("score", expr(distance_sql)).withColumn(
        "is_unusual", col("score") > OUTLIER_THRESHOLD
    )


def score_tracks(points: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit and store `outlier_model`, then score every track with it."""
    tracks = track_features(points, *FEATURES)
    return score(warehouse.store("outlier_model", fit(tracks)).first(), tracks).select(
        *TRACK_KEY, "score", "is_unusual"
    )
