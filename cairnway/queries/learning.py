"""Queries that train and apply machine learning models on track data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.models import activity, clusters, ground, network, outliers, speed
from cairnway.queries import read_gps_points, get_warehouse
from cairnway.sources.inputs import read_table


def predict_track_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each track's activity with a model trained on the movement features of labelled tracks."""
    return activity.predict_activities(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )


def cluster_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group tracks into four clusters by speed, distance and duration."""
    return clusters.cluster_tracks(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )


def score_unusual_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute an outlier score for each track from its sampling intervals and speeds."""
    return outliers.score_tracks(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )


def fit_speed_by_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log speed on slope for each activity."""
    return speed.speed_by_slope(read_gps_points(spark, data_dir))


def learn_elevation_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a ground elevation model and apply it to held-out points and points without a valid elevation."""
    terrain_df = read_table(spark, data_dir, "terrain_cells")
    return ground.learn_ground_heights(
        read_gps_points(spark, data_dir), terrain_df, get_warehouse(spark, output)
    )


def learn_path_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer the path network from the tracks as centre lines between junctions, with elevations."""
    return network.learn_network(
        read_gps_points(spark, data_dir), get_warehouse(spark, output)
    )
