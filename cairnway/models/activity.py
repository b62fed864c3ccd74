"""Classify a track's activity from its speed features. FIT recordings have no label, and some GPX labels are wrong."""

from __future__ import annotations

import logging
import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    element_at,
    expr,
    lit,
)

from cairnway.models.features import uniform_hash_sql, track_features
from cairnway.operators.points import ACTIVITIES
from cairnway.schemas import TRACK_KEY
from cairnway.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Speed quantiles are robust to spikes and stops.
FEATURES = ("slow_kmh", "median_kmh", "brisk_kmh", "fast_kmh")

# Hold out whole archives, because duplicate tracks within an archive would leak into the training set.
HOLDOUT_FILTER = "archive_id % 5 = 0"

_NUM_TREES = 20
_TREE_DEPTH = 5
_MIN_LEAF_TRACKS = 2
# Speed bins are 1/8 wide on a log scale; the last bin covers 130 km/h and above.
_NUM_BINS = 40
_BINNED_FEATURES = [
    f"int(least(floor(8 * log1p({name})), {_NUM_BINS - 1}))" for name in FEATURES
]
# Poisson(1) CDF of the number of times a track appears in a bootstrap sample.
_POISSON_CDF = list(accumulate(1 / (math.e * math.factorial(k)) for k in range(5)))


def train(labelled_tracks: DataFrame) -> DataFrame:
    """Train a random forest on tracks with features and a `label`, returning one row per tree.

    A single aggregation counts each tree's bootstrap sample by speed bins and label, and the trees are grown
    from that histogram. Quantiles are ordered, so it has under half a million rows for any number of tracks.
    The trees are kept shallow for robustness to label noise.
    """
    weight_exprs = (
        " + ".join(
            f"int({uniform_hash_sql(tree)} > {probability}D)"
            for probability in _POISSON_CDF
        )
        for tree in range(_NUM_TREES)
    )
    group_keys = [
        *map(expr, _BINNED_FEATURES),
        array_position(lit(list(ACTIVITIES)), col("label")) - 1,
    ]
    histogram = (
        labelled_tracks.groupBy(*group_keys)
        .agg(*(F.sum(expr(weight)) for weight in weight_exprs))
        .toArrow()
    )
    columns = np.array([column.to_numpy() for column in histogram.columns])
    bins, (classes,), bootstrap_counts = np.split(
        columns, [len(FEATURES), len(FEATURES) + 1]
    )
    trees = [
        {"tree": tree} | _grow_tree(bins, classes, counts, tree)
        for tree, counts in enumerate(bootstrap_counts)
    ]
    return labelled_tracks.sparkSession.createDataFrame(pa.Table.from_pylist(trees))


def _grow_tree(
    bins: np.ndarray, classes: np.ndarray, counts: np.ndarray, seed: int
) -> dict[str, list]:
    """Grow a complete binary tree level by level. Node n routes bins <= its threshold to 2n + 1, others to 2n + 2."""
    rng = np.random.default_rng(seed)
    nodes = np.zeros(len(classes), int)
    features = []
    thresholds = []
    for level in range(_TREE_DEPTH):
        left_counts = np.zeros((2**level, len(FEATURES), _NUM_BINS, len(ACTIVITIES)))
        np.add.at(
            left_counts,
            (nodes, np.arange(len(FEATURES))[:, None], bins, classes),
            np.broadcast_to(counts, bins.shape),
        )
        left_counts = left_counts.cumsum(axis=2)
        child_counts = np.stack([left_counts, left_counts[:, :, -1:] - left_counts])
        purity = (
            (child_counts**2).sum(axis=-1) / np.maximum(child_counts.sum(axis=-1), 1)
        ).sum(axis=0)
        feature_mask = (
            rng.random((2**level, len(FEATURES), 1)).argsort(axis=1)
            < len(FEATURES) // 2
        )
        purity *= feature_mask & (
            child_counts.sum(axis=-1).min(axis=0) >= _MIN_LEAF_TRACKS
        )
        feature, threshold = np.divmod(
            purity.reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        threshold[~purity.any(axis=(1, 2))] = _NUM_BINS
        nodes = 2 * nodes + (np.choose(feature[nodes], bins) > threshold[nodes])
        features = features + feature.tolist()
        thresholds = thresholds + threshold.tolist()
    leaves = np.full((2**_TREE_DEPTH, len(ACTIVITIES)), 0.01)
    np.add.at(leaves, (nodes, classes), counts)
    return {
        "features": features,
        "limits": thresholds,
        "leaves": (leaves / leaves.sum(axis=1, keepdims=True)).tolist(),
    }


def predict(model: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add `predicted` and `confidence` columns to tracks with features."""
    trees = [
        tuple(map(np.array, (tree.features, tree.limits, tree.leaves)))
        for tree in sorted(model.collect())
    ]

    def predict_proba(binned: pa.Array) -> pa.Array:
        bins = binned.flatten().to_numpy().reshape(-1, len(FEATURES)).T
        probabilities = 0
        for features, thresholds, leaves in trees:
            nodes = np.zeros(len(binned), int)
            for _ in range(_TREE_DEPTH):
                nodes = (
                    2 * nodes
                    + 1
                    + (np.choose(features[nodes], bins) > thresholds[nodes])
                )
            probabilities = probabilities + leaves[nodes - len(features)] / len(trees)
        return pa.array(list(probabilities))

    probabilities = arrow_udf(predict_proba, "array<double>")(
        array(*map(expr, _BINNED_FEATURES))
    )
    scored = tracks.withColumn("shares", probabilities).withColumn(
        "confidence", array_max("shares")
    )
    predicted_label = element_at(
        lit(list(ACTIVITIES)), expr("int(array_position(shares, confidence))")
    )
    return scored.withColumn("predicted", predicted_label).drop("shares")


def predict_activities(points: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train and save `activity_model`, predict each track's activity, and log the accuracy on held-out archives."""
    split_sql = f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN {HOLDOUT_FILTER} THEN 'test' ELSE 'train' END"
    tracks = track_features(points, *FEATURES, "label").withColumn(
        "role", expr(split_sql)
    )
    training_set = tracks.where("role = 'train'")
    if training_set.isEmpty():
        log.warning(
            "There are no labelled tracks to learn from; every activity is equally likely"
        )
    predictions = predict(
        warehouse.store("activity_model", train(training_set)), tracks
    )
    test_metrics = (
        predictions.where("role = 'test'")
        .selectExpr("count(*)", "avg(int(predicted = label))")
        .first()
    )
    log.info("Accuracy on %d held-out tracks: %s", *test_metrics)
    return predictions.select(*TRACK_KEY, "label", "role", "predicted", "confidence")
