"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cairnway.operators.skew import skew_join
from cairnway.session import checkpoint, task_rows
from cairnway.sources.filesystem import checkpoint_as_table


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`, both bigint) with `component`, the smallest node id in its component.

    Each node is merged into the neighbour with the lowest hash, itself included. This shrinks the graph by a
    constant factor regardless of topology, so even a long chain takes a logarithmic number of contractions.
    Once the graph fits in a single task, it is solved there with union-find.
    """
    edges = checkpoint(edges.select("a", "b"))
    num_edges = edges.count()
    if num_edges <= task_rows(edges.sparkSession):
        return checkpoint(
            edges.coalesce(1).mapInArrow(_union_find, "node bigint, component bigint")
        )

    neighbourhoods = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    )
    min_hash_neighbour = expr(f"min_by(other, xxhash64({seed}, other)) AS leader")
    assignments = checkpoint_as_table(
        neighbourhoods.groupBy("node").agg(min_hash_neighbour)
    )
    # Label each merged group with its smallest node id, so the final label is the component's minimum.
    labels = assignments.groupBy("leader").agg(expr("min(node) AS least"))
    labelled = skew_join(assignments, labels, ("leader",), "inner", ("node",))
    leaders = checkpoint_as_table(labelled.selectExpr("node", "least AS leader"))
    for endpoint, other in (("a", "b"), ("b", "a")):
        relabelled = skew_join(
            edges,
            leaders.toDF(endpoint, "leader"),
            (endpoint,),
            "inner",
            (other,),
            num_edges,
        )
        edges = relabelled.selectExpr(f"leader AS {endpoint}", other)
    contracted = (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    leader_components = connected_components(contracted, seed + 1).toDF(
        "leader", "component"
    )
    node_components = skew_join(
        leaders, leader_components, ("leader",), spread_by=("node",)
    )
    return checkpoint(
        node_components.selectExpr("node", "coalesce(component, leader) AS component")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )
