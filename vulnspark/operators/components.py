"""Connected components by iterative graph contraction.

Nodes are ranked by hash. In each iteration every node follows its lowest-ranked neighbour for two
hops, and nodes that reach the same node are merged. Because the ranking is independent of the
graph structure, a chain shrinks by a constant fraction per iteration and a star collapses in one.
The number of iterations is logarithmic in the longest chain, and each processes less data than the
previous one. Based on Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.operators.joins import join_skewed
from vulnspark.sources.scratch import materialize, materialize_with_metrics


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Connect each ``group`` with one edge from every ``node`` to its lowest-ranked node."""
    hubs = memberships.groupBy("group").agg(
        F.min(_with_hash_rank("node"))["id"].alias("b"), F.count("*").alias("n_nodes")
    )
    spokes = memberships.withColumnRenamed("node", "a")
    return join_skewed(spokes, hubs.filter("n_nodes > 1"), "group").select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for both endpoints of each edge ``(a, b)`` with ``a != b``.

    A component is labelled with its lowest-ranked node.
    """
    edges = materialize(edges.filter("a != b"))
    merge_maps = []
    while True:
        merge_maps.append(materialize(_compute_merge_targets(edges)))
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, merge_maps[-1]), edges=F.count("*")
        )
        if metrics["edges"] == 0:
            return _propagate_labels(merge_maps)


def _with_hash_rank(node_col: str) -> Column:
    return F.struct(F.xxhash64(node_col).alias("rank"), F.col(node_col).alias("id"))


def _compute_merge_targets(edges: DataFrame) -> DataFrame:
    min_endpoint = F.least(_with_hash_rank("a"), _with_hash_rank("b")).alias("offer")
    parents = (
        edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("offer")["id"].alias("via"))
    )
    return join_skewed(parents, parents.toDF("via", "component"), "via").select(
        "node", "component"
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = join_skewed(
            edges, merge_map.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    endpoints = [
        F.least("new_a", "new_b").alias("a"),
        F.greatest("new_a", "new_b").alias("b"),
    ]
    return edges.filter("new_a != new_b").select(*endpoints).distinct()


def _propagate_labels(merge_maps: list[DataFrame]) -> DataFrame:
    """Propagate the final labels from the last (smallest) iteration back to the first."""
    labels = merge_maps[-1]
    for merge_map in reversed(merge_maps[:-1]):
        joined = join_skewed(
            merge_map, labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
