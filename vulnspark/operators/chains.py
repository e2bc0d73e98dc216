"""Resolve pointer chains to their terminal nodes by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.sources.scratch import materialize_with_metrics


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Return ``node``, ``end`` and ``hops`` for each node, omitting nodes that lead into a cycle.

    ``pointers`` has one row per ``node``, with the ``target`` it points to. A chain ends at the
    first target that has no row. Each iteration doubles the distance covered by unresolved nodes,
    so a chain of a million takes twenty iterations. Every iteration resolves at least the
    unresolved node nearest to the end of each acyclic chain, so once an iteration resolves none,
    only nodes that lead into cycles remain.
    """
    has_pointer = pointers.select(
        F.col("node").alias("target"), F.lit(True).alias("goes_on")
    )
    paths = join_skewed(pointers, has_pointer, "target", "left").select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.isnull("goes_on").alias("done"),
    )
    resolved_dfs = []
    while True:
        paths, counts = materialize_with_metrics(
            paths, done=F.count_if("done"), all=F.count("*")
        )
        resolved_dfs.append(paths.filter("done"))
        if counts["done"] in (0, counts["all"]):
            return union_all(resolved_dfs).select(
                "node", F.col("target").alias("end"), "hops"
            )
        next_hops = union_all([*resolved_dfs[:-1], paths]).toDF(
            "target", "next", "further", "done"
        )
        paths = join_skewed(
            paths.filter("not done").drop("done"), next_hops, "target"
        ).select(
            "node",
            F.col("next").alias("target"),
            F.expr("hops + further").alias("hops"),
            "done",
        )
