"""Joins and unions that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df`` (any number of rows per key) to ``lookup_df`` (a few rows per key).

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides are shuffled specifically for that join. It skips the optimization when a side is already
    partitioned by an aggregation on the key, or when the next operator would reuse the join's
    partitioning. Adding the key's hash to the join keys prevents both cases. Spark can still
    broadcast a side that turns out to be small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys)
    left, right = (
        df.withColumn("_key_hash", key_hash) for df in (skewed_df, lookup_df)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
