"""Aggregate the intervals that cover each point, without a range join.

Values are indexed in sorted order, and each index interval is decomposed into aligned blocks with
power-of-two lengths, as in a segment tree. The blocks are aggregated, and each point looks up the
block that contains it at each level. Both sides therefore grow only by a logarithmic factor,
however many intervals overlap.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.operators.joins import join_skewed
from vulnspark.sources.scratch import materialize, materialize_with_metrics

# Number of low bits in which ``monotonically_increasing_id`` stores the row's partition offset.
_ROW_BITS = 33


def with_sorted_index(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add a zero-based sort index ``number``, without a single-task sort."""
    sorted_df = df.distinct().orderBy(*df.columns)
    with_ids = materialize(
        sorted_df.withColumn("mark", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("mark", _ROW_BITS)
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=0,
    )
    row_index = F.lit(list(offsets))[partition_id] + F.col("mark") % 2**_ROW_BITS
    return with_ids.select(*df.columns, row_index.alias("number"))


def trim_overlaps(intervals: DataFrame, key_col: str) -> DataFrame:
    """Trim half-open intervals from ``low`` to ``high`` so that they are disjoint for each key."""
    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_low = F.greatest("low", F.max("high").over(preceding_window))
    return (
        intervals.filter("low < high")
        .withColumn("low", trimmed_low)
        .filter("low < high")
    )


def aggregate_covering_intervals(
    points: DataFrame, intervals: DataFrame, value_col: str
) -> DataFrame:
    """Return each distinct point with the ``count`` of intervals that cover its ``number``.

    ``greatest`` is the maximum of ``value_col`` over those intervals.
    """
    block_size = F.expr("shiftleft(1L, level)")
    start_block = _block_index(F.col("low") + block_size - 1)
    end_block = _block_index(F.col("high"))
    # Emit a boundary block at this level unless it merges with its sibling into a larger block.
    boundary_blocks = F.array(
        F.when(start_block % 2 == 1, start_block),
        F.when(end_block % 2 == 1, end_block - 1),
    )
    max_level = F.length(F.bin(F.col("high") - F.col("low"))) - 1
    blocks, metrics = materialize_with_metrics(
        intervals.withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
        .filter(start_block < end_block)
        .select(
            "level",
            F.explode(F.array_compact(boundary_blocks)).alias("block"),
            value_col,
        )
        .groupBy("level", "block")
        .agg(F.count("*").alias("count"), F.max(value_col).alias("greatest")),
        top_level=F.max("level"),
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(metrics["top_level"] or 0)))
    point_blocks = points.withColumn("level", levels).withColumn(
        "block", _block_index(F.col("number"))
    )
    return (
        join_skewed(point_blocks, blocks, ["level", "block"], "left")
        .groupBy(*points.columns)
        .agg(F.sum("count").alias("count"), F.max("greatest").alias("greatest"))
        .fillna({"count": 0})
    )


def _block_index(position: Column) -> Column:
    """Return the index of the block that contains ``position`` at the row's ``level``."""
    return F.call_function("shiftright", position, F.col("level"))
