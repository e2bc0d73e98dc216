"""Compute the top-k rows for many time ranges at once, without a range join.

Time is divided into nested buckets from one microsecond to about a decade, and the top ``k`` rows
of each bucket are computed once. Any range decomposes exactly into at most a few hundred buckets,
so its result is a subset of their top rows, which an equi-join retrieves. The cost scales with the
number of rows plus the number of ranges, never with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.conversions import seconds_between, time_literal
from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.operators.ranking import top_k_per_group
from vulnspark.sources.scratch import materialize_all

_MICROS_PER_SECOND = 10**6
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
# Bucket widths in microseconds. Each divides the next, and most align with clock units, so the
# common case of a date-only bound needs no bucket between a microsecond and a day.
_SUB_DAY_WIDTHS = (
    1,
    100,
    10**4,
    _MICROS_PER_SECOND,
    60 * _MICROS_PER_SECOND,
    3600 * _MICROS_PER_SECOND,
)
_WHOLE_DAY_WIDTHS = (
    _MICROS_PER_DAY,
    16 * _MICROS_PER_DAY,
    256 * _MICROS_PER_DAY,
    4096 * _MICROS_PER_DAY,
)
_BUCKET_WIDTHS = (*_SUB_DAY_WIDTHS, *_WHOLE_DAY_WIDTHS)


def top_k_per_range(
    df: DataFrame,
    ranges: DataFrame,
    group: Sequence[str],
    time: str,
    k: int,
    amount: str,
    label: str,
) -> DataFrame:
    """For each distinct range, return the top ``k`` rows of its group that fall within it.

    ``ranges`` has the group columns and the inclusive time bounds ``lower`` and ``upper``. The
    result has those columns, the amount and label columns, and the rank ``place``.
    """
    bucket_key = [*group, "width", "bucket"]
    range_key = [*group, "lower", "upper"]
    with_offsets = df.select(
        *group, amount, label, _to_offset_micros(F.col(time)).alias("tick")
    )
    range_buckets = _covering_buckets(
        ranges.select(*range_key).filter("lower <= upper").distinct()
    )
    with_offsets, range_buckets = materialize_all(with_offsets, range_buckets)

    def top_k_per_bucket(bucketed_df: DataFrame) -> DataFrame:
        return top_k_per_group(bucketed_df, bucket_key, k, amount, label).drop("place")

    # Only a day's top k can be in a wider bucket's top k, and few sub-day buckets are queried.
    daily_top_k = top_k_per_bucket(_assign_buckets(with_offsets, [_MICROS_PER_DAY]))
    bucketed_dfs = [
        _assign_buckets(with_offsets, _SUB_DAY_WIDTHS),
        _assign_buckets(daily_top_k, _WHOLE_DAY_WIDTHS),
    ]
    queried_buckets = range_buckets.select(*bucket_key).distinct()
    bucket_top_k = top_k_per_bucket(
        join_skewed(union_all(bucketed_dfs), queried_buckets, bucket_key, "left_semi")
    )
    candidates = join_skewed(range_buckets, bucket_top_k, bucket_key).select(
        *range_key, amount, label
    )
    return top_k_per_group(candidates, range_key, k, amount, label)


def _assign_buckets(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    per_width = df.withColumn(
        "width", F.explode(F.lit(list(widths)).cast("array<bigint>"))
    )
    return per_width.withColumn("bucket", F.expr("tick div width"))


def _to_offset_micros(time: Column) -> Column:
    """Convert a time to microseconds since the day before 0001-01-01, so it is never negative."""
    origin = time_literal("0001-01-01") - F.expr("interval 1 day")
    return (seconds_between(origin, time) * _MICROS_PER_SECOND).cast("bigint")


def _covering_buckets(ranges: DataFrame) -> DataFrame:
    """Decompose each range into the buckets it fully contains, excluding those whose parent it does."""
    widths = F.lit(list(_BUCKET_WIDTHS)).cast("array<bigint>")
    start_bucket = F.expr("(start + width - 1) div width")
    end_bucket = F.expr("stop div width")
    parent_start = F.expr("(start + wider - 1) div wider * (wider div width)")
    parent_end = F.expr("stop div wider * (wider div width)")

    def half_open_range(low: Column, high: Column) -> Column:
        return F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array())

    boundary_buckets = F.concat(
        half_open_range(start_bucket, parent_start),
        half_open_range(parent_end, end_bucket),
    )
    buckets = F.when(parent_start < parent_end, boundary_buckets).otherwise(
        half_open_range(start_bucket, end_bucket)
    )
    return (
        ranges.withColumns(
            {
                "start": _to_offset_micros(F.col("lower")),
                "stop": _to_offset_micros(F.col("upper")) + 1,
            }
        )
        .select("*", F.posexplode(widths).alias("level", "width"))
        .withColumn("wider", F.get(widths, F.col("level") + 1))
        .select(*ranges.columns, "width", F.explode(buckets).alias("bucket"))
    )
