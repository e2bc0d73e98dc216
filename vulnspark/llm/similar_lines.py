"""Exact Jaccard self-join in Spark SQL functions that finds lines similar to an earlier line.

With each line's words sorted by ascending frequency, two similar lines must share a prefix word
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). Only
these prefixes are shuffled. Candidate pairs are filtered by length, by the position of the shared
word and by a 128-bit parity signature (Sandes, Teodoro and Melo, "Bitmap filter", 2020). The
filters produce no false negatives, and the remaining pairs are verified on the full word sets.

One earlier match is enough to mark a line as a duplicate, so the join avoids enumerating all pairs
within a group of near duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.llm.frames import typed_literal, settle
from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.session import session_settings, get_shuffle_partitions

# Word frequencies are stored in a hash table embedded in the query plan. Words that collide in a
# cell have their frequency overestimated, which affects performance but not results.
_FEWEST_CELL_BITS, _MOST_CELL_BITS = 10, 20
_LINES_PER_CELL = 8
_LEVELS_PER_DOUBLING = 4
# Maximum number of 8-byte line ids to broadcast for a semi join.
_MAX_BROADCAST_IDS = 2_000_000

_FIRST_LEADERS, _LEADER_GROWTH = 2, 16


def find_near_duplicate_lines(lines_df: DataFrame, threshold: float) -> DataFrame:
    """Return the ``place`` of each line with Jaccard similarity >= ``threshold`` to an earlier one.

    ``lines_df`` must be materialized and have a unique non-negative ``id``, a unique sortable
    ``place``, and ``words``, a non-empty array of distinct 64-bit word hashes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    n_lines = lines_df.count()
    prefix_join = _PrefixFilterJoin(
        Fraction(threshold).limit_denominator(10**6),
        _compute_frequency_levels(lines_df, n_lines),
    )
    # A token is hot if its count is well above the baseline that rare words add to every cell.
    baseline_count = 2 ** (median(prefix_join.levels) / _LEVELS_PER_DOUBLING)
    hot_threshold = 4 * baseline_count + max(
        n_lines / get_shuffle_partitions(lines_df.sparkSession), 256
    )
    # Spark retains every plan string, and this plan includes the entire frequency table.
    with session_settings(
        lines_df.sparkSession, {"spark.sql.maxPlanStringLength": "20000"}
    ):
        filtered_postings_df = settle(
            prefix_join.with_partners(prefix_join.postings(lines_df), hot_threshold)
        )
    candidate_lines_df = settle(
        _filter_lines_by_ids(lines_df, filtered_postings_df.select("id"))
    )
    postings_df = settle(
        join_skewed(
            filtered_postings_df, candidate_lines_df.select("id", "place"), "id"
        )
    )

    # Most near duplicates match one of the earliest lines in a bucket. Sample more of those each
    # round, until comparing the unmatched lines with full buckets costs no more than another round.
    matched_dfs = []
    unmatched_df = postings_df
    sample_size = _FIRST_LEADERS
    while True:
        pairs_df = prefix_join.candidates(
            unmatched_df, _sample_earliest_postings(postings_df, sample_size)
        )
        best_pairs_df = pairs_df.groupBy("id").agg(
            F.min_by("other", "distance").alias("other")
        )
        matched_dfs.append(
            settle(prefix_join.verified(best_pairs_df, candidate_lines_df))
        )
        unmatched_df = settle(
            join_skewed(unmatched_df, matched_dfs[-1], "id", "left_anti")
        )
        sample_size *= _LEADER_GROWTH
        if _comparisons_per_posting(unmatched_df, postings_df) <= sample_size:
            break
    remaining_pairs_df = (
        prefix_join.candidates(unmatched_df, postings_df)
        .select("id", "other")
        .distinct()
    )
    return union_all(
        [
            *matched_dfs,
            settle(prefix_join.verified(remaining_pairs_df, candidate_lines_df)),
        ]
    ).select("place")


@dataclass(frozen=True)
class _PrefixFilterJoin:
    """Stages of the prefix-filter join. The threshold is a fraction so all bounds are integers."""

    threshold: Fraction
    levels: list[int]

    def postings(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per prefix ``token``, which packs a word's frequency level and hash."""
        num, denom = self.threshold.as_integer_ratio()
        size = F.size("words").cast("long")
        prefix_length = (F.floor(size * (denom - num) / denom) + 1).cast("int")
        levels = typed_literal(self.levels, "array<smallint>")

        def encode_token(word: Column) -> Column:
            level = levels[word.bitwiseAND(len(self.levels) - 1)].cast("long")
            return F.shiftleft(level, 32).bitwiseOR(F.shiftrightunsigned(word, 32))

        def compute_parity(masks: list[int]) -> Column:
            mask_array = typed_literal(masks, "array<bigint>")
            zero = F.lit(0).cast("long")
            return F.aggregate(
                "words",
                zero,
                lambda acc, word: acc.bitwiseXOR(mask_array[word.bitwiseAND(127)]),
            )

        bit_masks = [*(1 << bit for bit in range(63)), -(2**63)]
        zero_masks = [0] * 64
        signature_cols = {
            "size": size,
            "low_bits": compute_parity(bit_masks + zero_masks),
            "high_bits": compute_parity(zero_masks + bit_masks),
        }
        prefix = F.slice(
            F.sort_array(F.transform("words", encode_token)), 1, prefix_length
        )
        tokens = F.posexplode(prefix).alias("position", "token")
        return lines_df.withColumns(signature_cols).select(
            "id", *signature_cols, tokens
        )

    def with_partners(self, postings_df: DataFrame, hot_threshold: float) -> DataFrame:
        """Keep the postings that pass the filters against a posting from another line.

        This is the only stage that shuffles the postings of all lines, and the semi join stops at
        each posting's first match. To avoid partition skew, postings with a hot token bypass the
        filters and use a per-line join key.
        """

        def is_hot(side: str) -> Column:
            return (
                F.col(f"{side}.token")
                >= int(_LEVELS_PER_DOUBLING * math.log2(hot_threshold)) << 32
            )

        def join_key(side: str) -> Column:
            return F.when(is_hot(side), -1 - F.col(f"{side}.id")).otherwise(
                F.col(f"{side}.token")
            )

        is_candidate = self._may_match() & (F.col("a.id") != F.col("b.id"))
        join_condition = (join_key("a") == join_key("b")) & (is_candidate | is_hot("a"))
        return postings_df.alias("a").join(
            postings_df.alias("b").hint("merge"), join_condition, "left_semi"
        )

    def candidates(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Pair each ``id`` with earlier lines (``other``) that pass the filters, once per token."""
        is_later = F.col("a.place") > F.col("b.place")
        join_condition = (
            (F.col("a.token") == F.col("b.token")) & self._may_match() & is_later
        )
        pairs_df = left_df.alias("a").join(right_df.alias("b"), join_condition)
        return pairs_df.select(
            "a.id",
            F.col("b.id").alias("other"),
            _distance_lower_bound().alias("distance"),
        )

    def verified(self, pairs_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Return ``id`` and ``place`` for each pair whose exact similarity meets the threshold."""
        earlier_df = lines_df.selectExpr("id AS other", "words AS earlier")
        joined_df = join_skewed(
            join_skewed(pairs_df, earlier_df, "other"), lines_df, "id"
        )
        overlap = F.size(F.array_intersect("words", "earlier"))
        total_size = F.size("words").cast("long") + F.size("earlier")
        return joined_df.filter(self._suffices(overlap, total_size)).select(
            "id", "place"
        )

    def _may_match(self) -> Column:
        num, denom = self.threshold.as_integer_ratio()
        size_a, size_b = F.col("a.size"), F.col("b.size")
        bitmap_filter = _distance_lower_bound() * (denom + num) <= (size_a + size_b) * (
            denom - num
        )
        length_filter = (
            F.least(size_a, size_b) * denom >= F.greatest(size_a, size_b) * num
        )
        max_overlap = F.least(
            size_a - F.col("a.position"), size_b - F.col("b.position")
        )
        return (
            bitmap_filter & length_filter & self._suffices(max_overlap, size_a + size_b)
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        num, denom = self.threshold.as_integer_ratio()
        return overlap.cast("long") * (num + denom) >= total_size * num


def _distance_lower_bound() -> Column:
    """Return a lower bound on the size of the symmetric difference of lines ``a`` and ``b``."""
    return F.expr(
        "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
    )


def _compute_frequency_levels(lines_df: DataFrame, n_lines: int) -> list[int]:
    """Return the log-scaled word frequency of each hash table cell, counted across all lines."""
    cell_bits = (n_lines // _LINES_PER_CELL).bit_length()
    levels = [0] * 2 ** min(max(cell_bits, _FEWEST_CELL_BITS), _MOST_CELL_BITS)
    level_col = F.floor(_LEVELS_PER_DOUBLING * F.log2("count")).alias("level")
    cells_by_level_df = (
        lines_df.select(F.explode_outer("words").alias("word"))
        .groupBy(F.col("word").bitwiseAND(len(levels) - 1).alias("cell"))
        .count()
        .groupBy(level_col, F.col("cell") % 64)
        .agg(F.collect_list("cell").alias("cells"))
    )
    for level, _, cells in cells_by_level_df.collect():
        for cell in cells:
            levels[cell] = level
    return levels


def _filter_lines_by_ids(lines_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    if ids_df.count() <= _MAX_BROADCAST_IDS:
        return lines_df.join(F.broadcast(ids_df.distinct()), "id", "left_semi")
    return lines_df.join(ids_df.distinct(), "id", "left_semi")


def _sample_earliest_postings(postings_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` postings per token by taking the earliest per hash bucket."""
    hash_bucket = F.pmod(F.xxhash64("place"), F.lit(sample_size))
    earliest = F.min(F.struct("place", *postings_df.drop("place").columns)).alias(
        "leader"
    )
    return postings_df.groupBy("token", hash_bucket).agg(earliest).select("leader.*")


def _comparisons_per_posting(unmatched_df: DataFrame, postings_df: DataFrame) -> float:
    """Return the cost of comparing unmatched postings with full buckets, over the posting count."""
    token_dfs = [
        unmatched_df.select("token", F.lit(1).alias("open")),
        postings_df.select("token"),
    ]
    n_unmatched = F.count("open")
    n_total = (F.count("*") - F.count("open")).cast("double")
    aggregations = [(n_unmatched * n_total).alias("cost"), n_total.alias("n")]
    bucket_costs_df = union_all(token_dfs).groupBy("token").agg(*aggregations)
    return bucket_costs_df.agg(F.sum("cost") / F.sum("n")).first()[0] or 0.0
