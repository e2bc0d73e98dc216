"""Find pairs of items that share at least two groups, without enumerating each group's pairs.

Groups are ordered by size, and each item's largest group is excluded from the self-join. Two items
that share two groups still co-occur in the smaller one (prefix filtering; see Chaudhuri, Ganti and
Kaushik, ICDE 2006), and one lookup per candidate pair restores the exact count. The largest group
generates no pairs. The second largest retains only items that are also in the largest, so all of
its pairs belong in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.operators.joins import join_skewed
from vulnspark.session import get_shuffle_partitions
from vulnspark.sources.scratch import materialize

_ITEMS_PER_BLOCK = 512


def find_overlapping_pairs(
    memberships: DataFrame, items_per_block: int = _ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that share two or more groups.

    ``n_both`` counts the shared groups, and ``n_a`` and ``n_b`` count each item's groups.
    ``memberships`` must contain distinct pairs of ``group`` and ``item``.
    """
    memberships = materialize(memberships)
    prefix_memberships = materialize(_drop_largest_group(memberships))
    candidate_pairs = _count_cooccurrences(prefix_memberships, items_per_block)

    # Only the smaller of the two excluded groups can be shared: if the larger were shared, it
    # would be the largest group of both items.
    a_group_is_smaller = F.col("a.widest") <= F.col("b.widest")
    probes = candidate_pairs.withColumns(
        {
            "group": F.least("a.widest", "b.widest")["group"],
            "item": F.when(a_group_is_smaller, F.col("b.item")).otherwise(
                F.col("a.item")
            ),
        }
    )
    membership_lookup = memberships.withColumn("shared", F.lit(1))
    return (
        join_skewed(probes, membership_lookup, ["group", "item"], "left")
        .select(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            (F.col("count") + F.coalesce("shared", F.lit(0))).alias("n_both"),
            F.col("a.n_groups").alias("n_a"),
            F.col("b.n_groups").alias("n_b"),
        )
        .filter("n_both >= 2")
    )


def _drop_largest_group(memberships: DataFrame) -> DataFrame:
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("width"))
    with_sizes = join_skewed(memberships, group_sizes, "group")
    item_stats = with_sizes.groupBy("item").agg(
        F.count("*").alias("n_groups"),
        F.max(F.struct("width", "group")).alias("widest"),
    )
    return (
        join_skewed(memberships, item_stats, "item")
        .filter(F.col("group") != F.col("widest.group"))
        .select("group", F.struct("item", "n_groups", "widest").alias("member"))
    )


def _count_cooccurrences(memberships: DataFrame, items_per_block: int) -> DataFrame:
    """Count shared groups per pair, using a blocked self-join to spread large groups over tasks."""
    block_counts = memberships.groupBy("group").agg(
        F.ceil(F.count("*") / items_per_block).alias("blocks")
    )
    replicated = join_skewed(memberships, block_counts, "group").select(
        "group",
        "member",
        F.pmod(F.xxhash64("member.item"), F.col("blocks")).alias("own_block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block"),
    )
    # The join output is far larger than its input, so AQE must not coalesce partitions by input size.
    num_partitions = get_shuffle_partitions(memberships.sparkSession)
    join_keys = ["group", "block_a", "block_b"]
    left = replicated.toDF("group", "a", "block_a", "block_b").repartition(
        num_partitions, *join_keys
    )
    right = replicated.toDF("group", "b", "block_b", "block_a").repartition(
        num_partitions, *join_keys
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("a.item < b.item")
        .groupBy("a", "b")
        .count()
    )
