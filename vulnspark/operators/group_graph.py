"""PageRank and in-degree for a directed graph whose edges are implied by group membership.

Within a group every source has an edge to every target except itself, and an edge's weight is the
number of groups that imply it. A group of a million sources and targets implies 10^12 edges, so
both metrics are computed directly from the memberships, which have one row per ``group`` and
``node`` with the flags ``is_source`` and ``is_target``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.session import cached, get_shuffle_partitions
from vulnspark.sources.scratch import materialize, materialize_with_metrics

_TIER_RATIO = 16
_STEPS_PER_CHECKPOINT = 4
# A node or pool with more rows than this is salted across several buckets (the ``lane`` column).
_ROWS_PER_LANE = 100_000


def filter_linked_members(memberships: DataFrame) -> DataFrame:
    """Keep memberships that imply an edge and add their group sizes, as input to both metrics."""
    group_sizes = memberships.groupBy("group").agg(
        F.count_if("is_source").alias("n_sources"),
        F.count_if("is_target").alias("n_targets"),
    )
    with_sizes = join_skewed(
        memberships, group_sizes.filter("n_sources > 0 and n_targets > 0"), "group"
    )
    return materialize(
        with_sizes.filter((_out_edge_count() > 0) | (_in_edge_count() > 0))
    )


def page_rank(members: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its weighted PageRank ``score`` after ``iterations`` updates.

    Updates are synchronous. In each iteration nodes contribute a fraction of their score to pools
    (intermediate aggregates), and each pool sends its full sum to each of its recipients, so the
    cost scales with the memberships rather than the edges. Contributors and recipients are
    partitioned and cached once; only the scores and pool sums are shuffled.
    """
    nodes, metrics = materialize_with_metrics(
        members.groupBy("node").agg(
            F.sum(_out_edge_count()).alias("out_weight"),
            F.count_if(F.col("is_source") & F.col("is_target")).alias("on_both_sides"),
        ),
        n_nodes=F.count("*"),
    )
    uniform_score = 1 / max(metrics["n_nodes"], 1)
    pools = materialize(_build_rank_pools(members, nodes, damping, uniform_score))
    contributors = pools.filter(F.isnotnull("share"))
    recipients = pools.filter("is_payee")
    node_salts = _compute_salt_counts(contributors, "node")
    pool_salts = _compute_salt_counts(recipients, "pool")
    pool_members = join_skewed(
        join_skewed(pools, node_salts, "node", "left"), pool_salts, "pool", "left"
    )
    pool_members = materialize(pool_members.fillna({"node_lanes": 1, "pool_lanes": 1}))

    scores = pool_members.filter("pool = 'common'").withColumn(
        "amount", F.lit(uniform_score)
    )
    with (
        cached(
            _salt_and_repartition(
                pool_members.filter(F.isnotnull("share")), "node", "pool"
            )
        ) as node_to_pool,
        cached(
            _salt_and_repartition(pool_members.filter("is_payee"), "pool", "node")
        ) as pool_to_node,
    ):
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        node_to_pool.union(pool_to_node).count()
        for iteration in range(1, iterations + 1):
            pool_sums = _pass_on(scores, node_to_pool, "node", "pool", F.col("share"))
            scores = _pass_on(pool_sums, pool_to_node, "pool", "node", F.lit(1))
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores.select("node", F.col("amount").alias("score"))


def _compute_salt_counts(rows: DataFrame, key: str) -> DataFrame:
    salt_count = F.ceil(F.count("*") / _ROWS_PER_LANE).alias(f"{key}_lanes")
    return rows.groupBy(key).agg(salt_count).filter(f"{key}_lanes > 1")


def _salt_and_repartition(
    pool_members: DataFrame, source: str, target: str
) -> DataFrame:
    salt = F.pmod(F.xxhash64(target), F.col(f"{source}_lanes")).alias("lane")
    routes = pool_members.select(source, salt, target, f"{target}_lanes", "share")
    return routes.repartition(
        get_shuffle_partitions(pool_members.sparkSession), source, "lane"
    )


def _pass_on(
    amounts: DataFrame, routes: DataFrame, source: str, target: str, share: Column
) -> DataFrame:
    """Replicate each source's amount across its salts and sum the weighted amounts per target."""
    salt = F.explode(F.sequence(F.lit(0), F.col(f"{source}_lanes") - 1)).alias("lane")
    salted_amounts = amounts.select(source, salt, "amount").hint("shuffle_hash")
    by_target = routes.join(salted_amounts, [source, "lane"]).groupBy(
        target, f"{target}_lanes"
    )
    return by_target.agg(F.sum(F.col("amount") * share).alias("amount"))


def _build_rank_pools(
    members: DataFrame, nodes: DataFrame, damping: float, uniform_score: float
) -> DataFrame:
    """Return one row per node and pool, with the ``share`` of its score that the node contributes.

    ``is_payee`` marks the nodes that receive the pool's sum. A group's pool represents its edges.
    A node that is both source and target in a group would receive its own contribution, so a
    per-node pool subtracts that self-loop. The common pool is distributed uniformly to all nodes:
    it holds the teleport mass and the full score of dangling nodes (those without outgoing edges).
    """
    share_per_edge = F.try_divide(F.lit(damping), "out_weight")
    teleport_share = F.when(F.col("out_weight") > 0, 1 - damping).otherwise(1.0)
    source_share = F.when(F.col("is_source"), share_per_edge)
    group_pools = join_skewed(members, nodes, "node").select(
        "node", F.concat(F.lit("group "), "group"), source_share, "is_target"
    )
    self_loop_pools = nodes.filter("on_both_sides > 0").select(
        "node",
        F.concat(F.lit("node "), "node"),
        -F.col("on_both_sides") * share_per_edge,
        F.lit(True),
    )
    common_pool = nodes.select(
        "node", F.lit("common"), teleport_share * uniform_score, F.lit(True)
    )
    return (
        group_pools.union(self_loop_pools)
        .union(common_pool)
        .toDF("node", "pool", "share", "is_payee")
    )


def compute_in_degrees(members: DataFrame, tier_ratio: int = _TIER_RATIO) -> DataFrame:
    """Return each target ``node`` with ``in_degree``, its exact count of distinct other sources.

    Groups are bucketed into tiers by source count. In each tier, targets with identical groups in
    that tier and above form an equivalence class, and the sources of those groups are enumerated
    once per class. Large groups are few and form few classes, however much their targets differ
    in small groups. A target's degree is the sum, over its classes, of the sources not already
    counted in a higher tier.
    """
    tier = F.floor(F.log(float(tier_ratio), "n_sources")).alias("tier")
    targets = members.filter("is_target").select("group", "node", tier)
    sources = members.filter("is_source").select("group", F.col("node").alias("source"))
    classes = materialize(_build_equivalence_classes(targets))
    class_groups = join_skewed(targets, classes, ["node", "tier"]).select(
        "class", "above", "group"
    )
    class_sources = materialize(
        join_skewed(sources, class_groups.distinct(), "group").drop("group").distinct()
    )

    def semi_join_class_sources(
        rows: DataFrame, class_col: str, source_col: str
    ) -> DataFrame:
        join_keys = [class_col, source_col]
        return join_skewed(
            rows,
            class_sources.select("class", "source").toDF(*join_keys),
            join_keys,
            "left_semi",
        )

    already_counted = semi_join_class_sources(
        class_sources.withColumn("upper", F.explode("above")), "upper", "source"
    )
    new_source_counts = (
        class_sources.join(already_counted, ["class", "source"], "left_anti")
        .groupBy("class")
        .count()
    )
    self_loops = semi_join_class_sources(classes, "class", "node").select(
        "node", F.lit(-1).alias("count")
    )
    partial_counts = union_all(
        [join_skewed(classes, new_source_counts, "class"), self_loops.distinct()]
    )
    return partial_counts.groupBy("node").agg(F.sum("count").alias("in_degree"))


def _build_equivalence_classes(targets: DataFrame) -> DataFrame:
    """Assign each target and tier a ``class``, a 128-bit fingerprint of its groups.

    ``above`` lists the target's classes in higher tiers.
    """
    hash_halves = {
        f"half_{seed}": F.xxhash64(F.lit(seed), "group") for seed in range(2)
    }
    tier_window = Window.partitionBy("node").orderBy(F.desc("tier"))
    higher_classes = F.collect_list("class").over(
        tier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        targets.groupBy("node", "tier")
        .agg(*(F.bit_xor(half).alias(name) for name, half in hash_halves.items()))
        .withColumn(
            "class",
            F.struct(*(F.bit_xor(name).over(tier_window) for name in hash_halves)),
        )
        .select("node", "tier", "class", higher_classes.alias("above"))
    )


def _out_edge_count() -> Column:
    return F.expr("if(is_source, n_targets - int(is_target), 0)")


def _in_edge_count() -> Column:
    return F.expr("if(is_target, n_sources - int(is_source), 0)")
