"""Test the graph, overlap, range and join operators against brute-force results on random input."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from vulnspark.operators.chains import resolve_chains
from vulnspark.operators.components import connected_components
from vulnspark.operators.group_graph import (
    compute_in_degrees,
    filter_linked_members,
    page_rank,
)
from vulnspark.operators.joins import join_skewed
from vulnspark.operators.overlap import find_overlapping_pairs
from vulnspark.operators.range_top_k import top_k_per_range
from vulnspark.operators.ranking import top_k_per_group
from vulnspark.session import session_settings


@pytest.fixture
def chance():
    return random.Random(7)


def generate_random_groups(rng, n_items, group_sizes):
    return {
        f"g{index}": {f"i{item}" for item in rng.sample(range(n_items), size)}
        for index, size in enumerate(group_sizes)
    }


def test_connected_components_on_long_chain_star_and_random_edges(spark, chance):
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(chance.sample(range(2000, 2300), 2)) for _ in range(150)]
    component_by_node = defaultdict(frozenset)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_with_duplicates_and_self_loop = edges + edges[:9] + [(5000, 5000)]
    result_df = connected_components(
        spark.createDataFrame(edges_with_duplicates_and_self_loop, "a int, b int")
    )
    components_df = result_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(components_df, "nodes") == sorted(
        (sorted(nodes),) for nodes in set(component_by_node.values())
    )


def test_resolve_chains_finds_terminal_nodes_and_drops_cycles(spark, chance):
    pointers = {n: n + 1 for n in range(100)} | {
        500: 501,
        501: 502,
        502: 500,
        503: 500,
        504: 504,
    }
    pointers |= {n: chance.randrange(1000, 1110) for n in range(1000, 1100)}
    expected = []
    for node in sorted(pointers):
        end, hops = node, 0
        while end in pointers and hops <= len(pointers):
            end, hops = pointers[end], hops + 1
        if end not in pointers:
            expected.append((node, end, hops))

    result_df = resolve_chains(
        spark.createDataFrame(list(pointers.items()), "node int, target int")
    )
    assert collect_sorted_rows(result_df) == expected


def test_overlapping_pairs_match_brute_force_when_joined_in_blocks(spark, chance):
    groups = generate_random_groups(chance, 60, [50, 40, 40, *[5] * 20, 1])
    pair_counts = Counter(
        pair for items in groups.values() for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in groups.values() for item in items)
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    )

    rows = [(group, item) for group, items in groups.items() for item in items]
    memberships_df = spark.createDataFrame(rows, "group string, item string")
    assert (
        collect_sorted_rows(find_overlapping_pairs(memberships_df, items_per_block=8))
        == expected
    )


def test_large_groups_with_little_overlap_avoid_pair_explosion(spark):
    first_df = spark.range(0, 100_002).selectExpr("'first' as group", "id as item")
    second_df = spark.range(100_000, 200_000).selectExpr(
        "'second' as group", "id as item"
    )
    assert collect_sorted_rows(find_overlapping_pairs(first_df.union(second_df))) == [
        (100_000, 100_001, 2, 2, 2)
    ]


def test_in_degrees_and_page_rank_match_explicit_edge_list(spark, chance):
    sources = generate_random_groups(chance, 40, [20, 15, 9, 3, 1, 1, 4, 0]) | {
        "self": {"alone"}
    }
    targets = generate_random_groups(chance, 50, [15, 10, 9, 1, 9, 1, 0, 3]) | {
        "self": {"alone"}
    }
    weights = Counter(
        (a, b) for g in sources for a in sources[g] for b in targets[g] if a != b
    )
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter(a for a, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(5):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (a, b), weight in weights.items():
            contributions[b] += scores[a] * weight / out_weights[a]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    rows = [
        (group, node, node in sources[group], node in targets[group])
        for group in sources
        for node in sources[group] | targets[group]
    ]
    schema = "group string, node string, is_source boolean, is_target boolean"
    members_df = filter_linked_members(spark.createDataFrame(rows, schema))
    assert dict(compute_in_degrees(members_df, tier_ratio=3).collect()) == Counter(
        b for _, b in weights
    )
    assert dict(page_rank(members_df, 5, 0.85).collect()) == pytest.approx(scores)


def test_in_degrees_do_not_materialize_edges_of_large_group(spark):
    large_group_df = spark.range(200_000).selectExpr(
        "'all' as group",
        "string(id) as node",
        "id < 1e5 as is_source",
        "id >= 1e5 as is_target",
    )
    # Spread 20,000 of the targets across 1,000 small groups, each with 20 additional sources.
    small_groups_df = spark.range(180_000, 220_000).selectExpr(
        "string(id % 1000)", "string(id)", "id >= 2e5", "id < 2e5"
    )
    degrees_df = compute_in_degrees(
        filter_linked_members(large_group_df.union(small_groups_df))
    )
    assert collect_sorted_rows(degrees_df.groupBy("in_degree").count()) == [
        (100_000, 80_000),
        (100_020, 20_000),
    ]


def test_top_k_per_range_matches_brute_force_across_time_scales(spark, chance):
    def random_timestamp():
        offset_micros = chance.choice([-1, 1]) * int(10 ** chance.uniform(-1, 15))
        return datetime(2001, 1, 1) + timedelta(microseconds=offset_micros)

    rows = [
        ("g", random_timestamp(), chance.randrange(9), label) for label in range(400)
    ]
    timestamps = [time for _, time, _, _ in rows] + [
        random_timestamp() for _ in range(200)
    ]
    ranges = {("g", *chance.choices(timestamps, k=2)) for _ in range(300)}
    ranges |= {
        ("g", timestamps[0], timestamps[0]),
        ("other", min(timestamps), max(timestamps)),
    }
    expected = []
    for group, lower, upper in ranges:
        in_range = [
            (-n, label) for g, t, n, label in rows if g == group and lower <= t <= upper
        ]
        top_rows = sorted(in_range)[:3]
        expected += [
            (lower, upper, rank, label) for rank, (_, label) in enumerate(top_rows, 1)
        ]

    result_df = top_k_per_range(
        spark.createDataFrame(
            rows, "g string, time timestamp_ntz, amount int, label int"
        ),
        spark.createDataFrame(
            list(ranges), "g string, lower timestamp_ntz, upper timestamp_ntz"
        ),
        group=["g"],
        time="time",
        k=3,
        amount="amount",
        label="label",
    )
    assert collect_sorted_rows(result_df, "lower", "upper", "place", "label") == sorted(
        expected
    )


def test_skew_join_splits_hot_key_between_two_aggregations_on_join_key(spark, capsys):
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, cluster_like_conf):
        ids_df = spark.range(0, 90_000, numPartitions=8)
        skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) as key", "id")
        joined_df = join_skewed(
            skewed_df, skewed_df.groupBy("key").count(), "key", "left"
        )
        top_df = top_k_per_group(joined_df, ["key"], 1, "count", "id").filter(
            "count > 1"
        )
        assert [tuple(row) for row in top_df.collect()] == [(0, 0, 30_000, 1)]
    top_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "skew=true" in plan and "Partial" in plan
