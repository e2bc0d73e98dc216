"""Test SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm import building
from tests.llm.building import documents, generate_prose, words
from vulnspark.llm import queries
from vulnspark.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)


def fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_sample_corpus_matches_reference(spark, corpus_dir, corpus):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in corpus.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_components(fingerprints, edges)
    assert sorted(queries.simhash_groups(spark, corpus_dir).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_groups_near_duplicates_transitively(spark):
    tokens = words(generate_prose(0, 1100))
    texts = [" ".join(tokens[start : start + 1000]) for start in range(0, 100, 2)]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_components(fingerprints, edges)
    assert any(
        distance(fingerprints[doc_id], fingerprints[root_id]) > 2
        for doc_id, root_id in component_ids.items()
    )
    rows = group_near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in rows} == component_ids


@pytest.mark.parametrize("radius", range(5))
def test_pairs_yield_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(120):
        flipped_bits = rng.sample([*range(10), *range(56, 64)], rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    pairs = find_near_duplicate_pairs(fingerprints_df, radius).collect()
    all_pairs = [
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if distance(*pair) <= radius
    ]
    assert set(pairs) <= set(all_pairs)
    assert reference_components(fingerprints, pairs) == reference_components(
        fingerprints, all_pairs
    )


def test_deduplicates_large_groups_to_one_row(spark):
    duplicates = [
        (i, generate_prose(0).upper() if i % 2 else generate_prose(0))
        for i in range(10, 3000)
    ]
    docs_df = documents(
        spark,
        [(None, generate_prose(0)), *duplicates, *[(5000, generate_prose(1))] * 50],
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs_df).collect()) == [
        10,
        5000,
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = building.make_edge_case_documents(spark)
    groups = [
        (i, value % 2**64, root_id)
        for i, value, root_id in group_near_duplicates(docs_df).collect()
    ]
    expected = [
        (i, fingerprint(text), i if words(text) else 1)
        for i, text, _ in building.EDGE_CASE_ROWS
    ]
    assert sorted(groups, key=repr) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -7,
        1,
        4,
        4,
        2**63 - 1,
        None,
    ]
    assert group_near_duplicates(docs_df.limit(0)).collect() == []
