"""Test line deduplication against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import duckdb
import pytest

from tests.comparing import assert_tables_equal
from tests.llm import building
from tests.llm.building import documents, words
from vulnspark.llm import queries, queries_sql, similar_lines
from vulnspark.llm.line_dedup import remove_repeated_lines


def brute_force_dedup(texts, threshold):
    seen_word_sets, deduplicated_texts = [], []
    for text in texts:
        unique_lines = []
        for line in text.split("\n"):
            word_set = set(words(line))
            if not word_set or all(
                len(word_set & other) < threshold * len(word_set | other)
                for other in seen_word_sets
            ):
                unique_lines.append(line)
            seen_word_sets.append(word_set)
        deduplicated_texts.append("\n".join(unique_lines))
    return deduplicated_texts


def collect_deduplicated_texts(docs, threshold=0.8):
    return [
        row.text
        for row in remove_repeated_lines(docs, threshold).orderBy("doc_id").collect()
    ]


def test_sample_matches_reference_sql(spark, samples):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{samples}/sf0.001/documents.parquet'"
        )
        expected = conn.sql(queries_sql.LINE_DEDUP).to_arrow_table()
    assert_tables_equal(
        queries.line_dedup(spark, f"{samples}/sf0.001").toArrow(), expected
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_matches_brute_force_on_randomly_edited_lines(spark, threshold):
    rng = random.Random(threshold)
    vocabulary = [f"w{i}" for i in range(600)]
    lines = [
        rng.sample(vocabulary[: 4 * n], n) for n in (1, 2, 4, 5, 9, 10, 20, 45, 140)
    ]
    for _ in range(700):
        retained_words = [word for word in rng.choice(lines) if rng.random() > 0.08]
        lines.append(
            retained_words
            + rng.sample(vocabulary, rng.randint(0, 1 + len(retained_words) // 7))
        )
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[i : i + 4])) for i in range(0, len(lines), 4)
    ]
    expected = brute_force_dedup(texts, Fraction(threshold))
    assert (
        collect_deduplicated_texts(documents(spark, texts), float(threshold))
        == expected
    )


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    candidate_counts = []
    original_candidates = similar_lines._PrefixFilterJoin.candidates

    def candidates_spy(*args):
        pairs_df = original_candidates(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(similar_lines._PrefixFilterJoin, "candidates", candidates_spy)
    banner = " ".join(f"word{i}" for i in range(19))
    texts = [f"{banner} visitor{i}\nown{i}\nfooter" for i in range(5000)]
    expected = [texts[0], *(f"own{i}" for i in range(1, 5000))]
    assert collect_deduplicated_texts(documents(spark, texts)) == expected
    assert sum(candidate_counts) < 10 * len(texts)


def test_ordering_boundary_cases_and_long_lines(spark):
    rows = [
        (None, "a b c d\nonly here"),
        (3, "a b c d e f\n\n \nA B C D"),
        (2, "d c  b a e\r\nx y\nx y y"),
        (1, "a b c d"),
        (5, building.LONG_TEXT),
        (6, building.LONG_TEXT + " more"),
    ]
    result = remove_repeated_lines(documents(spark, rows)).collect()
    assert {
        row.doc_id: (row.text, row.n_lines, row.n_removed_lines) for row in result
    } == {
        1: ("a b c d", 1, 0),
        2: ("x y", 3, 2),
        3: ("\n \nA B C D", 4, 1),
        None: ("only here", 2, 1),
        5: (building.LONG_TEXT, 1, 0),
        6: ("", 1, 1),
    }


def test_edge_cases_and_empty_input(spark):
    edge_case_df = building.make_edge_case_documents(spark)
    rows = building.assert_preserves_other_columns(remove_repeated_lines(edge_case_df))
    assert sorted(map(repr, (row[:3] for row in rows))) == sorted(
        map(repr, building.EDGE_CASE_ROWS)
    )
    assert remove_repeated_lines(edge_case_df.limit(0)).collect() == []
