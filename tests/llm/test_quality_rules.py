"""Test the quality rules against pure-Python reference metrics and on synthetic prose and spam."""

import math
import random
from collections import Counter

import pytest

from tests.comparing import get_physical_plan
from tests.llm import building
from tests.llm.building import documents, generate_prose, words
from vulnspark.llm import queries
from vulnspark.llm.quality_rules import (
    LanguageReference,
    apply_quality_rules,
    learn_references,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def distance(left_probs, right_probs):
    pairs = [
        (p, (p + q) / 2)
        for a, b in zip(left_probs, right_probs)
        for p, q in ((a, b), (b, a))
    ]
    return math.sqrt(sum(p * math.log2(p / mean) for p, mean in pairs if p) / 2)


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (i, generate_prose(i, lang=lang), lang)
        for i in range(30)
        for lang in ("en", "de")
    ]
    spam = [(100 + i, "BUY NOW!! " * 2000, "en") for i in range(20)]
    return learn_references(
        documents(spark, [*rows, *spam, (99, generate_prose(99), "rare")])
    )


def test_sample_metrics_are_exact_and_clean_documents_are_kept(
    spark, corpus_dir, corpus, labels
):
    rows = queries.quality_rules(spark, corpus_dir).collect()
    assert {
        row.doc_id: tuple(row[name] for name in METRIC_COLUMNS) for row in rows
    } == {doc_id: compute_expected_metrics(text) for doc_id, text in corpus.items()}
    labelled_rows = [
        (labels[row.doc_id]["quality"], row) for row in rows if row.doc_id in labels
    ]
    assert all(
        row.kept for is_good, row in labelled_rows if is_good and not row.base_failed
    )
    low_quality_kept = [row.kept for is_good, row in labelled_rows if not is_good]
    assert sum(low_quality_kept) < 0.15 * len(low_quality_kept)


def test_metrics_on_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "é😀 ", "\n", "\r\n", "<#>", "\u00a0", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(300)]
    texts += ["x " * 5, "x " * 6, "x " * 100_000]
    for row in apply_quality_rules(documents(spark, texts), []).collect():
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row.text
        )
        assert row.kept != row.base_failed


def test_bulk_spam_does_not_skew_language_reference(references):
    assert [reference.lang for reference in references] == ["de", "en"]
    word_frequencies = dict(zip(references[1].words, references[1].word_shares))
    assert word_frequencies["BUY"] == 0 and word_frequencies["the"] == pytest.approx(
        0.03, abs=0.015
    )


def test_distances_are_jensen_shannon(spark):
    reference = LanguageReference(
        "en", ("a", "the"), (0.2, 0.7, 0.05, 0, 0.05, 0), (0.1, 0.2, 0.7)
    )
    docs = documents(spark, ["the Cat, the 42 @"])
    row = apply_quality_rules(docs, [reference], min_chars=0, min_words=0).first()
    class_frequencies = [count / 17 for count in (4, 8, 1, 2, 1, 1)]
    assert row.class_distance == pytest.approx(
        distance(class_frequencies, reference.class_shares)
    )
    assert row.word_distance == pytest.approx(
        distance((0, 0.4, 0.6), reference.word_shares)
    )


def test_filters_by_distance_to_language_reference(spark, references):
    keywords = " ".join(word for word in words(generate_prose(4, 600)) if len(word) > 6)
    rows = [
        (0, generate_prose("fresh"), "en"),
        (1, generate_prose(1).upper(), "en"),
        (2, " ".join(map(str, range(1000, 1200))), "en"),
        (3, keywords, "en"),
        (4, " ".join(words(keywords)[:20]), "en"),
        (5, generate_prose(5, lang="de"), "en"),
        (6, generate_prose(6, lang="de"), None),
    ]
    result_df = apply_quality_rules(documents(spark, rows), references)
    result_rows = result_df.collect()
    assert [row.kept for row in result_rows] == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert (result_rows[4].class_distance, result_rows[4].word_distance) == (None, None)
    assert result_rows[5].reference_lang == result_rows[6].reference_lang == "de"
    assert "Exchange" not in get_physical_plan(result_df)


def test_edge_cases_and_empty_input(spark, references):
    edge_case_df = building.make_edge_case_documents(spark)
    result_df = apply_quality_rules(edge_case_df, references)
    for row in building.assert_preserves_other_columns(result_df, "kept", "n_words"):
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row.text
        )
        assert row["KEPT"] == (row.n_words >= 10)
    assert apply_quality_rules(edge_case_df.limit(0)).collect() == []
