"""Test the Katz backoff model against a reference implementation that sums over the vocabulary."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm import building
from tests.llm.building import documents, words
from vulnspark.llm import ngrams, queries
from vulnspark.llm.katz_model import KatzModel, good_turing_discounts, train_katz
from vulnspark.llm.katz_scoring import score_texts

START, END = " start", " end"


def tokens(text):
    return [*words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), END]


def extract_ngrams(text, order):
    padded = [START] * (order - 1) + tokens(text)
    return [
        (tuple(padded[i : i + order - 1]), word) for i, word in enumerate(tokens(text))
    ]


def build_reference_model(texts, order):
    counts_by_context = defaultdict(Counter)
    for n in range(1, order + 1):
        for context, word in (
            ngram for text in texts for ngram in extract_ngrams(text, n)
        ):
            counts_by_context[context][word] += 1
    count_of_counts = defaultdict(Counter)
    for context, counts in counts_by_context.items():
        count_of_counts[len(context)].update(counts.values())
    discounts = {
        length: good_turing_discounts(count_of_counts[length], 5)
        for length in count_of_counts
    }

    @cache
    def discounted_probs(context):
        counts = counts_by_context[context]
        discounted = {
            w: r * (discounts[len(context)][r - 1] if r <= 5 else 1)
            for w, r in counts.items()
        }
        return {
            word: count / (counts.total() + (discounted == counts))
            for word, count in discounted.items()
        }

    @cache
    def backoff_weight(context):
        unseen_mass = 1 - math.fsum(
            probability(context[1:], word) for word in discounted_probs(context)
        )
        return (1 - math.fsum(discounted_probs(context).values())) / unseen_mass

    def probability(context, word):
        if word in discounted_probs(context):
            return discounted_probs(context)[word]
        return (
            backoff_weight(context) * probability(context[1:], word)
            if context
            else oov_prob
        )

    oov_prob = 1 - math.fsum(discounted_probs(()).values())
    return probability


def score(probability, text, order):
    return math.fsum(
        math.log10(probability(*ngram)) for ngram in extract_ngrams(text, order)
    )


def generate_texts(seed, count):
    rng = random.Random(seed)
    lengths = (rng.randrange(30) for _ in range(count))
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(n)) for n in lengths
    ]


def test_good_turing_discounts():
    assert good_turing_discounts({1: 100, 2: 30, 3: 10}, 2) == pytest.approx(
        [3 / 7, 2 / 7]
    )
    assert good_turing_discounts({1: 100, 2: 5, 3: 10}, 2) == [1, 1]
    assert good_turing_discounts({}, 2) == [1, 1]


def test_sample_scores_match_reference(spark, corpus_dir, corpus):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in corpus
    }
    train_texts = [text for doc_id, text in corpus.items() if not is_held_out[doc_id]]
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    probability = build_reference_model(train_texts, 2)
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        token_counts = [counts[token] for token in tokens(corpus[row.doc_id])]
        assert row[1:5] == (
            is_held_out[row.doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        assert row[5:7] == pytest.approx(
            (base_score, score(probability, corpus[row.doc_id], 2)), 1e-9
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 3])
def test_saved_model_with_custom_order_matches_reference(
    spark, tmp_path, monkeypatch, written_plans, order
):
    monkeypatch.setattr(ngrams, "_CHUNK_TOKENS", 100)
    monkeypatch.setattr("vulnspark.llm.batches._SLICE_SIZE", 200)
    monkeypatch.setattr("vulnspark.llm.katz_model._MOST_BROADCAST_SUFFIXES", 300)
    train_texts = [*generate_texts(1, 400), *["always together"] * 9]
    texts = [*generate_texts(2, 100), *train_texts[:20], "always apart"]
    train_katz(documents(spark, train_texts), order, location=str(tmp_path / "model"))
    assert written_plans[0].count("Exchange") == 1
    model = KatzModel.open(spark, str(tmp_path / "model"))
    probability = build_reference_model(train_texts, order)
    rows = sorted(score_texts(documents(spark, texts), model).collect())
    expected = [score(probability, text, order) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected, 1e-9)

    vocabulary = {token for text in train_texts for token in tokens(text)} | {"unknown"}
    for context in {
        context for text in texts[-30:] for context, _ in extract_ngrams(text, order)
    }:
        assert math.fsum(
            probability(context, word) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("n_training_rows", [0, 100])
def test_edge_cases_and_empty_input(spark, n_training_rows):
    edge_case_df = building.make_edge_case_documents(spark)
    model = train_katz(edge_case_df.limit(n_training_rows))
    probability = build_reference_model(
        [text for _, text, _ in building.EDGE_CASE_ROWS[:n_training_rows]], 2
    )
    rows = score_texts(edge_case_df, model).collect()
    assert Counter(
        (row.doc_id, row.n_tokens, round(row.score, 3)) for row in rows
    ) == Counter(
        (doc_id, len(tokens(text)), round(score(probability, text, 2), 3))
        for doc_id, text, _ in building.EDGE_CASE_ROWS
    )
    assert score_texts(edge_case_df.limit(0), model).collect() == []
