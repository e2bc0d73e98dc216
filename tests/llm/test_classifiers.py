"""Test the toxicity and quality classifiers on held-out documents, and their components."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import building
from tests.llm.building import documents, generate_prose
from vulnspark.llm import quality_classifier, queries, toxicity
from vulnspark.llm.linear import SparseFeatures, fit_logistic, sample_documents, sigmoid
from vulnspark.llm.quality_classifier import (
    fit_label_model,
    score_quality,
    train_quality_model,
)
from vulnspark.llm.toxicity import fit_chain, score_toxicity, train_chain


def features_from_dense(matrix):
    row_indices, col_indices = np.nonzero(matrix)
    return SparseFeatures(
        len(matrix),
        row_indices,
        col_indices,
        matrix[row_indices, col_indices].astype(float),
    )


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 4))
    targets = sigmoid(matrix @ [2, -1, 0, 0.5] + 0.3)
    model = fit_logistic(features_from_dense(matrix), targets, l1=0.0, l2=1e-6)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5, 0.3], abs=0.01)
    assert list(
        fit_logistic(features_from_dense(matrix), targets, l1=5.0, l2=1e-6).slots
    ) == [0, 1, 3]


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [f"{i % 150:010}" for i in range(300)] + ["long " * 1000])
    samples = [
        sample_documents(df, 100, 400).collect() for df in (docs, docs.repartition(3))
    ]
    assert sorted(samples[0]) == sorted(samples[1])
    assert len({row.text for row in samples[0]}) == len(samples[0]) == 40


def test_toxicity_on_held_out_sample_documents(spark, samples):
    sf_dir = f"{samples}/sf0.1"
    docs, labels_df = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    labelled_df = docs.join(labels_df, "doc_id")
    is_held_out = F.col("doc_id") % 4 == 0
    chain = train_chain(labelled_df.filter(~is_held_out), ["toxic"])
    rows = (
        score_toxicity(labelled_df.filter(is_held_out), chain)
        .select("toxic", "flagged")
        .collect()
    )
    assert np.mean([flagged for toxic, flagged in rows if toxic]) >= 0.9
    assert np.mean([flagged for toxic, flagged in rows if not toxic]) <= 0.01


def test_classifier_chain_distinguishes_categories(spark):
    # Use harmless nonsense words as placeholders for insults and threats.
    rng = random.Random(7)
    rows = []
    for i in range(600):
        insult = rng.random() < 0.2
        threat = rng.random() < 0.2
        text = (
            generate_prose(i, 40)
            + " Zork!" * insult
            + f" grue{rng.choice('sx')}{i}" * threat
        )
        rows.append((i, text, insult if i % 10 else None, threat, insult or threat))
    label_columns = ["insult", "threat", "toxic"]
    labelled_df = spark.createDataFrame(rows, ["doc_id", "text", *label_columns])
    chain = train_chain(labelled_df.filter("doc_id < 400"), label_columns)
    for row in score_toxicity(
        labelled_df.filter("doc_id >= 400").dropna(), chain
    ).collect():
        assert [row[f"{name}_probability"] > 0.5 for name in label_columns] == [
            row[n] for n in label_columns
        ]
    assert {-1, -2} <= set(chain.models[-1].slots)


def test_downstream_models_train_on_out_of_fold_probabilities():
    # Feature 0 occurs only in fold 0, so the model fitted without that fold cannot learn it.
    label = (np.arange(400) % 4 == 0) & (np.arange(400) < 200)
    features = features_from_dense(label[:, None])
    first_model, second_model = fit_chain(features, [label.astype(float)] * 2, folds=4)
    assert first_model.probabilities(features)[label].min() > 0.95
    assert dict(zip(second_model.slots, second_model.weights)).get(-1, 0) <= 0


def test_label_model_recovers_true_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    votes = (
        np.where(rng.random((len(true_labels), 5)) < accuracies, 1, -1)
        * true_labels[:, None]
    )
    votes *= rng.random(votes.shape) < 0.8
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == (true_labels > 0))
    assert (
        np.mean((model.posterior(votes) > 0.5) == (true_labels > 0))
        > majority_vote_accuracy + 0.02
    )


def test_quality_predictions_match_unseen_labels(spark, corpus_dir, labels):
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, corpus_dir).collect()
    }
    assert (
        np.mean([kept_by_id[i] for i, label in labels.items() if label["quality"]])
        >= 0.99
    )
    assert (
        np.mean([kept_by_id[i] for i, label in labels.items() if not label["quality"]])
        <= 0.05
    )


def test_custom_labelling_functions(spark):
    docs = documents(
        spark,
        [generate_prose(i, 30) + " lorem ipsum" * 9 * (i % 3 == 0) for i in range(90)],
    )
    labellers = {
        word: quality_classifier.make_labeller(
            F.lit(True), F.array_contains("words", word)
        )
        for word in ("lorem", "ipsum")
    }
    rows = score_quality(docs, train_quality_model(docs, labellers)).collect()
    assert all(row.kept == (row.doc_id % 3 != 0) for row in rows)


@pytest.mark.parametrize("n_rows", [0, 100])
def test_edge_cases_and_empty_input(spark, n_rows):
    edge_case_df = building.make_edge_case_documents(spark)
    model = train_quality_model(edge_case_df.limit(n_rows))
    for row in building.assert_preserves_other_columns(
        score_quality(edge_case_df, model), "kept"
    ):
        assert row["KEPT"] == (row.quality_score > 0) == bool(building.words(row.text))
    labelled_df = edge_case_df.limit(n_rows).withColumn(
        "rude", F.when(F.col("doc_id") > 1, 0)
    )
    chain = toxicity.train_chain(labelled_df, ["rude"])
    rows = building.assert_preserves_other_columns(
        score_toxicity(edge_case_df, chain), "flagged"
    )
    assert not any(row.flagged for row in rows)
    assert (
        score_quality(score_toxicity(edge_case_df.limit(0), chain), model).collect()
        == []
    )
