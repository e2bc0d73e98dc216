"""A weakly supervised quality classifier that needs no labelled data.

Overlapping heuristic labellers vote on every document. Expectation-maximisation, following Dawid
and Skene (1979), estimates each labeller's accuracy from their agreement. The posterior labels then
train a linear scorer on hashed words and word shapes, which also covers texts on which every
labeller abstains.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.llm.batches import (
    TokenizedTexts,
    hash_strings,
    limit_arrow_batch_size,
    sliced_udf,
)
from vulnspark.llm.frames import (
    bind_once,
    restore_with_results,
    split_words,
    isolate_columns,
)
from vulnspark.llm.linear import (
    SparseFeatures,
    LinearModel,
    fit_logistic,
    sample_documents,
    sigmoid,
)

GOOD, ABSTAIN, BAD = 1, 0, -1
# Vote pattern counts are collected to the driver, and n labellers can produce 3**n patterns.
MAX_LABELLERS = 12

_WORD_HASH_BITS = 18
_MAX_ITERATIONS = 200
# Pseudo-counts of correct and incorrect votes per labeller and class. They break the symmetry
# between the classes and keep all accuracies away from 0 and 1.
_PRIOR_RIGHT, _PRIOR_WRONG = 4, 1


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's accuracy on good and bad ones."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior
            + (votes == GOOD) @ good_vote_weights
            + (votes == BAD) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityModel:
    """The trained scorer, with the labeller names and the label model used to train it."""

    labellers: tuple[str, ...]
    label_model: LabelModel
    scorer: LinearModel


def make_labeller(good: Column, bad: Column) -> Column:
    """Build a labeller from two conditions. It abstains when neither holds."""
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def default_labellers() -> dict[str, Column]:
    """Return heuristic labellers over ``text`` and ``words``. All abstain below ten words."""
    n_words = F.when(F.size("words") >= 10, F.size("words"))

    def matches_per_word(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)) / n_words

    def label_by_threshold(
        signal: Column, good_below: float, bad_above: float
    ) -> Column:
        return bind_once(
            signal, lambda value: make_labeller(value < good_below, value > bad_above)
        )

    lexical_diversity = F.log(F.size(F.array_distinct("words"))) / F.log(n_words)
    ends_sentence = F.try_element_at("words", F.lit(-1)).rlike(
        r"""[^!][.?!。]["')]?$"""
    )
    return {
        "symbols": label_by_threshold(matches_per_word(r"[#*$%&|<>!]+"), 0.05, 0.25),
        "odd_word_ends": label_by_threshold(
            matches_per_word(r" (?<![a-z\p{L}\p{M}\p{N}\s.,;:?] )"), 0.1, 0.3
        ),
        "shouting": label_by_threshold(matches_per_word(r"\p{Lu}{2,}"), 0.1, 0.4),
        "monotony": label_by_threshold(1 - lexical_diversity, 0.15, 0.25),
        "stutter": label_by_threshold(
            matches_per_word(r" ([^ ]++)(?= \1 )"), 0.05, 0.2
        ),
        "punctuation": label_by_threshold(
            F.abs(F.log2((matches_per_word(r"[.,;?]\s") + 0.005) / 0.15)), 1.5, 2.5
        ),
        "ending": make_labeller(
            n_words.isNotNull() & ends_sentence, n_words.isNotNull() & ~ends_sentence
        ),
    }


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate labeller accuracies from distinct vote patterns and their document counts.

    Assumes that labellers are independent given the class and that abstentions are uninformative.
    """
    counts = counts * (votes != ABSTAIN).any(axis=1)
    # Each heuristic detects only one kind of low-quality text, so initialise such that two BAD
    # votes outweigh any number of GOOD votes.
    p_good = sigmoid(4.5 - 3.0 * (votes == BAD).sum(axis=1))

    def estimate_accuracy(class_counts: np.ndarray, label: int) -> np.ndarray:
        n_votes = class_counts @ (votes != ABSTAIN) + _PRIOR_RIGHT + _PRIOR_WRONG
        return (class_counts @ (votes == label) + _PRIOR_RIGHT) / n_votes

    for _ in range(_MAX_ITERATIONS):
        prior = float((counts @ p_good + 1) / (counts.sum() + 2))
        model = LabelModel(
            prior,
            estimate_accuracy(counts * p_good, GOOD),
            estimate_accuracy(counts * (1 - p_good), BAD),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-8):
            break
    return model


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    max_examples: int = 5_000,
    max_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Train a quality model from unlabelled documents and labellers built with ``make_labeller``.

    The label model is fitted on the votes of all documents. The scorer is fitted on a sample of
    distinct, untruncated texts, limited by ``max_examples`` and ``max_bytes``.
    """
    labellers = default_labellers() if labellers is None else labellers
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")

    def add_votes(df: DataFrame) -> DataFrame:
        tokenized = df.withColumn("words", split_words("text"))
        return tokenized.withColumn("votes", F.array(*labellers.values())).drop("words")

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labellers))
        )

    texts = docs.select("doc_id", "text")
    patterns = add_votes(texts).groupBy("votes").count().toArrow()
    votes = to_vote_matrix(patterns)
    sort_order = np.lexsort(votes.T)
    label_model = fit_label_model(
        votes[sort_order], patterns["count"].to_numpy()[sort_order]
    )

    sample = (
        add_votes(sample_documents(texts, max_examples, max_bytes))
        .toArrow()
        .sort_by("draw")
    )
    targets = label_model.posterior(to_vote_matrix(sample))
    features = SparseFeatures.of(style_features, sample["text"])
    scorer = fit_logistic(features, targets, l1=0.0, l2=0.1, steps=100)
    return QualityModel(tuple(labellers), label_model, scorer)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability that the full ``text`` is good, and a ``kept`` flag.

    ``kept`` is true if the score is at least ``threshold``. Null texts and texts without words
    score 0. Does not shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        features = style_features(texts)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        return pa.array(model.scorer.probabilities(features) * has_words)

    scored = (
        isolate_columns(docs, "text")
        .withColumn("quality_score", sliced_udf(score_batch, "double")("text"))
        .withColumn("kept", F.col("quality_score") >= threshold)
    )
    return restore_with_results(docs, scored, "quality_score", "kept")


def style_features(texts: pa.Array) -> SparseFeatures:
    """Return the square root of the relative frequency of each hashed word and word shape per text.

    A shape encodes a word's case, the type of its last character, and whether it repeats the
    previous word.
    """
    words = TokenizedTexts.of(texts)
    last_chars = pc.utf8_slice_codeunits(words.vocabulary, -1)
    shape_flags = (
        pc.utf8_is_lower(words.vocabulary),
        pc.utf8_is_upper(words.vocabulary),
        pc.utf8_is_alnum(last_chars),
        pc.is_in(last_chars, pa.array(list(".,;:?"))),
    )
    shapes = sum(
        flag.cast(pa.int32()).to_numpy() << bit
        for bit, flag in enumerate(shape_flags, start=1)
    )
    is_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    word_slots = (hash_strings(words.vocabulary) >> (64 - _WORD_HASH_BITS)).astype(
        np.int32
    )
    slots = np.append(
        word_slots[words.ids], 2**_WORD_HASH_BITS + shapes[words.ids] + is_repeat
    )
    counts = SparseFeatures.counting(len(texts), np.tile(words.rows, 2), slots)
    return replace(counts, values=np.sqrt(counts.values / words.lengths[counts.rows]))
