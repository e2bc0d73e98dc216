"""Multi-label toxicity classification using a classifier chain.

Each category has a linear model that takes the earlier models' predictions as extra features. Based
on Read, Pfahringer, Holmes and Frank, "Classifier chains for multi-label classification" (2011).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.llm.batches import (
    TokenizedTexts,
    hash_strings,
    limit_arrow_batch_size,
    sliced_udf,
)
from vulnspark.llm.frames import restore_with_results, isolate_columns
from vulnspark.llm.linear import (
    SparseFeatures,
    LinearModel,
    fit_logistic,
    sample_documents,
    sigmoid,
)

STEM_CHARS = 5

# Minimum G-test statistic (p < 0.001) for a word or stem to be selected as a cue for a category.
_CUE_MIN_CHI_SQUARE = 10.83
# A cue must also be this many times more frequent in the category. This excludes words that only
# indicate the language.
_CUE_MIN_LIFT = 5
_DROPOUT_COPIES, _DROPOUT_RATE = 16, 0.7


@dataclass(frozen=True)
class ToxicityChain:
    """A trained classifier chain: the categories and their models, in chain order."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array per category with the predicted probability for each text."""
        features = word_features(
            texts, np.concatenate([model.slots for model in self.models])
        )
        predictions: list[np.ndarray] = []
        for model in self.models:
            previous_scores = list(map(_subtract_baseline, self.models, predictions))
            predictions.append(
                model.probabilities(_add_chain_features(features, previous_scores))
            )
        return predictions


def train_chain(
    labelled_df: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    max_examples: int = 10_000,
    max_bytes: int = 32 * 2**20,
) -> ToxicityChain:
    """Train on documents with ``doc_id``, ``text`` and a boolean or 0/1 column per category.

    Training uses a sample of distinct, untruncated texts, capped by ``max_examples`` and
    ``max_bytes``. List the broadest category last: it benefits from all other predictions, and
    half of the sample budget is reserved for its rare positive examples. A null label in the last
    category excludes the document entirely; a null in another excludes it from that category only.
    """
    if not categories or folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    label_names = [f"label_{i}" for i in range(len(categories))]
    label_cols = [
        F.col(c).cast("boolean").cast("double").alias(n)
        for c, n in zip(categories, label_names)
    ]
    examples_df = labelled_df.select("doc_id", "text", *label_cols)
    is_toxic = F.col(label_names[-1])
    toxic_df, non_toxic_df = (
        sample_documents(
            examples_df.filter(is_toxic == label), max_examples // 2, max_bytes // 2
        )
        for label in (1, 0)
    )
    sample = (
        toxic_df.union(non_toxic_df)
        .toArrow()
        .sort_by([(c, "ascending") for c in ("draw", *label_names)])
    )
    features = SparseFeatures.of(word_features, sample["text"])
    labels = [sample[name].to_numpy() for name in label_names]
    return ToxicityChain(tuple(categories), tuple(fit_chain(features, labels, folds)))


def fit_chain(
    features: SparseFeatures, labels: Sequence[np.ndarray], folds: int
) -> list[LinearModel]:
    """Fit one model per label array (1, 0 or NaN for unknown), in order.

    Later models train on out-of-fold probabilities from the earlier ones. These reflect the
    uncertainty on unseen texts, whereas in-sample predictions are overconfident.
    """
    fold_ids = np.arange(features.n_rows) % folds
    slots = np.unique(features.slots)
    columns = np.searchsorted(slots, features.slots).astype(np.int32)
    previous_scores: list[np.ndarray] = []

    def fit_predict(
        label: np.ndarray, train_mask: np.ndarray
    ) -> tuple[LinearModel, np.ndarray]:
        """Fit a model on the masked examples and return it with probabilities for all examples."""
        class_masks = [train_mask & (label == value) for value in (1, 0)]
        doc_counts = [
            np.bincount(columns[mask[features.rows]], None, len(slots))
            for mask in class_masks
        ]
        is_cue = _select_cue_features(
            *doc_counts, *(mask.sum() for mask in class_masks)
        )
        inputs = _add_chain_features(features.entries(is_cue[columns]), previous_scores)
        model = _fit_with_dropout(*(inputs.examples(mask) for mask in class_masks))
        return model, model.probabilities(inputs)

    models = []
    for label in labels:
        models.append(fit_predict(label, np.ones(features.n_rows, bool))[0])
        if len(models) < len(labels):
            fold_scores = np.array(
                [
                    _subtract_baseline(*fit_predict(label, fold_ids != f))
                    for f in range(folds)
                ]
            )
            previous_scores.append(fold_scores[fold_ids, np.arange(features.n_rows)])
    return models


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Score the full ``text``, adding ``flagged`` and a ``<category>_probability`` per category.

    A document is flagged if any probability exceeds ``threshold``. Null and empty texts get the
    same probabilities as a text without cues, and a chain trained on no examples flags nothing.
    Scoring requires no shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = np.column_stack(chain.probabilities(texts))
        return pa.ListArray.from_arrays(
            np.arange(len(scores) + 1) * scores.shape[1], scores.ravel()
        )

    probability_cols = [
        f"{category.lower()}_probability" for category in chain.categories
    ]
    scored_df = (
        isolate_columns(docs, "text")
        .withColumn("scores", sliced_udf(predict_batch, "array<double>")("text"))
        .withColumns(
            {name: F.col("scores")[i] for i, name in enumerate(probability_cols)}
        )
        .withColumn("flagged", F.array_max("scores") > threshold)
    )
    return restore_with_results(docs, scored_df, "flagged", *probability_cols)


def word_features(texts: pa.Array, wanted: np.ndarray | None = None) -> SparseFeatures:
    """Extract binary features for lowercased words and stems, limited to ``wanted`` slots if given.

    Using presence rather than relative frequency gives a slur the same weight in long and short
    texts. Hashes have 31 bits so that a long non-toxic text is unlikely to collide with a cue.
    """
    words = TokenizedTexts.of(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    rows, slots = [], []
    for seed, terms in enumerate(
        (normalized, pc.utf8_slice_codeunits(normalized, 0, STEM_CHARS))
    ):
        hashes = (hash_strings(terms, seed) >> 33).astype(np.int32)
        selected = slice(None) if wanted is None else np.isin(hashes, wanted)[words.ids]
        rows.append(words.rows[selected])
        slots.append(hashes[words.ids[selected]])
    term_counts = SparseFeatures.counting(
        len(texts), np.concatenate(rows), np.concatenate(slots)
    )
    return replace(term_counts, values=np.ones_like(term_counts.values))


def _subtract_baseline(model: LinearModel, probabilities: np.ndarray) -> np.ndarray:
    """Subtract the probability of a text without cues, so that a dropped-out score is neutral."""
    return probabilities - sigmoid(model.bias)


def _add_chain_features(
    features: SparseFeatures, previous_scores: Sequence[np.ndarray]
) -> SparseFeatures:
    """Add earlier categories' scores as features in negative slots, which words never use."""
    rows = np.arange(features.n_rows, dtype=np.int32)
    chain_features = [
        SparseFeatures(features.n_rows, rows, np.full_like(rows, -1 - i), scores)
        for i, scores in enumerate(previous_scores)
    ]
    return SparseFeatures.together([features, *chain_features])


def _fit_with_dropout(
    positive: SparseFeatures, negative: SparseFeatures
) -> LinearModel:
    """Fit a model on several copies of the positive examples, each with random feature dropout.

    Most abusive texts contain several cues, so without dropout the model would learn that a single
    cue is not enough.
    """
    rng = np.random.default_rng(0)
    is_positive = (
        np.arange(negative.n_rows + _DROPOUT_COPIES * positive.n_rows)
        >= negative.n_rows
    )
    parts = [replace(negative, n_rows=len(is_positive))]
    for copy_index in range(_DROPOUT_COPIES):
        retained = positive.entries(rng.random(len(positive.rows)) >= _DROPOUT_RATE)
        parts.append(
            replace(
                retained,
                rows=retained.rows + negative.n_rows + copy_index * positive.n_rows,
            )
        )
    sample_weights = np.where(is_positive, 1 / _DROPOUT_COPIES, 1.0)
    return fit_logistic(
        SparseFeatures.together(parts),
        is_positive,
        l1=0.25,
        l2=0.003,
        importance=sample_weights,
    )


def _select_cue_features(
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
    n_positive: int,
    n_negative: int,
) -> np.ndarray:
    """Return a mask of the features with high, statistically significant lift in positives."""
    positive_rate = (n_positive + 0.5) / (n_positive + n_negative + 1)
    doc_counts = np.maximum(positive_counts + negative_counts, 1)
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (doc_counts * expected_rate))
        for observed, expected_rate in (
            (positive_counts, positive_rate),
            (negative_counts, 1 - positive_rate),
        )
    )
    has_high_lift = (
        positive_counts * (1 - positive_rate)
        > _CUE_MIN_LIFT * negative_counts * positive_rate
    )
    return has_high_lift & (g_statistic >= _CUE_MIN_CHI_SQUARE)
