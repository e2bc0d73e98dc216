"""Logistic regression on hashed features, fitted on a bounded sample and applied on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.llm.batches import iter_slices
from vulnspark.llm.frames import settle


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse COO matrix with one row per example and one column (slot) per hashed feature."""

    n_rows: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, n_rows: int, rows: np.ndarray, slots: np.ndarray
    ) -> SparseFeatures:
        """Count the occurrences of each (row, slot) pair. Slots must be below 2**31."""
        cells = rows.astype(np.int64) << 32 | slots.astype(np.int64)
        cells, counts = np.unique(cells, return_counts=True)
        rows = (cells >> 32).astype(np.int32)
        slots = cells.astype(np.int32)
        return cls(n_rows, rows, slots, counts.astype(np.float32))

    @classmethod
    def of(
        cls, extract: Callable[..., SparseFeatures], *columns: pa.ChunkedArray
    ) -> SparseFeatures:
        """Extract features from a collected sample, one slice at a time."""
        arrays = [column.combine_chunks() for column in columns]
        parts = []
        for row_slice in iter_slices(arrays[0]):
            features = extract(*(array[row_slice] for array in arrays))
            parts.append(
                cls(
                    len(arrays[0]),
                    features.rows + row_slice.start,
                    features.slots,
                    features.values,
                )
            )
        return cls.together(parts)

    @classmethod
    def together(cls, parts: Sequence[SparseFeatures]) -> SparseFeatures:
        """Concatenate the entries of several matrices that share the same rows."""
        entries = zip(*((part.rows, part.slots, part.values) for part in parts))
        return cls(parts[0].n_rows, *map(np.concatenate, entries))

    def entries(self, mask: np.ndarray) -> SparseFeatures:
        """Filter the entries by a boolean mask."""
        return SparseFeatures(
            self.n_rows, self.rows[mask], self.slots[mask], self.values[mask]
        )

    def examples(self, mask: np.ndarray) -> SparseFeatures:
        """Filter the rows by a boolean mask and reindex them."""
        selected = self.entries(mask[self.rows])
        new_indices = np.cumsum(mask, dtype=np.int32) - 1
        return SparseFeatures(
            int(mask.sum()), new_indices[selected.rows], selected.slots, selected.values
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model stored as a bias and its non-zero weights, sorted by slot."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        active = features.entries(np.isin(features.slots, self.slots))
        terms = self.weights[np.searchsorted(self.slots, active.slots)] * active.values
        return sigmoid(self.bias + np.bincount(active.rows, terms, features.n_rows))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: SparseFeatures,
    targets: np.ndarray,
    l1: float,
    l2: float,
    importance: np.ndarray | float = 1.0,
    steps: int = 300,
) -> LinearModel:
    """Minimise the log loss, weighted by ``importance``, plus L1 and L2 penalties.

    Targets may be soft labels. Uses the accelerated proximal gradient method (FISTA) of Beck and
    Teboulle (2009), with a safe per-weight step size derived from a diagonal bound on the Hessian.
    With no training examples, the model always predicts 0.5.
    """
    slots, columns = np.unique(features.slots, return_inverse=True)
    n_rows = features.n_rows
    n_weights = len(slots) + 1
    rows = np.append(features.rows, np.arange(n_rows))
    columns = np.append(columns, np.full(n_rows, len(slots)))
    values = np.append(features.values, np.ones(n_rows))
    is_penalised = np.arange(n_weights) < len(slots)

    row_norms = np.bincount(rows, abs(values), n_rows) * importance
    step_size = 1 / (
        np.bincount(columns, abs(values) * row_norms[rows], n_weights) / 4 + l2
    )
    shrinkage = step_size * l1 * is_penalised
    weights = lookahead = np.zeros(n_weights)
    for iteration in range(steps):
        predicted = sigmoid(np.bincount(rows, lookahead[columns] * values, n_rows))
        errors = (predicted - targets) * importance
        gradient = (
            np.bincount(columns, errors[rows] * values, n_weights)
            + l2 * is_penalised * lookahead
        )
        updated = lookahead - step_size * gradient
        updated -= np.clip(updated, -shrinkage, shrinkage)
        weights, lookahead = updated, updated + (updated - weights) * iteration / (
            iteration + 3
        )
    nonzero = np.flatnonzero(weights[:-1])
    return LinearModel(slots[nonzero], weights[nonzero], float(weights[-1]))


def sample_documents(docs: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts by hash, up to ``max_rows`` and ``max_bytes``.

    The ``draw`` column provides a deterministic sort order. Columns other than ``doc_id`` and
    ``text`` are carried through, taking the maximum value across duplicates of a text.
    """
    fraction = max_rows / max(docs.count(), 1)
    id_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_ids = docs.select("doc_id").dropna().filter(id_hash <= fraction).distinct()
    id_list = ", ".join(
        str(int(row[0]))
        for row in sampled_ids.orderBy(id_hash).limit(max_rows).collect()
    )
    # A literal IN predicate is pushed down through joins, so only sampled texts are shuffled.
    is_sampled = f"doc_id IS NULL OR doc_id IN ({id_list or 'NULL'})"
    extra_aggs = [
        F.max(name).alias(name)
        for name in docs.columns
        if name not in ("doc_id", "text")
    ]
    candidates = settle(
        docs.filter(is_sampled)
        .groupBy(F.coalesce("text", F.lit("")).alias("text"))
        .agg(F.min(F.xxhash64("text")).alias("draw"), *extra_aggs)
    )
    sizes = (
        candidates.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    selected_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in sizes:
        if size <= remaining_bytes:
            selected_hashes.append(text_hash)
            remaining_bytes -= size
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    return candidates.join(F.broadcast(selected_df), "draw", "left_semi")
