"""Train an n-gram language model with Good-Turing discounting and Katz backoff.

Based on Katz, "Estimation of probabilities from sparse data" (1987). Model directory layout::

    counts/n=<n>/     context, suffix, count        every n-gram, including singletons
    contexts/n=<n>/   context, total, log_backoff   every context of those n-grams
    model.json        the discounts and sizes

A seen n-gram has probability discounted(count) / total. An unseen n-gram has the probability of its
suffix times the context's backoff weight, which normalizes each context's distribution to exactly
one. The probability mass discounted from the unigrams is assigned to out-of-vocabulary words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm.batches import limit_arrow_batch_size
from vulnspark.llm.frames import low_disk_usage
from vulnspark.llm.ngrams import iter_chunks, pack, shard_ranges, unpack, unpack_all
from vulnspark.operators.joins import join_skewed
from vulnspark.session import get_shuffle_partitions
from vulnspark.sources import files
from vulnspark.sources.scratch import create_scratch_path

# Each shard aggregates the n-gram counts for about this many bytes of text.
_TEXT_BYTES_PER_SHARD = 12 * 2**20
# Bounds the broadcast size: at most N suffixes can each account for more than 1/N of all tokens.
_MOST_BROADCAST_SUFFIXES = 500_000


@dataclass(frozen=True)
class KatzModel:
    """Handle to a trained model. ``discounts[n - 1][r - 1]`` scales an n-gram count of r."""

    spark: SparkSession
    location: str
    discounts: list[list[float]]
    n_ngrams: list[int]
    n_tokens: int

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> KatzModel:
        """Open a model directory written by ``train_katz``."""
        return cls(
            spark,
            location,
            **json.loads(files.read_text(spark, f"{location}/model.json")),
        )

    @property
    def order(self) -> int:
        """The length of the longest n-grams."""
        return len(self.discounts)

    def counts(self, n: int) -> DataFrame:
        """Return the n-gram counts of order ``n``, keyed as described in ``Chunk.ngrams``."""
        return _read_counts(self.spark, self.location).filter(F.col("n") == n).drop("n")

    def contexts(self, n: int) -> DataFrame:
        """Return the contexts of the n-grams of order ``n``, with their log10 backoff weights."""
        reader = self.spark.read.schema(
            "context bigint, total bigint, log_backoff double"
        )
        return reader.parquet(f"{self.location}/contexts/n={n}")

    def discounted(self, n: int) -> Column:
        """Return an expression for the discounted ``count`` of an n-gram."""
        ratios = F.lit([*self.discounts[n - 1], 1.0])
        index = F.least("count", F.size(ratios)).cast("int")
        return F.col("count") * F.element_at(ratios, index)


def train_katz(
    docs: DataFrame,
    order: int = 2,
    max_discounted: int = 5,
    location: str | None = None,
) -> KatzModel:
    """Count all n-grams in the full ``text`` of each row and write the model to a new directory.

    Counts up to ``max_discounted`` are discounted. A null or empty text contributes only its end
    token, and rows are not deduplicated. Without a ``location``, the model is kept only for the
    lifetime of the application. Words and n-grams are identified by 64-bit hashes.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    location = location or create_scratch_path(spark, "model")
    limit_arrow_batch_size(spark)
    with low_disk_usage(spark):
        _count_ngrams(docs, order).write.partitionBy("n").parquet(f"{location}/counts")
        stats = _compute_model_stats(
            _read_counts(spark, location), order, max_discounted
        )
        model = KatzModel(spark, location, **stats)
        for n in range(1, order + 1):
            _compute_backoff_weights(model, n).write.parquet(
                f"{location}/contexts/n={n}"
            )
    files.write_text(spark, f"{location}/model.json", json.dumps(stats))
    return model


def good_turing_discounts(
    count_of_counts: Mapping[int, int], max_count: int
) -> list[float]:
    """Compute Katz discount ratios for counts 1 to ``max_count`` from a count-of-counts table.

    A ratio falls back to 1 when the data is too sparse or noisy to give a value in (0, 1].
    """
    n = [count_of_counts.get(count, 0) for count in range(max_count + 2)]
    correction = (max_count + 1) * n[max_count + 1] / n[1] if n[1] else 1
    ratios = [
        (
            ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
            if n[r] and correction < 1
            else 1.0
        )
        for r in range(1, max_count + 1)
    ]
    return [ratio if 0 < ratio <= 1 else 1.0 for ratio in ratios]


def _read_counts(spark: SparkSession, location: str) -> DataFrame:
    reader = spark.read.schema("context bigint, suffix bigint, count bigint, n bigint")
    return reader.parquet(f"{location}/counts")


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    texts = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        n_bytes // _TEXT_BYTES_PER_SHARD, get_shuffle_partitions(docs.sparkSession)
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for n, (contexts, suffixes, keys) in enumerate(
                chunk.ngrams(order), start=1
            ):
                sort_idx = np.argsort(keys)
                run_starts = _find_run_starts(keys[sort_idx])
                counts, unique_idx = (
                    np.diff(run_starts, append=len(keys)),
                    sort_idx[run_starts],
                )
                shards, ranges = shard_ranges(keys[unique_idx], n_shards)
                yield pa.record_batch(
                    {
                        "n": np.full_like(shards, n),
                        "shard": shards.astype(np.int32),
                        "contexts": [
                            _dictionary_encode(contexts[unique_idx[r]]) for r in ranges
                        ],
                        "suffixes": [
                            _dictionary_encode(suffixes[unique_idx[r]]) for r in ranges
                        ],
                        "counts": [pack(counts[r]) for r in ranges],
                    }
                )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        contexts = _dictionary_decode(blocks["contexts"])
        suffixes = _dictionary_decode(blocks["suffixes"])
        sort_idx = np.lexsort((suffixes, contexts))
        contexts = contexts[sort_idx]
        suffixes = suffixes[sort_idx]
        run_starts = _find_run_starts(contexts, suffixes)
        return pa.table(
            {
                "n": np.full_like(run_starts, blocks["n"][0].as_py()),
                "context": contexts[run_starts],
                "suffix": suffixes[run_starts],
                "count": np.add.reduceat(
                    unpack_all(blocks["counts"], np.int64)[sort_idx], run_starts
                ),
            }
        )

    block_schema = "n bigint, shard int, contexts array<binary>, suffixes array<binary>, counts binary"
    # One shard per task. Hash partitioning on so few distinct keys would cause heavy skew.
    shards = (
        texts.mapInArrow(pre_aggregate, block_schema)
        .repartitionById(n_shards, "shard")
        .groupBy("n", "shard")
    )
    return shards.applyInArrow(
        merge_counts, "n bigint, context bigint, suffix bigint, count bigint"
    )


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.append(True, changed))


def _dictionary_encode(keys: np.ndarray) -> list[bytes]:
    encoded = pa.array(keys).dictionary_encode()
    return [encoded.dictionary.to_numpy().tobytes(), pack(encoded.indices.to_numpy())]


def _dictionary_decode(blocks: pa.ChunkedArray) -> np.ndarray:
    """Decode blocks produced by ``_dictionary_encode`` into one array of signed keys."""
    return np.concatenate(
        [
            np.frombuffer(keys.as_buffer(), np.int64)[unpack(idx, np.int32)]
            for keys, idx in blocks
        ]
    )


def _compute_model_stats(counts: DataFrame, order: int, max_discounted: int) -> dict:
    buckets = counts.groupBy(
        "n", F.least("count", F.lit(max_discounted + 2)).alias("r")
    )
    rows = buckets.agg(
        F.count("*").alias("ngrams"), F.sum("count").alias("tokens")
    ).collect()
    histograms = [
        {row.r: row.ngrams for row in rows if row.n == n + 1} for n in range(order)
    ]
    return {
        "discounts": [
            good_turing_discounts(histogram, max_discounted) for histogram in histograms
        ],
        "n_ngrams": [sum(histogram.values()) for histogram in histograms],
        "n_tokens": sum(row.tokens for row in rows if row.n == 1),
    }


def _compute_backoff_weights(model: KatzModel, n: int) -> DataFrame:
    """Compute the weights that redistribute each context's discounted mass to its unseen tokens.

    A context with no discounted mass gets a pseudo-count of one, so no text has zero probability.
    """
    discount = F.col("count") - model.discounted(n)
    sums = [F.sum("count").alias("seen"), F.sum(discount).alias("freed")]
    if n == 1:
        contexts = model.counts(n).groupBy("context").agg(*sums)
        unseen_mass = F.lit(1.0)
    else:
        grouped = _with_suffix_counts(model, n).groupBy("context", "shorter")
        lower_order = model.contexts(n - 1).selectExpr(
            "context AS shorter", "total AS shorter_total"
        )
        contexts = join_skewed(
            grouped.agg(*sums, F.sum("claim").alias("claim")), lower_order, "shorter"
        )
        unseen_mass = (F.col("shorter_total") - F.col("claim")) / F.col("shorter_total")
    pseudo_count = (F.col("freed") == 0).cast("long")
    total = F.col("seen") + pseudo_count
    weight = (F.col("freed") + pseudo_count) / total / unseen_mass
    return contexts.select(
        "context", total.alias("total"), F.log10(weight).alias("log_backoff")
    )


def _with_suffix_counts(model: KatzModel, n: int) -> DataFrame:
    """Join each n-gram to its suffix's context (``shorter``) and discounted count (``claim``).

    Frequent suffixes are hot keys that cover most rows, so they are broadcast to avoid a shuffle.
    """
    ngrams = model.counts(n)
    suffixes = model.counts(n - 1).select(
        F.xxhash64("context", "suffix").alias("suffix"),
        F.col("context").alias("shorter"),
        model.discounted(n - 1).alias("claim"),
        (F.col("count") > model.n_tokens // _MOST_BROADCAST_SUFFIXES).alias(
            "is_frequent"
        ),
    )
    frequent_suffixes = F.broadcast(suffixes.filter("is_frequent"))
    unmatched = ngrams.join(frequent_suffixes, "suffix", "left_anti")
    rare_joined = join_skewed(unmatched, suffixes.filter("NOT is_frequent"), "suffix")
    return ngrams.join(frequent_suffixes, "suffix").unionByName(rare_joined)
