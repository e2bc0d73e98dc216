"""Scoring texts with a Katz model that is far too large to broadcast.

Each chunk of texts asks the shards of the model for its distinct n-grams, in one batch per order,
and evaluates the backoff recursion for every token once the answers are back. After Brants, Popat,
Xu, Och and Dean, "Large language models in machine translation" (2007).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.llm import ngrams
from vulnspark.llm.batches import limit_arrow_batch_size
from vulnspark.llm.frames import settle
from vulnspark.llm.katz_model import KatzModel
from vulnspark.operators.joins import union_all
from vulnspark.session import get_shuffle_partitions

# Statistics per key: its count as an n-gram, and its total count and backoff weight as a context.
_STAT_DTYPES = {"count": np.int64, "total": np.int64, "log_backoff": np.float64}
_STAT_BLOCKS_SCHEMA = ", ".join(f"{name} binary" for name in _STAT_DTYPES)
_SHARDING_BATCH_ROWS = 1_000_000


def score_texts(
    docs: DataFrame, model: KatzModel, keys_per_shard: int = 2_000_000
) -> DataFrame:
    """Score the full ``text`` of each document and return one row per input row.

    - ``doc_id``: may be null or duplicated;
    - ``n_tokens``: the number of words plus one end token, so 1 for a null or empty text;
    - ``n_known``: the number of those tokens seen in training;
    - ``base_score``: the log10 probability under a unigram model with add-0.5 smoothing;
    - ``score`` and ``perplexity``: the model's log10 probability and per-token perplexity.

    A model trained on an empty corpus treats every token as an unknown word with probability 1.
    Each task holds about ``keys_per_shard`` model entries and requested keys; larger shards produce
    fewer, larger blocks.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ngrams.iter_chunks(batches):
            yield chunk.to_row().append_column(
                "n_tokens", pa.array([len(chunk.tokens)])
            )

    chunks = settle(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(build_chunks, f"{ngrams.CHUNK_SCHEMA}, n_tokens bigint")
        .withColumn("chunk", F.monotonically_increasing_id())
    )
    n_keys = (chunks.agg(F.sum("n_tokens")).first()[0] or 0) + sum(model.n_ngrams)
    n_shards = max(
        n_keys // keys_per_shard, 2 * get_shuffle_partitions(docs.sparkSession)
    )
    stats = [
        settle(_lookup_ngram_stats(chunks, model, n + 1, n_shards))
        for n in range(model.order)
    ]
    return _score_chunks(chunks, union_all(stats), model)


def _lookup_ngram_stats(
    chunks: DataFrame, model: KatzModel, n: int, n_shards: int
) -> DataFrame:
    """Return the statistics of each chunk's distinct n-grams, per chunk and shard, in key order."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, chunk_id in enumerate(batch["chunk"].to_pylist()):
                _, _, keys = deque(
                    ngrams.TokenChunk.from_row(batch, row_idx).ngrams(n), maxlen=1
                ).pop()
                keys.sort()
                keys = keys[np.append(True, keys[1:] != keys[:-1])]
                shards, ranges = ngrams.shard_ranges(keys, n_shards)
                blocks = [ngrams.pack_keys(keys[key_range]) for key_range in ranges]
                chunk_ids = np.full_like(shards, chunk_id)
                yield pa.record_batch(
                    {"chunk": chunk_ids, "shard": shards, "keys": blocks}
                )

    def lookup_stats(requests: pa.Table, entries: pa.Table) -> pa.Table:
        # Append a maximum sentinel key with zeroed statistics so every search stays in bounds.
        key_arrays = [
            *map(ngrams.unpack_keys, entries["keys"]),
            np.array([2**64 - 1], np.uint64),
        ]
        model_keys, inverse = np.unique(np.concatenate(key_arrays), return_inverse=True)
        stats = {
            name: np.zeros(len(model_keys), dtype)
            for name, dtype in _STAT_DTYPES.items()
        }
        for name, dtype in _STAT_DTYPES.items():
            np.add.at(
                stats[name], inverse[:-1], ngrams.unpack_all(entries[name], dtype)
            )
        blocks: dict[str, list[bytes]] = {name: [] for name in _STAT_DTYPES}
        for requested_keys in map(ngrams.unpack_keys, requests["keys"]):
            indices = np.searchsorted(model_keys, requested_keys)
            indices[model_keys[indices] != requested_keys] = -1
            for name, values in stats.items():
                blocks[name].append(ngrams.pack(values[indices]))
        columns = {
            name: pa.array(packed, pa.binary()) for name, packed in blocks.items()
        }
        return pa.table(
            {"chunk": requests["chunk"], "shard": requests["shard"], **columns}
        )

    requests = chunks.mapInArrow(
        build_requests, "chunk bigint, shard bigint, keys binary"
    )
    shards = requests.groupBy("shard").cogroup(
        _shard_model(model, n, n_shards).groupBy("shard")
    )
    responses = shards.applyInArrow(
        lookup_stats, f"chunk bigint, shard bigint, {_STAT_BLOCKS_SCHEMA}"
    )
    return responses.withColumn("n", F.lit(n))


def _shard_model(model: KatzModel, n: int, n_shards: int) -> DataFrame:
    """Partition the model's statistics for order ``n`` into compressed blocks per shard."""
    parts = [
        model.counts(n).select(F.xxhash64("context", "suffix").alias("key"), "count")
    ]
    if n < model.order:
        parts.append(model.contexts(n + 1).withColumnRenamed("context", "key"))

    def pack_blocks(rows: pa.Table) -> pa.RecordBatch:
        keys = rows["key"].to_numpy().view(np.uint64)
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        shards, ranges = ngrams.shard_ranges(keys, n_shards)
        blocks = {
            "shard": shards,
            "keys": [ngrams.pack_keys(keys[key_range]) for key_range in ranges],
        }
        for name, dtype in _STAT_DTYPES.items():
            has_column = name in rows.column_names
            values = (
                rows[name].to_numpy()[sort_order]
                if has_column
                else np.zeros(len(keys), dtype)
            )
            blocks[name] = [ngrams.pack(values[key_range]) for key_range in ranges]
        return pa.record_batch(blocks)

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= _SHARDING_BATCH_ROWS:
                yield pack_blocks(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield pack_blocks(pa.Table.from_batches(buffer))

    return (
        union_all(parts)
        .fillna(0)
        .mapInArrow(shard_batches, f"shard bigint, keys binary, {_STAT_BLOCKS_SCHEMA}")
    )


def _score_chunks(
    chunks: DataFrame, ngram_stats: DataFrame, model: KatzModel
) -> DataFrame:
    order = model.order
    ratios = [np.array([0.0, *discounts, 1.0]) for discounts in model.discounts]
    smoothed_total = model.n_tokens + 0.5 * (model.n_ngrams[0] + 1)
    start_contexts = [_get_start_context(model, n + 1) for n in range(order)]

    def score_chunk(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        chunk = ngrams.TokenChunk.from_row(rows, 0)
        blocks = blocks.sort_by("shard")
        log_probability = np.zeros(len(chunk.tokens))
        total, log_backoff = start_contexts[0]
        for n, (_, _, keys) in enumerate(chunk.ngrams(order), start=1):
            inverse = np.unique(keys, return_inverse=True)[1]
            stats = blocks.filter(pc.equal(blocks["n"], n))
            count = ngrams.unpack_all(stats["count"], np.int64)
            if n == 1:
                n_known = np.add.reduceat(
                    (count > 0)[inverse], chunk.starts, dtype=np.int64
                )
                smoothed = np.log10((count + 0.5) / smoothed_total)
                base_score = np.add.reduceat(smoothed[inverse], chunk.starts)
            # Evaluate the recursion bottom-up: use the discounted probability if the n-gram was
            # seen, otherwise back off to the lower order. An unseen context has backoff weight 1.
            discounted = (count * ratios[n - 1].take(count, mode="clip"))[
                inverse
            ] / np.maximum(total, 1)
            log_probability += log_backoff
            np.log10(discounted, out=log_probability, where=discounted > 0)
            if n < order:
                total, log_backoff = (
                    chunk.previous(
                        ngrams.unpack_all(stats[name], _STAT_DTYPES[name])[inverse],
                        start_value,
                    )
                    for name, start_value in zip(
                        ("total", "log_backoff"), start_contexts[n]
                    )
                )
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "n_tokens": chunk.lengths,
                "n_known": n_known,
                "base_score": base_score,
                "score": np.add.reduceat(log_probability, chunk.starts),
            }
        )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    cogrouped = chunks.groupBy("chunk").cogroup(ngram_stats.groupBy("chunk"))
    scores = cogrouped.applyInArrow(score_chunk, schema)
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _get_start_context(model: KatzModel, n: int) -> tuple[int, float]:
    """Return the total count and log backoff weight of the start-of-text context."""
    row = model.contexts(n).filter(F.col("context") == ngrams.NO_CONTEXT).collect()
    return (row[0].total, row[0].log_backoff) if row else (0, 0.0)
