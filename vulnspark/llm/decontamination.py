"""Detect benchmark contamination: documents with exact or fuzzy matches of benchmark text."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.llm.batches import limit_arrow_batch_size, iter_slices
from vulnspark.llm.frames import (
    document_key,
    settle,
    restore_with_results,
    isolate_columns,
)
from vulnspark.llm.passage_search import PassageIndex, MatchTolerance
from vulnspark.operators.joins import join_skewed, union_all


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 2**21,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` against a benchmark of ``item_id`` and ``text``.

    A document matches an item if it contains one of the item's passages within the allowed edit
    distance, ignoring case, punctuation and whitespace. By default, any exact overlap of 79
    normalized characters is detected. ``matches`` lists the matched items sorted by id, each with
    the ``start`` and ``end`` of its matched passages in code points, the ``edits`` of the best
    match, and the fraction of the item's passages that matched as ``coverage``.

    Null and empty texts never match. Duplicate benchmark rows count once, and ids may be null or
    duplicated on either side. The benchmark is hash-partitioned into blocks of about
    ``block_chars`` characters, and each block is sent to the executors for one full corpus scan.
    """
    limit_arrow_batch_size(docs.sparkSession)
    work_df = isolate_columns(docs, "doc_id", "text").withColumn(
        "doc_key", document_key()
    )
    items = settle(
        benchmark.select(
            "item_id", "text", F.xxhash64("item_id", "text").alias("item_hash")
        )
        .filter(F.length("text") >= tolerance.min_chars)
        .distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )
    blocks = (
        items.filter(F.pmod("item_hash", n_blocks) == block)
        for block in range(n_blocks)
    )
    passage_matches = union_all(
        [settle(_search_block(work_df, block, tolerance)) for block in blocks]
    )

    match = F.struct(
        "item_id",
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
        (F.count_distinct("passage") / F.max("n_passages")).alias("coverage"),
    )
    doc_matches = settle(
        passage_matches.groupBy("doc_key", "item_id", "item_hash")
        .agg(match.alias("match"))
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list("match")).alias("quoted"))
    )
    results = {
        "contaminated": F.isnotnull("quoted"),
        "matches": F.coalesce("quoted", F.array()),
    }
    work_df = join_skewed(work_df, doc_matches, "doc_key", "left").withColumns(results)
    return restore_with_results(docs, work_df, *results)


def _search_block(
    docs: DataFrame, block: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return one row per input row and matching passage in the benchmark block."""
    items = block.toArrow()
    index = PassageIndex(items["text"].to_pylist(), tolerance)
    item_keys = items.drop_columns("text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_slices(batch["text"]):
                matches = index.search(batch["text"][span].fill_null("").to_pylist())
                item_indices = index.item_of[matches["passage"]]
                columns = {
                    "doc_key": batch["doc_key"][span].take(matches.pop("row")),
                    **{
                        name: item_keys[name].take(item_indices)
                        for name in item_keys.column_names
                    },
                    "n_passages": index.n_passages[item_indices],
                }
                yield from pa.table(columns | matches).to_batches()

    schema = (
        f"{docs.select('doc_key').schema.toDDL()}, {block.drop('text').schema.toDDL()}, "
        "n_passages bigint, passage bigint, edits bigint, start bigint, end bigint"
    )
    return docs.select("doc_key", "text").mapInArrow(search, schema)
