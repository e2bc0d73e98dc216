"""Remove exact and near-duplicate lines across the corpus, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.llm.frames import (
    WORD_CHARACTER,
    document_key,
    bind_once,
    settle,
    restore_with_results,
    split_words,
    isolate_columns,
)
from vulnspark.llm.similar_lines import find_near_duplicate_lines
from vulnspark.operators.joins import join_skewed, union_all


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on ``\\n``. A line is removed if its case-sensitive word set has a Jaccard
    similarity of at least ``threshold`` with any earlier line, even one that is itself removed.
    Lines are ordered by ``doc_id``, nulls last, then by position in the document; different texts
    with the same id are ordered by a hash. Words are compared by their 64-bit hashes.

    Lines without words are kept. A null text stays null and has no lines, and a text whose lines
    are all removed becomes empty. Rows with the same id and text count as one document and get the
    same result. Exact duplicates are aggregated before the shuffle, so a line that appears on every
    page does not become a hot key.
    """
    keyed_docs = isolate_columns(docs, "doc_id", "text").withColumn(
        "doc_key", document_key()
    )
    word_hashes = F.array_distinct(
        F.transform(split_words("line"), lambda word: F.xxhash64(word))
    )
    lines = settle(
        keyed_docs.select(
            "doc_key", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(F.col("line").rlike(WORD_CHARACTER))
        .groupBy("line")
        .agg(F.min(F.struct("doc_key", "number")).alias("place"))
        .select(
            F.monotonically_increasing_id().alias("id"),
            "place",
            word_hashes.alias("words"),
        )
    )

    near_duplicates = find_near_duplicate_lines(lines, threshold)
    line_positions = [
        lines.selectExpr("place.doc_key", "place.number AS first"),
        near_duplicates.selectExpr("place.doc_key", "place.number AS matched"),
    ]
    kept_numbers = F.array_except(
        F.collect_list("first"), F.collect_set("matched")
    ).alias("original")
    kept_by_doc = (
        union_all(line_positions)
        .repartition("doc_key")
        .groupBy("doc_key")
        .agg(kept_numbers)
    )
    rewritten = bind_once(F.split("text", "\n"), _rebuild_text)
    keyed_docs = join_skewed(keyed_docs, kept_by_doc, "doc_key", "left").withColumn(
        "rewritten", rewritten
    )
    result_columns = ("text", "n_lines", "n_removed_lines")
    return restore_with_results(
        docs, keyed_docs.drop("text").select("*", "rewritten.*"), *result_columns
    )


def _rebuild_text(lines: Column) -> Column:
    """Rebuild the text from lines that have no words or are in ``original``, with line counts."""
    blank_numbers = F.transform(
        lines, lambda line, number: F.when(~line.rlike(WORD_CHARACTER), number)
    )
    kept_numbers = F.sort_array(
        F.concat(F.array_compact(blank_numbers), F.coalesce("original", F.array()))
    )
    n_lines = F.array_size(lines).cast("long")
    return bind_once(
        F.transform(kept_numbers, lambda number: lines[number]),
        lambda kept_lines: F.struct(
            F.array_join(kept_lines, "\n").alias("text"),
            F.coalesce(n_lines, F.lit(0)).alias("n_lines"),
            F.coalesce(n_lines - F.size(kept_lines), F.lit(0)).alias("n_removed_lines"),
        ),
    )
