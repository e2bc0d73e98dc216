"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages accept an empty DataFrame, and all but the last preserve the input schema, including
extra columns. ``sf_dir`` is the directory with ``documents.parquet`` and ``benchmark.parquet``.

Usage: ``python corpus_pipeline.py FOLDER OUTPUT``
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm import bpe
from vulnspark.llm.decontamination import find_contamination
from vulnspark.llm.frames import (
    WORD_CHARACTER,
    settle,
    restore_with_results,
    isolate_columns,
)
from vulnspark.llm.line_dedup import remove_repeated_lines
from vulnspark.llm.quality_rules import apply_quality_rules
from vulnspark.llm.queries import default_vocabulary, read_table
from vulnspark.llm.simhash import drop_near_duplicates
from vulnspark.session import build_session


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    evaluated_df = apply_quality_rules(isolate_columns(docs, "text", "lang"))
    return restore_with_results(docs, evaluated_df.filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line and recompute ``n_chars``.

    Documents left without words are dropped. Those that had none to begin with pass unchanged.
    """
    deduplicated_df = (
        remove_repeated_lines(isolate_columns(docs, "doc_id", "text"), threshold=0.8)
        .filter((F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD_CHARACTER))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
    updated_columns = [
        name for name in ("text", "n_chars") if name in map(str.lower, docs.columns)
    ]
    return restore_with_results(docs, deduplicated_df, *updated_columns)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near-duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages. Null and empty texts never match."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        isolate_columns(docs, "doc_id", "text"), benchmark_df
    )
    return restore_with_results(docs, flagged_df.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, treating null text as empty.

    ``round_trips`` indicates whether the ids decode back to the original text.
    """
    encoded_df = bpe.encode_and_verify(
        isolate_columns(docs, "text"), default_vocabulary()
    )
    encoded_df = encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))
    return restore_with_results(
        docs, encoded_df, "token_ids", "n_tokens", "round_trips"
    ).drop("text")


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
