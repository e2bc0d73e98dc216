"""Predefined queries for the text operators, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``) and, for
decontamination, ``benchmark.parquet`` (``item_id``, ``text``). Every query processes all documents.
Large outputs are reported as digests; the operators themselves return them in full.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.llm import bpe
from vulnspark.llm.batches import as_bytes
from vulnspark.llm.decontamination import find_contamination
from vulnspark.llm.katz_model import train_katz
from vulnspark.llm.katz_scoring import score_texts
from vulnspark.llm.line_dedup import remove_repeated_lines
from vulnspark.llm.quality_classifier import score_quality, train_quality_model
from vulnspark.llm.quality_rules import apply_quality_rules
from vulnspark.llm.simhash import group_near_duplicates

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from a directory, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.Vocabulary.load(os.path.join(tokenizer_dir, VOCABULARY_FILE))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, language reference distances and ``kept`` flag."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "lang")
    return apply_quality_rules(docs).drop("text", "lang")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    result_schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return bpe.with_codec(
        docs, default_vocabulary(), "text", _compute_round_trip_digests, result_schema
    ).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir).select("doc_id", "text"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on heuristic labels from the same corpus."""
    docs = read_table(spark, data_dir)
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and report the matching items and positions."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "matches"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz model trained with 20% of the corpus held out."""
    docs = read_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_katz(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _compute_round_trip_digests(codec: bpe.Codec, texts: pa.Array) -> list[pa.Array]:
    """Return token counts and SHA-256 digests of ids (little-endian uint32) and decoded UTF-8."""
    id_lists = codec.encode(texts)
    packed_ids = [ids.values.to_numpy().astype("<u4") for ids in id_lists]
    digests = (
        pa.array([hashlib.sha256(data).hexdigest() for data in column], pa.string())
        for column in (packed_ids, as_bytes(codec.decode(id_lists)))
    )
    return [id_lists.value_lengths().cast(pa.int64()), *digests]
