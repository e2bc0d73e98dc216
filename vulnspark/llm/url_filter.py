"""Allow or block URLs using a short rule list, with a trained model as the fallback."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.llm.batches import (
    to_code_points,
    hash_ngrams,
    limit_arrow_batch_size,
    sliced_udf,
)
from vulnspark.llm.frames import (
    typed_literal,
    bind_once,
    restore_with_results,
    isolate_columns,
)
from vulnspark.llm.linear import SparseFeatures, LinearModel, fit_logistic

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HASH_BITS = 20
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix ``path`` on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def train_url_model(labelled_df: DataFrame, max_examples: int = 20_000) -> LinearModel:
    """Fit a logistic regression on hashed character n-grams of the host and the path.

    ``labelled_df`` has a ``url`` and a boolean ``blocked``. Rows with a null are dropped and
    examples are deduplicated. At most ``max_examples``, sampled by hash, are collected to the
    driver for training.
    """
    examples = (
        labelled_df.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .withColumns(_extract_host_and_path())
        .select("path", "host", "blocked")
        .distinct()
    )
    sample = (
        examples.orderBy(F.xxhash64(*examples.columns)).limit(max_examples).toArrow()
    )
    features = SparseFeatures.of(url_features, sample["path"], sample["host"])
    return fit_logistic(
        features, sample["blocked"].to_numpy().astype(float), l1=0.0, l2=1.0
    )


def filter_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` of every row without a shuffle.

    Adds ``host`` (after the first ``://``, ASCII-lowercased, including port and user), ``path``
    (without query and fragment), ``rule`` (host and path of the longest matching rule, or null),
    ``verdict`` and the model's ``block_probability``. A matching rule takes precedence, with ties
    going to a block rule; otherwise the URL is blocked if its probability exceeds ``threshold``.
    A null URL, or one without ``://``, has an empty host and path and gets the model's base rate.
    """
    limit_arrow_batch_size(pages.sparkSession)

    def predict_probabilities(paths: pa.Array, hosts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(url_features(paths, hosts)))

    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    classified_df = (
        isolate_columns(pages, "url")
        .withColumns(_extract_host_and_path())
        .withColumn(
            "block_probability",
            sliced_udf(predict_probabilities, "double")("path", "host"),
        )
        .withColumn(
            "fitting",
            bind_once(
                F.struct("host", "path"), lambda url: _longest_matching_rule(url, rules)
            ),
        )
        .withColumn("rule", F.concat("fitting.host", "fitting.path"))
        .withColumn("verdict", F.coalesce("fitting.verdict", model_verdict))
    )
    return restore_with_results(
        pages, classified_df, "host", "path", "rule", "verdict", "block_probability"
    )


def url_features(paths: pa.Array, hosts: pa.Array) -> SparseFeatures:
    """Build binary character n-gram features, hashing paths and hosts into separate ranges."""
    row_indices, feature_indices = [], []
    for field_index, texts in enumerate((paths, hosts)):
        # Use "?" as the start and end marker, since neither a path nor a host can contain it.
        code_points, starts = to_code_points(
            [text and f"?{text}?" for text in texts.to_pylist()], ""
        )
        row_ids = np.repeat(
            np.arange(len(texts)), np.diff(starts, append=len(code_points))
        )
        for length in NGRAM_LENGTHS:
            hashes = hash_ngrams(code_points, length)
            valid_positions = np.flatnonzero(
                row_ids[: len(hashes)] == row_ids[length - 1 :]
            )
            row_indices.append(row_ids[valid_positions])
            feature_indices.append(
                hashes[valid_positions] >> (32 - _HASH_BITS) | field_index << _HASH_BITS
            )
    counts = SparseFeatures.counting(
        len(paths), np.concatenate(row_indices), np.concatenate(feature_indices)
    )
    return replace(counts, values=np.ones_like(counts.values))


def _extract_host_and_path() -> dict[str, Column]:
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }


def _longest_matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    def matches_url(rule: Column) -> Column:
        is_subdomain = F.endswith(url["host"], F.concat(F.lit("."), rule["host"]))
        return ((url["host"] == rule["host"]) | is_subdomain) & F.startswith(
            url["path"], rule["path"]
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rules_array = typed_literal(
        [asdict(rule) for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )
    return F.get(F.filter(rules_array, matches_url), 0)
