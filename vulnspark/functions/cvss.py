"""CVSS vector strings such as ``CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnspark.tables import SCORE_TYPE

# CVSS 3 base metrics and the weights of their values, from the public specification.
BASE_METRICS = ("AV", "AC", "PR", "UI", "S", "C", "I", "A")
_ATTACK_VECTOR = {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2}
_ATTACK_COMPLEXITY = {"L": 0.77, "H": 0.44}
_PRIVILEGES = {"N": 0.85, "L": 0.62, "H": 0.27}
_PRIVILEGES_WITH_CHANGED_SCOPE = {"N": 0.85, "L": 0.68, "H": 0.5}
_USER_INTERACTION = {"N": 0.85, "R": 0.62}
_SCOPE = {"U": 1.0, "C": 1.08}
_CIA_IMPACT = {"H": 0.56, "L": 0.22, "N": 0.0}


def extract_metric_value(vector: Column, metric: str) -> Column:
    """Extract a metric's value from a vector, or null if the metric is missing or duplicated."""
    prefixed_vector = F.concat(F.lit("/"), vector)
    marker = f"/{metric}:"
    occurs_once = prefixed_vector.contains(marker) & (
        F.substring_index(prefixed_vector, marker, 2) == prefixed_vector
    )
    return F.when(
        occurs_once,
        F.substring_index(F.substring_index(prefixed_vector, marker, -1), "/", 1),
    )


def decode_metric_value(code: Column, mapping: Mapping[str, str | float]) -> Column:
    """Map a metric's letter code to its label or weight, or null if the code is unknown."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[code]


def base_score_terms(metrics: Mapping[str, Column]) -> dict[str, Column]:
    """Compute the CVSS 3 terms ``loss`` (impact sub-score), ``exploitability`` and ``scope``."""
    confidentiality, integrity, availability = (
        decode_metric_value(metrics[key], _CIA_IMPACT) for key in "CIA"
    )
    privileges = F.when(
        metrics["S"] == "C",
        decode_metric_value(metrics["PR"], _PRIVILEGES_WITH_CHANGED_SCOPE),
    ).otherwise(decode_metric_value(metrics["PR"], _PRIVILEGES))
    exploitability = (
        8.22
        * decode_metric_value(metrics["AV"], _ATTACK_VECTOR)
        * decode_metric_value(metrics["AC"], _ATTACK_COMPLEXITY)
        * privileges
        * decode_metric_value(metrics["UI"], _USER_INTERACTION)
    )
    return {
        "loss": 1 - (1 - confidentiality) * (1 - integrity) * (1 - availability),
        "exploitability": exploitability,
        "scope": decode_metric_value(metrics["S"], _SCOPE),
    }


def base_score(loss: Column, exploitability: Column, scope: Column) -> Column:
    """Compute the CVSS 3 base score from its terms, or null if any term is null."""
    changed_scope_impact = 7.52 * (loss - 0.029) - 3.25 * F.pow(loss - 0.02, 15)
    impact = F.when(scope > 1, changed_scope_impact).otherwise(6.42 * loss)
    raw_score = F.when(
        impact > 0, F.least((impact + exploitability) * scope, F.lit(10.0))
    ).otherwise(0)
    # Round to five decimals first so floating-point error is not rounded up to the next tenth.
    score = F.ceil(raw_score.cast("decimal(7,5)"), 1).cast(SCORE_TYPE)
    return F.when((loss + exploitability + scope).isNotNull(), score)
