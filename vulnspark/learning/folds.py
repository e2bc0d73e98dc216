"""Deterministic train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEST_ID_SUFFIXES = ("3", "7")


def is_held_out() -> Column:
    """Return whether a CVE is in the test set, a stable 20% chosen by its id's last character."""
    return F.right("cve_id", F.lit(1)).isin(*_TEST_ID_SUFFIXES)


def assign_fold(has_label: Column, unlabelled_fold: str) -> Column:
    """Assign a row's ``fold``: ``train``, ``test``, or ``unlabelled_fold`` if it has no label."""
    fold = (
        F.when(~has_label, unlabelled_fold)
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    return fold.alias("fold")
