"""Surrogate keys and a common row key format for all five tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnspark.tables import Table


def item_key(table: Table) -> Column:
    """Return a child row's key within its CVE as a string, or an empty string for a header row."""
    return F.col(table.key[1]).cast("string") if table.parent else F.lit("")


def row_key_columns(table: Table) -> list[Column]:
    """Return ``table_name``, ``cve_id`` and ``item_key``, a composite key across all tables."""
    return [
        F.lit(table.name).alias("table_name"),
        F.col(table.cve_column).alias("cve_id"),
        item_key(table).alias("item_key"),
    ]


def row_id(table: Table) -> Column:
    """Generate a child row's surrogate key: the first 128 bits of its natural key's SHA-256 hash.

    Unlike a sequence, it needs no coordination and is deterministic across task retries. At 32
    characters it cannot collide with an imported serial id. The length prefix distinguishes
    ``("a", "bc")`` from ``("ab", "c")``.
    """
    natural_key = F.concat_ws(
        ":", F.length(table.cve_column), table.cve_column, item_key(table)
    )
    return F.sha2(natural_key, 256).substr(1, 32)
