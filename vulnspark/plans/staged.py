"""Write flat, unvalidated batches of staged rows to a store table.

Each staged row has ``seq``, its write order among all rows ever staged for the table, and
``staged_at``, the source of its audit timestamps. Rows with the same ``seq`` are duplicates.
Each job is equivalent to writing the rows one at a time in ``seq`` order. Invalid rows and orphans
(rows with no parent CVE) are quarantined before the batch is deduplicated by key.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.conversions import convert
from vulnspark.functions.keys import row_id
from vulnspark.functions.rules import breaks_a_rule, broken_rules
from vulnspark.operators.joins import join_skewed
from vulnspark.operators.merge import exceeds_stored, get_latest_per_key, upsert
from vulnspark.session import Result, cached, run_concurrently
from vulnspark.sources.portion import StoreSlice
from vulnspark.sources.scratch import materialize
from vulnspark.sources.store import SEQ, Store
from vulnspark.tables import CVES, Table

_log = logging.getLogger(__name__)


def deduplicate_staged(staged: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key, unvalidated, with the key's distinct row count as ``n_rows``.

    Rows with a null in any key column are dropped.
    """
    distinct_rows = staged.dropna(subset=list(key_cols)).distinct()
    return get_latest_per_key(
        distinct_rows, key_cols, "seq", F.count("*").alias("n_rows")
    )


def upsert_staged(
    store: Store, table: Table, staged: DataFrame, columns: Sequence[str] | None = None
) -> int:
    """Insert new keys and overwrite the supplied columns of existing keys, including with nulls.

    Optional columns missing from the batch or from ``columns`` are neither validated nor written.
    A stored row is only updated by a row with a higher ``seq``, so late-arriving and replayed rows
    are safe. Returns and logs the number of keys skipped for this reason, which helps detect a
    batch whose ``seq`` has been reset.
    """
    if columns is not None:
        staged = staged.select("seq", "staged_at", *columns)

    def upsert_batch(store_slice: StoreSlice, batch: DataFrame) -> int:
        stored = store_slice.rows(table)
        stored_seqs = stored.select(
            *table.key, F.col(SEQ).alias("_stored_seq")
        ).dropna()
        is_stale = F.col(SEQ) <= F.col("_stored_seq")
        stale_count = 0
        if not stored_seqs.isEmpty():
            stale_count = (
                batch.join(stored_seqs, list(table.key)).filter(is_stale).count()
            )
        store_slice.replace(table, upsert(stored, batch, table, exceeds_stored(SEQ)))
        return stale_count

    if stale_count := _merge_staged(store, table, staged, F.col(SEQ), upsert_batch):
        _log.warning(
            "%d keys of %s already had an equal or higher seq", stale_count, table.name
        )
    return stale_count


def upsert_as_deltas(store: Store, table: Table, staged: DataFrame) -> None:
    """Upsert a small batch by appending its rows as deltas.

    Falls back to ``upsert_staged`` if the batch does not supply every column.
    """
    if table.limited_to(staged.columns) != table:
        upsert_staged(store, table, staged)
        return
    _merge_staged(
        store,
        table,
        staged,
        F.col(SEQ),
        lambda _, batch: store.add_changes(table, batch, SEQ),
    )


def upsert_all(store: Store, batches: Mapping[Table, DataFrame]) -> None:
    """Run ``upsert_staged`` per table, ``cves`` first so children of new CVEs are not orphaned."""
    write_tasks = {
        table: partial(upsert_staged, store, table, batch)
        for table, batch in batches.items()
    }
    if CVES in write_tasks:
        write_tasks.pop(CVES)()
    run_concurrently(store.spark, write_tasks.values())


def upsert_newer_headers(store: Store, staged: DataFrame) -> None:
    """Upsert into ``cves``, replacing a header only with one that has a later ``last_modified_at``."""
    dedup_order = F.struct("last_modified_at", -F.col(SEQ))
    is_newer = exceeds_stored("last_modified_at")

    def upsert_batch(store_slice: StoreSlice, batch: DataFrame) -> None:
        store_slice.replace(CVES, upsert(store_slice.rows(CVES), batch, CVES, is_newer))

    _merge_staged(store, CVES, staged, dedup_order, upsert_batch)


def append_staged(store: Store, table: Table, staged: DataFrame) -> DataFrame:
    """Insert rows without updating existing ones, and return every row with its ``outcome``.

    The outcome is ``invalid``, ``orphan``, ``duplicate`` (the key is already stored or was appended
    earlier in the batch) or ``appended``.
    """
    projected_table = table.limited_to(staged.columns)
    store_slice = StoreSlice.touched_by(store, staged, table.cve_column)
    key = F.struct(
        *(convert(table.field(name), F.col(name)).alias(name) for name in table.key)
    )
    validated = _validate_staged(
        store_slice, projected_table, staged.distinct()
    ).withColumn("_key", key)

    existing_keys = store_slice.rows(table).select(F.struct(*table.key).alias("_key"))
    new_keys = (
        validated.filter(F.isnull("outcome"))
        .groupBy("_key")
        .agg(F.min("seq").alias("_first"))
        .join(existing_keys, "_key", "left_anti")
    )
    dedup_outcome = F.when(F.col("seq") == F.col("_first"), "appended").otherwise(
        "duplicate"
    )
    # Materialize first, because the append modifies the table that the outcomes are computed from.
    with_outcome = materialize(
        join_skewed(validated, new_keys, "_key", "left")
        .withColumn("outcome", F.coalesce("outcome", dedup_outcome))
        .drop("_key", "_first")
    )

    accepted = _cast_to_table_schema(
        with_outcome.filter("outcome = 'appended'"), projected_table
    )
    accepted = accepted.withColumn("_created_at", F.col("_modified_at"))
    if table.parent:
        accepted = accepted.withColumn("id", row_id(table))
    rejected = with_outcome.filter("outcome != 'appended'")
    _write_with_quarantine(
        store, projected_table, rejected, partial(store.append, table, accepted)
    )
    return with_outcome


def _merge_staged(
    store: Store,
    table: Table,
    staged: DataFrame,
    order_by: Column,
    write_fn: Callable[[StoreSlice, DataFrame], Result],
) -> Result:
    """Quarantine rejected rows and pass the last valid row per key by ``order_by`` to ``write_fn``."""
    projected_table = table.limited_to(staged.columns)
    store_slice = StoreSlice.touched_by(store, staged, table.cve_column)
    with cached(_validate_staged(store_slice, projected_table, staged)) as validated:
        accepted = _cast_to_table_schema(
            validated.filter(F.isnull("outcome")), projected_table
        )
        created_at = F.min_by("_modified_at", SEQ).alias("_created_at")
        batch = get_latest_per_key(accepted, table.key, order_by, created_at)
        rejected = validated.filter(F.isnotnull("outcome"))
        return _write_with_quarantine(
            store, projected_table, rejected, partial(write_fn, store_slice, batch)
        )


def _validate_staged(
    store_slice: StoreSlice, table: Table, staged: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column: ``invalid``, ``orphan``, or null if the row passes validation."""
    outcome = F.when(_is_invalid(table), "invalid")
    if not table.parent:
        return staged.withColumn("outcome", outcome)
    parent_keys = store_slice.rows(CVES).selectExpr("id as cve_id", "true as _known")
    outcome = outcome.when(F.isnull("_known"), "orphan").alias("outcome")
    return join_skewed(staged, parent_keys, "cve_id", "left").select(
        *staged.columns, outcome
    )


def _cast_to_table_schema(accepted: DataFrame, table: Table) -> DataFrame:
    typed_cols = [convert(field, F.col(field.name)) for field in table.fields]
    return accepted.select("seq", "staged_at", *typed_cols).toDF(
        SEQ, "_modified_at", *table.columns
    )


def _write_with_quarantine(
    store: Store, table: Table, rejected: DataFrame, write_fn: Callable[[], Result]
) -> Result:
    with_violations = rejected.withColumn("broken_rules", _broken_rules(table))
    quarantine_fn = partial(store.quarantine, table.name, with_violations, ["seq"])
    return run_concurrently(store.spark, [write_fn, quarantine_fn])[0]


_is_invalid = cache(breaks_a_rule)
_broken_rules = cache(broken_rules)
