"""Delete rows from a store. Loads and upserts never delete rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.keys import row_key_columns
from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.operators.records import last_records, extract_table_rows, valid_records
from vulnspark.session import cached, run_concurrently
from vulnspark.sources.portion import StoreSlice
from vulnspark.sources.scratch import materialize
from vulnspark.sources.store import Store
from vulnspark.tables import CHILD_TABLES, CVES, Table


def delete_cves(store: Store, ids: DataFrame) -> None:
    """Delete the CVEs in a one-column DataFrame of ids, with all their child rows.

    Child rows are deleted first, so an interrupted call leaves no orphans and can be retried.
    """
    # Materialize first: the ids may be a lazy query on the tables about to be modified.
    ids = materialize(ids.toDF("cve_id").distinct())
    store_slice = StoreSlice.touched_by(store, ids, "cve_id")

    def delete_from(table: Table) -> None:
        join_key = table.cve_column
        store_slice.cut_down(
            table,
            join_skewed(
                store_slice.rows(table), ids.toDF(join_key), join_key, "left_anti"
            ),
        )

    run_concurrently(
        store.spark, [partial(delete_from, table) for table in CHILD_TABLES]
    )
    delete_from(CVES)


def prune_stale_children(store: Store, pages: DataFrame) -> DataFrame:
    """Delete child rows missing from their CVE's last valid record, and return their keys.

    CVEs without a valid record in these pages are left unchanged.
    """
    child_fields = ("descriptions", "metrics", "configurations", "references")
    with cached(last_records(valid_records(pages), *child_fields)) as latest:
        incoming_cves = materialize(
            latest.select(F.col("cve.id").alias("cve_id"), "run_id")
        )
        store_slice = StoreSlice.touched_by(store, incoming_cves, "cve_id")

        def prune(table: Table) -> DataFrame:
            key = list(table.key)
            stale = materialize(
                join_skewed(store_slice.rows(table), incoming_cves, "cve_id")
                .join(extract_table_rows(latest, table).select(*key), key, "left_anti")
                .select(*key, "id", "run_id")
            )
            stale_slice = StoreSlice.touched_by(store, stale, "cve_id")
            stale_slice.cut_down(
                table, stale_slice.rows(table).join(stale, key, "left_anti")
            )
            return stale.select(*row_key_columns(table), "id", "run_id")

        return union_all(
            run_concurrently(store.spark, [partial(prune, t) for t in CHILD_TABLES])
        )
