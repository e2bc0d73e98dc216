"""Queries that create a store and load the feed into it."""

from __future__ import annotations

from collections import Counter
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from vulnspark.operators.records import validate_feed
from vulnspark.plans import end_to_end, feed_audit, inventory, load, reports
from vulnspark.queries.sandbox import copy_to_store, create_store_for_feed
from vulnspark.sources.inputs import PAGES_TABLE, read_table, get_total_table_size
from vulnspark.sources.scratch import create_scratch_path
from vulnspark.sources.store import ORIGIN, Store, estimate_shard_count
from vulnspark.tables import ALL_TABLES, CVES, Table

RELOAD_TIME = "2025-06-01"


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a load."""


def create_tables(
    spark: SparkSession, data_dir: str, namespace: str = "cve_scratch"
) -> DataFrame:
    """Replace a populated store with a new one, then register and describe its SQL tables."""
    populated_store = copy_to_store(spark, data_dir, *ALL_TABLES)
    store = Store.create(
        spark, populated_store.location, populated_store.shards, replace=True
    )
    store.register(namespace)
    return store.describe(namespace)


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run into an empty store up to its first failure, and list the stored CVEs."""
    store = create_store_for_feed(spark, data_dir)
    load.load_until_failure(store, read_table(spark, data_dir, PAGES_TABLE))
    return inventory.cves_with_child_counts(store)


def load_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why a fail-fast load stops for each run."""
    return load.run_outcomes(validate_feed(read_table(spark, data_dir, PAGES_TABLE)))


def load_feed_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid records into an empty store, and list each row with its lineage."""
    store = create_store_for_feed(spark, data_dir)
    load.load_with_quarantine(store, read_table(spark, data_dir, PAGES_TABLE))
    return inventory.list_rows(store.rows, f"{ORIGIN}.*")


def reload_feed(
    spark: SparkSession, data_dir: str, loaded_at: str = RELOAD_TIME
) -> DataFrame:
    """Upsert the feed into the stored tables, and list each row with its audit timestamps."""
    store = copy_to_store(spark, data_dir, *ALL_TABLES)
    load.load_with_quarantine(
        store, read_table(spark, data_dir, PAGES_TABLE), loaded_at
    )
    return inventory.list_rows(store.table, "_created_at", "_modified_at")


def resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a batched load during its second commit, then resume."""
    store = create_store_for_feed(spark, data_dir)
    pages = read_table(spark, data_dir, PAGES_TABLE)
    write_counts = Counter()

    def fail_after_second_cves_write(table: Table) -> None:
        write_counts[table] += 1
        if write_counts[CVES] == 2:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        load.load_in_batches(
            store, pages, commits=3, on_written=fail_after_second_cves_write
        )
    reopened_store = Store.open(spark, store.location)
    load.load_in_batches(reopened_store, pages, commits=2)
    return inventory.rows_supplied_by(reopened_store, feed_audit.good_pages(pages))


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: create a store, load the feed and compute the five reports."""
    pages = read_table(spark, data_dir, PAGES_TABLE)
    location = create_scratch_path(spark, "store")
    num_shards = estimate_shard_count(
        get_total_table_size(spark, data_dir, PAGES_TABLE)
    )
    return reports.union_reports(end_to_end.run_pipeline(pages, location, num_shards))
