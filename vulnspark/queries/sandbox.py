"""Scratch stores for running jobs without modifying their source tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vulnspark.sources.inputs import PAGES_TABLE, read_table, get_total_table_size
from vulnspark.sources.scratch import create_scratch_path
from vulnspark.sources.store import Store, estimate_shard_count
from vulnspark.tables import Table


def create_store_for_feed(spark: SparkSession, data_dir: str) -> Store:
    """Create an empty store sized for the feed pages in ``data_dir``."""
    n_shards = estimate_shard_count(get_total_table_size(spark, data_dir, PAGES_TABLE))
    return Store.create(spark, create_scratch_path(spark, "store"), n_shards)


def copy_to_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Copy the given tables from ``data_dir`` into a new store, leaving its other tables empty."""
    n_shards = estimate_shard_count(
        get_total_table_size(spark, data_dir, *(table.name for table in tables))
    )
    initial_data = {table: read_table(spark, data_dir, table.name) for table in tables}
    return Store.create(
        spark, create_scratch_path(spark, "store"), n_shards, initial_data
    )
