"""Read input tables by name from a folder of ``<name>.parquet`` tables or from a store."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vulnspark.sources import files
from vulnspark.sources.store import Store
from vulnspark.tables import (
    ALL_TABLES,
    DESCRIPTIONS,
    ROW_ID,
    STAGED_TARGETS,
    TABLES_BY_NAME,
    Table,
)

PAGES_TABLE = "feed_pages"
REQUESTS_TABLE = "api_requests"
# Copies of the five tables that may violate any constraint, e.g. ``damaged_cpe`` for ``cve_cpe``.
DAMAGED_TABLE_NAMES = {
    table: f"damaged_{table.name.removeprefix('cve_')}" for table in ALL_TABLES
}

# Minimum size of the file split that Spark assigns to a scan task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TEXT_BYTES_PER_TASK = 128 * 2**10


def _exported_schema(table: Table) -> str:
    """Return the DDL schema of a relational database export, where child ids are serial numbers."""
    return ", ".join(
        f"{field.name} {'bigint' if field is ROW_ID else field.data_type}"
        for field in table.stored_fields
    )


def _staged_schema(table: Table) -> str:
    data_columns = ", ".join(f"{field.name} {field.raw_type}" for field in table.fields)
    return f"seq bigint, staged_at timestamp_ntz, {data_columns}"


SCHEMAS = {
    PAGES_TABLE: (
        "run_id bigint, start_index bigint, fetched_at timestamp_ntz, status_code int, body string"
    ),
    REQUESTS_TABLE: (
        "request_id bigint, requested_at timestamp_ntz, endpoint string, cve_id string, "
        "min_published_at string, max_published_at string"
    ),
    **{table.name: _exported_schema(table) for table in ALL_TABLES},
    **{name: _staged_schema(table) for name, table in STAGED_TARGETS.items()},
    **{
        name: f"row_no bigint, {_exported_schema(table)}"
        for table, name in DAMAGED_TABLE_NAMES.items()
    },
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table by name with its declared schema."""
    if _is_in_store(spark, folder, name):
        return Store.open(spark, folder).table(TABLES_BY_NAME[name])
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{folder} holds no table {name}")
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return (
        _repartition_if_small(df, get_total_table_size(spark, folder, name))
        if name == PAGES_TABLE
        else df
    )


def read_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the descriptions table, repartitioning if needed for CPU-heavy text processing."""
    name = DESCRIPTIONS.name
    return _repartition_if_small(
        read_table(spark, folder, name), get_total_table_size(spark, folder, name)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from a folder, in the given order."""
    return [read_table(spark, folder, name) for name in names]


def make_table_reader(spark: SparkSession, folder: str) -> Callable[[Table], DataFrame]:
    """Return a function that reads any of the five tables from a folder, like ``Store.table``."""
    return lambda table: read_table(spark, folder, table.name)


def read_damaged_tables(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    """Read the damaged copy of each of the five tables from a folder."""
    return {
        table: read_table(spark, folder, name)
        for table, name in DAMAGED_TABLE_NAMES.items()
    }


def get_total_table_size(spark: SparkSession, folder: str, *names: str) -> int:
    """Return the combined size of the named tables, in bytes."""
    paths = [
        name if _is_in_store(spark, folder, name) else f"{name}.parquet"
        for name in names
    ]
    return sum(files.get_size_in_bytes(spark, f"{folder}/{path}") for path in paths)


def _is_in_store(spark: SparkSession, folder: str, name: str) -> bool:
    return name in TABLES_BY_NAME and Store.exists(spark, folder)


def _repartition_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Repartition a text table that has too few input splits to keep most cores busy.

    Compressed text takes far longer to parse than to read. Larger tables are parsed in their scan
    tasks, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_in_bytes // _MIN_TEXT_BYTES_PER_TASK)
    num_splits = math.ceil(size_in_bytes / _MIN_SPLIT_BYTES)
    return df.repartition(num_tasks) if num_tasks > 2 * num_splits else df
