"""Deduplicate rows by key and upsert batches into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.keys import row_id
from vulnspark.tables import TIME, Table


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key, plus any extra aggregates.

    Uses an aggregation rather than a window to get map-side partial aggregation: a key that occurs
    a billion times is shuffled only once per task.
    """
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    grouped = df.groupBy(*key_cols).agg(
        F.max_by(values, order_by).alias("_last"), *extra_aggs
    )
    return grouped.select(*key_cols, "_last.*", *grouped.columns[len(key_cols) + 1 :])


def exceeds_stored(column: str) -> Column:
    """Build an ``upsert`` condition: the stored value is null or less than the batch value."""
    stored_value = F.col(f"stored.{column}")
    return stored_value.isNull() | (F.col(f"batch.{column}") > stored_value)


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    table: Table,
    update_condition: Column | None = None,
) -> DataFrame:
    """Return the table's rows after inserting the batch's new keys and updating existing ones.

    ``batch`` has one row per key and supplies its own ``_created_at`` and ``_modified_at``. An
    update overwrites exactly the columns present in the batch, even with null, but preserves
    ``_created_at`` and a child row's ``id``. No rows are deleted. ``update_condition`` restricts
    updates and may reference ``stored.<column>`` and ``batch.<column>``.
    """
    is_new = F.col("stored._created_at").isNull()
    should_write = F.col("batch._modified_at").isNotNull()
    if update_condition is not None:
        should_write &= is_new | update_condition
    batch_columns = set(batch.columns)

    def merge_column(name: str) -> Column:
        if name in table.key:
            return F.col(name)
        stored_value = F.col(f"stored.{name}")
        if name == "id":
            return F.coalesce(stored_value.cast("string"), row_id(table))
        if name not in batch_columns:
            return stored_value
        use_batch_value = is_new if name == "_created_at" else should_write
        return F.when(use_batch_value, F.col(f"batch.{name}")).otherwise(stored_value)

    joined = stored.alias("stored").join(
        batch.alias("batch"), list(table.key), "full_outer"
    )
    return joined.select(*map(merge_column, stored.columns)).toDF(*stored.columns)


def apply_changes(
    stored: DataFrame, changes: DataFrame, table: Table, order_col: str
) -> DataFrame:
    """Upsert several batches at once, each of which has one row per key.

    For each key, the row with the highest ``order_col`` wins, with ties going to the earliest
    ``_modified_at``. This is idempotent: replaying some or all of the changes has no effect.
    """
    age = F.lit("9999-12-31").cast(TIME) - F.col("_modified_at")
    first_created_at = F.min("_created_at").alias("_first_created_at")
    batch = get_latest_per_key(
        changes, table.key, F.struct(order_col, age), first_created_at
    ).drop("_created_at")
    batch = batch.withColumnRenamed("_first_created_at", "_created_at")
    return upsert(stored, batch, table, exceeds_stored(order_col))
