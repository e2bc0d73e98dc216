"""Streaming ingestion of feed pages and staged rows into the store.

These streams are stateless. Each stored row tracks its source record or staged row, so late data
never overwrites newer data, and reprocessing a row or batch is idempotent.
A batch only appends its rows as deltas; shards are not rewritten until enough deltas accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from vulnspark.plans.load import load_as_deltas
from vulnspark.plans.staged import upsert_as_deltas
from vulnspark.sources.store import Store
from vulnspark.tables import Table


def ingest(pages: DataFrame, store: Store) -> DataStreamWriter:
    """Load each batch of pages into the five tables, quarantining invalid pages and records."""
    return pages.writeStream.foreachBatch(
        lambda batch_df, _: load_as_deltas(store, batch_df)
    )


def upsert_stream(staged: DataFrame, store: Store, table: Table) -> DataStreamWriter:
    """Upsert each batch of staged rows into a table, quarantining invalid and orphan rows."""
    return staged.writeStream.foreachBatch(
        lambda batch_df, _: upsert_as_deltas(store, table, batch_df)
    )
