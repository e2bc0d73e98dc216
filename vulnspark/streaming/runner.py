"""Configuration and startup of streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vulnspark.session import session_settings

# Without a watermark, state is never evicted. Keep it on disk in RocksDB, and use changelog
# checkpointing so that only each batch's changes are copied to the checkpoint.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint, which must be on shared storage.

    If ``every`` gives a trigger interval, such as ``"5 minutes"``, the query runs until stopped;
    otherwise it ends after processing all available data. ``state_partitions`` defaults to the
    session's shuffle partitions and cannot be changed after the query's first run.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = dict(_ROCKSDB_STATE_CONFIG)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
