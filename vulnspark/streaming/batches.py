"""Micro-batch helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vulnspark.sources.scratch import create_scratch_path


def foreach_deduplicated_batch(
    stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_handler`` with each batch's distinct, unseen rows.

    A streaming ``dropDuplicates`` shuffles every duplicate to the one task that holds its state,
    whereas an aggregation combines duplicates map-side first. A row is new if its earliest and
    latest batch timestamps are equal; a retried batch keeps its original timestamp.

    Each batch is materialized to Parquet first, so the state is updated once however often the rows
    are read, and joins can use adaptive query execution, which stateful streams disable.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    deduplicated_df = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
    spark = stream.sparkSession
    path = create_scratch_path(spark, "unseen")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(path)
        batch_handler(spark.read.schema(deduplicated_df.schema).parquet(path), batch_id)

    return deduplicated_df.writeStream.outputMode("update").foreachBatch(process_batch)


def concerning(
    stored_df: DataFrame, batch_df: DataFrame, join_key: str = "cve_id"
) -> DataFrame:
    """Filter the stored rows to the CVEs present in the batch, using a semi join.

    Spark broadcasts the ids of a small batch, so the stored table is scanned but not shuffled.
    """
    return stored_df.join(
        batch_df.select(F.col("cve_id").alias(join_key)).distinct(),
        join_key,
        "left_semi",
    )
