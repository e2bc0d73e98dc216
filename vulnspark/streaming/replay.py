"""Replay of existing tables through a streaming job, for example for a backfill."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vulnspark.session import run_concurrently
from vulnspark.sources import files
from vulnspark.sources.scratch import create_scratch_path
from vulnspark.streaming.runner import start


def replay(
    job: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    deliveries: int = 3,
    bytes_per_batch: int = 256 * 2**30,
    seed: int = 0,
    state_partitions: int | None = None,
) -> None:
    """Stream all rows of the tables through ``job``, which takes one stream per table.

    Rows are split randomly across several deliveries and arrive in arbitrary order. As under a
    scheduler, the job starts for each delivery and stops once it has processed all available data,
    so only its checkpoint and outputs persist between runs.
    """
    spark = tables[0].sparkSession
    folder = create_scratch_path(spark, "replay")

    def prepare_input_stream(table_index: int, df: DataFrame) -> DataFrame:
        # Assign randomly rather than by hash so duplicates can land in different deliveries. No
        # shuffle follows, so a retried task still writes each of its rows exactly once.
        delivery = F.floor(F.rand(seed + table_index) * deliveries)
        partitioned_writer = df.withColumn("delivery", delivery).write.partitionBy(
            "delivery"
        )
        partitioned_writer.parquet(f"{folder}/pending-{table_index}")
        input_path = f"{folder}/inbox-{table_index}"
        files.make_folder(spark, input_path)
        reader = spark.readStream.schema(df.schema).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        return reader.parquet(input_path, recursiveFileLookup=True)

    writer = job(
        *run_concurrently(
            spark, [partial(prepare_input_stream, *args) for args in enumerate(tables)]
        )
    )
    for delivery in range(deliveries):
        for table_index in range(len(tables)):
            pending_path = f"{folder}/pending-{table_index}/delivery={delivery}"
            if files.exists(spark, pending_path):
                files.move(
                    spark, pending_path, f"{folder}/inbox-{table_index}/{delivery}"
                )
        query = start(
            spark, writer, f"{folder}/checkpoint", state_partitions=state_partitions
        )
        query.awaitTermination()
