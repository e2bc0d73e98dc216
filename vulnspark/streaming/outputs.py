"""Output tables for streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.sources import files


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one ``batch=<n>`` partition per micro-batch.

    Spark retries an incomplete batch with the same batch id, and the retry overwrites the
    partition, giving exactly-once output. A table must therefore be used with only one checkpoint.
    """

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite a batch's partition and return a DataFrame that reads the written rows."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch's partition."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id below ``before``."""
        return self.read_with_batch(before).drop("batch")

    def read_with_batch(self, before: int | None = None) -> DataFrame:
        """Like ``read``, but include the ``batch`` partition column."""
        files.make_folder(self.spark, self.path)
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)
        return df if before is None else df.filter(F.col("batch") < before)
