"""Write results as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<folder>/<name>.parquet`` with ``df`` and return the written table."""
    path = f"{folder}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
