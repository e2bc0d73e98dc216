"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is written here outlives any executor and is removed when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vulnspark.session import run_concurrently, is_local
from vulnspark.sources import files


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Create a unique shared folder and return the path of ``name`` in it, not yet created."""
    folder = f"{_get_shared_root(spark)}/vulnspark-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return f"{folder}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Writing Parquet works better than ``checkpoint()`` here: downstream steps get column pruning,
    and Spark chooses join strategies from the actual data size.
    """
    path = create_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *aggregates)), observation.get


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
