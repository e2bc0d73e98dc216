"""State tables optimized for being read in every micro-batch."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.sources import files
from vulnspark.streaming.batches import concerning

ROWS_PER_PART = 200_000
_MOST_PARTS = 2**15


class Snapshot:
    """Rows that are static for a job's lifetime, written once and hash-partitioned by CVE id."""

    def __init__(self, rows: DataFrame, cve_id: str, path: str):
        self._rows = rows
        self._cve_id = cve_id
        self._path = path

    def concerning(self, batch: DataFrame) -> DataFrame:
        """Return the rows for the batch's CVEs, pruning partitions that cannot contain them."""
        snapshot_df = self._copy
        if self._n_parts > 1:
            partitions = batch.select(self._part_of("cve_id")).distinct().collect()
            snapshot_df = snapshot_df.filter(
                f"part IN ({', '.join(str(part) for (part,) in partitions) or 'NULL'})"
            )
        return concerning(snapshot_df.drop("part"), batch, self._cve_id)

    @cached_property
    def _n_parts(self) -> int:
        return min(math.ceil(self._rows.count() / ROWS_PER_PART), _MOST_PARTS)

    @cached_property
    def _copy(self) -> DataFrame:
        if self._n_parts <= 1:
            return self._rows
        spark = self._rows.sparkSession
        partitioned_df = self._rows.withColumn("part", self._part_of(self._cve_id))
        if not files.exists(spark, f"{self._path}/_SUCCESS"):
            sorted_df = partitioned_df.hint("rebalance", "part").sortWithinPartitions(
                "part", self._cve_id
            )
            writer = sorted_df.write.partitionBy("part").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(self._path, mode="overwrite")
        return spark.read.schema(partitioned_df.schema).parquet(self._path)

    def _part_of(self, cve_id: str) -> Column:
        return F.pmod(F.xxhash64(cve_id), F.lit(self._n_parts))


@dataclass(frozen=True)
class MergedTable:
    """A keyed table that each micro-batch appends to, compacted to limit duplicate keys.

    A batch writes ``upto=<batch>/since=<first>``, containing its own rows and those of the most
    recent folders that are not much larger, deduplicated by key with ``merge``. Each folder is thus
    less than half the size of the previous one, so a read scans few folders and at most twice as
    many rows as keys. Earlier folders are never modified, so a retried batch sees the same state.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch: int) -> None:
        """Add a batch's rows, which must be unique by key."""
        row_count = rows.count()
        first_batch_id = batch
        folders_to_merge = []
        for folder in self._folders(batch):
            folder_row_count = self._read([folder]).count()
            if folder_row_count > 2 * row_count:
                break
            row_count = row_count + folder_row_count
            first_batch_id = _parse_partition_value(folder)
            folders_to_merge = [*folders_to_merge, folder]
        merged_df = (
            self.merge(rows.unionByName(self._read(folders_to_merge)))
            if folders_to_merge
            else rows
        )
        merged_df.write.parquet(
            f"{self.path}/upto={batch}/since={first_batch_id}", mode="overwrite"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an id below ``before``. Keys may be duplicated."""
        if before is None:
            success_markers = files.glob_paths(
                self.spark, f"{self.path}/upto=*/since=*/_SUCCESS"
            )
            before = max(
                (
                    _parse_partition_value(path.rsplit("/", 2)[0]) + 1
                    for path in success_markers
                ),
                default=0,
            )
        return self._read(self._folders(before))

    def _folders(self, before: int) -> list[str]:
        folders = []
        while before > 0:
            folders.append(
                files.glob_paths(self.spark, f"{self.path}/upto={before - 1}/since=*")[
                    0
                ]
            )
            before = _parse_partition_value(folders[-1])
        return folders

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
