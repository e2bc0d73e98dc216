"""Read and replace the slice of a store that is affected by a batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.sources.scratch import materialize
from vulnspark.sources.store import BROADCAST_ROWS, Store, compute_cve_hashes, of_cves
from vulnspark.tables import Table

# Maximum number of 64-bit words in the CVE bitmap of a large batch. Each million CVEs in the
# batch adds about 1.5% to the false positive rate.
_BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class StoreSlice:
    """The stored rows that a batch can affect, to be read and then replaced.

    The slice contains the rows of the batch's CVEs; the rest of each shard is copied through
    without a shuffle join. A batch too large to broadcast is represented by a bounded-size bitmap
    (a single-hash Bloom filter), which allows false positives but no false negatives.
    """

    store: Store
    shards: list[int]
    split: Callable[..., DataFrame]

    @classmethod
    def touched_by(cls, store: Store, batch: DataFrame, cve_id: str) -> StoreSlice:
        """Build the slice for a batch. The batch is scanned repeatedly and should be cheap to read."""
        rows_per_shard = dict(batch.groupBy(store.shard_of(cve_id)).count().collect())
        if sum(rows_per_shard.values()) <= BROADCAST_ROWS:
            cve_filter = partial(of_cves, hashes=compute_cve_hashes(batch, cve_id))
        else:
            cve_filter = partial(
                _filter_by_bitmap, bitmap=_build_cve_bitmap(batch, cve_id)
            )
        return cls(store, sorted(rows_per_shard), cve_filter)

    def rows(self, table: Table) -> DataFrame:
        """Compact a table and return its rows in this slice, including the bookkeeping columns."""
        self.store.compact(table)
        return self.split(self.store.rows(table, self.shards), table, how="left_semi")

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace this slice of a table with ``rows``, which must include all of its existing keys."""
        if self.shards:
            self.store.rewrite(table, self._whole_shards(table, rows))

    def cut_down(self, table: Table, remaining_df: DataFrame) -> None:
        """Delete all rows from this slice of a table except those in ``remaining_df``."""
        if self.shards:
            self.store.retain(
                table, self._whole_shards(table, remaining_df), self.shards
            )

    def _whole_shards(self, table: Table, rows: DataFrame) -> DataFrame:
        unaffected_df = self.split(
            self.store.rows(table, self.shards), table, how="left_anti"
        )
        return unaffected_df.unionByName(rows)


def _build_cve_bitmap(batch: DataFrame, cve_id: str) -> DataFrame:
    """Build a sparse broadcast bitmap of a batch's CVEs, materialized once for all tables."""
    word_index, bit_mask = _bitmap_index_and_mask(cve_id)
    bitmap_df = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return F.broadcast(materialize(bitmap_df))


def _filter_by_bitmap(
    stored: DataFrame, table: Table, bitmap: DataFrame, how: str
) -> DataFrame:
    """Filter rows like ``of_cves``, matching the CVEs whose bit is set in the bitmap."""
    word_index, bit_mask = _bitmap_index_and_mask(table.cve_column)
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return stored.join(bitmap, is_bit_set, how)


def _bitmap_index_and_mask(cve_id: str) -> tuple[Column, Column]:
    """Return a CVE's word index in the bitmap and its bit mask within that word."""
    bit_index = F.pmod(F.xxhash64(cve_id), F.lit(64 * _BITMAP_WORDS)).cast("int")
    return F.shiftright(bit_index, 6), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index % 64
    )
