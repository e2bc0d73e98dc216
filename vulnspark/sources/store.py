"""The store: the five tables as partitioned Parquet under one folder.

::

    <location>/layout.json          table keys, columns and constraints; number of shards
    <location>/<table>/shard=<n>/   rows of the CVEs in shard n
    <location>/changes/<table>/     change log of rows streamed in since the last compaction
    <location>/quarantine/<kind>/   rejected pages, records and rows, with rejection reasons
    <location>/loads/<set-up id>/   progress and results of loads since the store was last created

Parquet cannot be updated in place, so a write replaces whole partitions. All five tables are
co-partitioned by CVE id: a batch reads and rewrites only the shards containing its CVEs, and a
point lookup reads one shard. Even a small batch may touch most shards, so streaming writes only
append to a change log. Changes are merged on read, and compacted into the shards once they are
large enough to justify a rewrite. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from vulnspark.operators.merge import apply_changes
from vulnspark.session import run_concurrently
from vulnspark.sources import files
from vulnspark.tables import ALL_TABLES, AUDIT_FIELDS, Table

SHARD_BYTES = 512 * 2**20
_MOST_SHARDS = 2**15
# Up to this many shards are read by explicit path, which avoids listing the whole table.
_FEW_SHARDS = 256
# Up to this many shards, each task writes its own file per shard. Above that, rows are first
# shuffled by shard to avoid small files.
_SHARDS_PER_TASK = 16
# Number of consecutive CVE id years that get their own shards before years start sharing them.
_YEARS_APART = 32
# Placeholder shard with one empty file, from which any reader can infer the table schema.
_TEMPLATE_SHARD = -1

# Maximum number of rows whose CVE ids are broadcast, as one 8-byte hash each.
BROADCAST_ROWS = 2_000_000
# The change log is compacted once it reaches both this fraction of the table size and this
# minimum size. This limits write amplification to 5x.
COMPACTION_SHARE = 0.25
COMPACTION_BYTES = 16 * 2**20

# Bookkeeping columns track the last feed record and the last staged row written to each row.
# They make writes idempotent and safe against late-arriving data.
ORIGIN = "_origin"
ORIGIN_TYPE = "struct<run_id: bigint, start_index: bigint, record_pos: int>"
SEQ = "_seq"
_BOOKKEEPING = {ORIGIN: ORIGIN_TYPE, SEQ: "bigint"}

# Writers of different child tables all read the parent table and may try to compact it at once.
_COMPACTION_LOCKS = {table: threading.Lock() for table in ALL_TABLES}

_LAYOUT_FILE = "layout.json"


def estimate_shard_count(size_in_bytes: int) -> int:
    """Return a suitable number of shards for a store of roughly the given size."""
    return min(max(1, math.ceil(size_in_bytes / SHARD_BYTES)), _MOST_SHARDS)


@dataclass(frozen=True)
class Store:
    """A handle to a store. Use ``create`` or ``open`` to get an instance."""

    spark: SparkSession
    location: str
    shards: int
    set_up_id: str

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        shards: int,
        contents: Mapping[Table, DataFrame] | None = None,
        replace: bool = False,
    ) -> Store:
        """Create a store, either empty or populated with ``contents``, which is not validated.

        Overwriting an existing store deletes its rows and requires ``replace=True``. Folders that
        are not part of a store are never overwritten.
        """
        if shards < 1:
            raise ValueError("a store needs at least one shard")
        store_exists = cls.exists(spark, location)
        if store_exists and not replace:
            raise FileExistsError(f"{location} already holds a store")
        store = cls(spark, location, shards, uuid.uuid4().hex)
        files.make_folder(spark, location)
        mode = "overwrite" if store_exists else "errorifexists"
        initial_dfs = contents or {}
        run_concurrently(
            spark,
            [
                partial(store._set_up, table, initial_dfs.get(table), mode)
                for table in ALL_TABLES
            ],
        )
        layout = {
            "set_up_id": store.set_up_id,
            "shards": shards,
            "tables": _serialize_table_definitions(),
        }
        files.write_text(spark, store.path(_LAYOUT_FILE), json.dumps(layout, indent=2))
        return store

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Store:
        """Open a store, verifying that its layout matches the current table definitions."""
        if not cls.exists(spark, location):
            raise FileNotFoundError(f"{location} holds no store")
        layout = json.loads(files.read_text(spark, f"{location}/{_LAYOUT_FILE}"))
        if layout["tables"] != _serialize_table_definitions():
            raise ValueError(
                f"the store at {location} was set up with other tables or rules"
            )
        return cls(spark, location, layout["shards"], layout["set_up_id"])

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        """Return whether a folder contains a store."""
        return files.exists(spark, f"{location}/{_LAYOUT_FILE}")

    def path(self, name: str) -> str:
        """Return the path of a table or file in this store."""
        return f"{self.location}/{name}"

    @property
    def load_log(self) -> str:
        """The folder for load progress and results. Recreating the store starts a new log."""
        return self.path(f"loads/{self.set_up_id}")

    def table(self, table: Table) -> DataFrame:
        """Read a table with only its declared columns."""
        return self.rows(table).drop(*_BOOKKEEPING)

    def rows(self, table: Table, shards: Sequence[int] | None = None) -> DataFrame:
        """Read a table or some of its shards, with pending changes and the bookkeeping columns."""
        stored_df = self._compacted_rows(table, shards)
        order_column = self._order_of_changes(table)
        if order_column is None:
            return stored_df
        changes_df = self._changes(table, order_column).withColumn(
            "shard", self.shard_of(table.cve_column)
        )
        changes_df = _filter_by_shards(changes_df, shards)
        if changes_df.count() > BROADCAST_ROWS:
            return apply_changes(stored_df, changes_df, table, order_column)
        hashes = compute_cve_hashes(changes_df, table.cve_column)
        merged_df = apply_changes(
            of_cves(stored_df, table, hashes, "left_semi"),
            changes_df,
            table,
            order_column,
        )
        return of_cves(stored_df, table, hashes, "left_anti").unionByName(merged_df)

    def shard_with(self, table: Table, cve_id: str) -> DataFrame:
        """Read the single shard that can contain a CVE, with only the declared columns."""
        shards = self._shards_holding(
            self.spark.sql("VALUES (?) AS asked(id)", [cve_id]), "id"
        )
        return self.rows(table, shards).drop(*_BOOKKEEPING)

    def shard_of(self, cve_id: str) -> Column:
        """Compute the shard for a CVE id column by hashing within the shards of the id's year.

        A batch that covers only a few years, as in an initial load, skips the other years' shards.
        """
        if self.shards == 1:
            return F.lit(0).alias("shard")
        year = F.col(cve_id).substr(5, 4).try_cast("int")
        shards_per_year = math.ceil(self.shards / _YEARS_APART)
        bucket = year * shards_per_year + F.pmod(
            F.xxhash64(cve_id), F.lit(shards_per_year)
        )
        shard = F.pmod(F.coalesce(bucket, F.xxhash64(cve_id)), F.lit(self.shards))
        return shard.cast("int").alias("shard")

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._writer(table, rows).save(mode="append")

    def rewrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite each shard present in ``rows``, which may be derived from the same table.

        Dynamic partition overwrite commits only after every task has succeeded, so a failed job or
        a lost executor leaves the table unchanged.
        """
        self._writer(table, rows).save(
            mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def retain(
        self, table: Table, remaining_df: DataFrame, shards: Sequence[int]
    ) -> None:
        """Overwrite ``shards`` with ``remaining_df``, truncating those that have no rows left."""
        shards_without_rows = set(shards) - set(
            self._shards_holding(remaining_df, table.cve_column)
        )
        shards_to_truncate = [
            shard for shard in shards_without_rows if self._has_shard(table, shard)
        ]
        self.rewrite(table, remaining_df)
        run_concurrently(
            self.spark,
            [partial(self._empty_shard, table, shard) for shard in shards_to_truncate],
        )

    def add_changes(self, table: Table, batch: DataFrame, order_column: str) -> None:
        """Upsert a batch by appending it to the change log, at a cost proportional to its size.

        ``batch`` must have one row per key, with all data columns, both audit timestamps and the
        bookkeeping column ``order_column``. A row replaces a stored row only if its value in that
        column is greater.
        """
        if self._order_of_changes(table) not in (None, order_column):
            self.compact(table)
        changes_df = _cast_to_file_schema(table, batch).withColumn(
            "ordered_by", F.lit(order_column)
        )
        changes_df.write.partitionBy("ordered_by").parquet(
            self._changes_path(table), mode="append"
        )
        change_log_bytes = files.get_size_in_bytes(
            self.spark, self._changes_path(table)
        )
        if change_log_bytes >= COMPACTION_BYTES:
            if change_log_bytes >= COMPACTION_SHARE * files.get_size_in_bytes(
                self.spark, self.path(table.name)
            ):
                self.compact(table)

    def compact(self, table: Table) -> None:
        """Recover any interrupted ``rewrite`` and merge the change log into the table's shards.

        Every write that replaces shards does this first. The change log is cleared only after the
        merge, and reapplying changes left behind by a crash has no effect.
        """
        with _COMPACTION_LOCKS[table]:
            for staging_folder, staged_paths in self._unfinished_swaps(table).items():
                if staged_paths:
                    self.rewrite(table, self.spark.read.parquet(*staged_paths))
                files.move(
                    self.spark,
                    f"{staging_folder}/_SUCCESS",
                    f"{staging_folder}/_RECOVERED",
                )
            if order_column := self._order_of_changes(table):
                shards = self._shards_holding(
                    self._changes(table, order_column), table.cve_column
                )
                self.rewrite(table, self.rows(table, shards))
                self._clear_changes(table)

    def quarantine(self, kind: str, rejected_df: DataFrame, key: Sequence[str]) -> None:
        """Append rejected rows to the quarantine, deduplicating by ``key`` across calls."""
        path = self.path(f"quarantine/{kind}")
        rejected_df = rejected_df.dropDuplicates(list(key))
        if files.exists(self.spark, path):
            existing_keys_df = self.spark.read.schema(
                rejected_df.select(*key).schema
            ).parquet(path)
            rejected_df = rejected_df.join(existing_keys_df, list(key), "left_anti")
        rejected_df.write.mode("append").parquet(path)

    def quarantined(self, kind: str) -> DataFrame:
        """Read quarantined data: ``pages``, ``records``, or a table name for its staged rows."""
        return self.spark.read.option("mergeSchema", True).parquet(
            self.path(f"quarantine/{kind}")
        )

    def register(self, namespace: str) -> None:
        """Register the tables as SQL views in a catalog namespace, creating it if needed.

        The views read the shards directly, so streamed changes appear only after compaction.
        """
        folder = self.path("namespace").replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION '{folder}'"
        )
        for table in ALL_TABLES:
            self.compact(table)
            columns = ", ".join(field.name for field in table.stored_fields)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(namespace)}.{table.name} "
                f"AS SELECT {columns} FROM parquet.{_quote_identifier(self.path(table.name))}"
            )

    def describe(self, namespace: str) -> DataFrame:
        """Return catalog metadata for each column of the registered tables, with table row counts.

        Parquet has no key or required-column constraints, so those flags come from the layout file.
        """
        layout = json.loads(files.read_text(self.spark, self.path(_LAYOUT_FILE)))

        def describe_table(table_def: dict) -> DataFrame:
            df = self.spark.table(f"{_quote_identifier(namespace)}.{table_def['name']}")
            required_columns = {
                column["name"] for column in table_def["columns"] if column["required"]
            }
            column_metadata = [
                (
                    table_def["name"],
                    name,
                    position,
                    data_type,
                    name in required_columns,
                    name in table_def["key"],
                )
                for position, (name, data_type) in enumerate(df.dtypes, start=1)
            ]
            columns = F.array(
                *(F.struct(*map(F.lit, entry)) for entry in column_metadata)
            )
            return df.groupBy().count().select(F.inline(columns), "count")

        return reduce(DataFrame.union, map(describe_table, layout["tables"])).toDF(
            "table_name",
            "column_name",
            "place",
            "data_type",
            "required",
            "in_key",
            "n_rows",
        )

    def _compacted_rows(self, table: Table, shards: Sequence[int] | None) -> DataFrame:
        def read_partitions(base_path: str, folders: Sequence[str]) -> DataFrame:
            reader = self.spark.read.schema(f"{_file_schema(table)}, shard int")
            return reader.option("basePath", base_path).parquet(*folders)

        root = self.path(table.name)
        if shards is not None and len(shards) == self.shards:
            shards = None
        explicit_shards = shards if shards and len(shards) <= _FEW_SHARDS else ()
        folders = [
            self._shard_path(table, s)
            for s in explicit_shards
            if self._has_shard(table, s)
        ]
        df = read_partitions(root, folders or [root])
        if not files.has_entry(self.spark, root, "shard=[0-9]+"):
            # Mark the table as empty so that the optimizer eliminates joins in an initial load.
            df = df.limit(0)
        for staging_folder, staged_paths in self._unfinished_swaps(table).items():
            if staged_paths:
                staged_shards = [
                    int(folder.rpartition("=")[2]) for folder in staged_paths
                ]
                df = df.filter(~F.col("shard").isin(staged_shards)).union(
                    read_partitions(staging_folder, staged_paths)
                )
        return _filter_by_shards(df, shards)

    def _unfinished_swaps(self, table: Table) -> dict[str, list[str]]:
        """Map the staging folder of each interrupted rewrite to the completed shards still in it.

        Spark writes all new shards to the staging folder, then deletes each old shard and moves the
        new one into place. A shard that is still staged is therefore the authoritative version.
        """
        markers = files.glob_paths(
            self.spark, self.path(f"{table.name}/.spark-staging-*/_SUCCESS")
        )
        folders = [marker.rpartition("/")[0] for marker in markers]
        return {
            folder: files.glob_paths(self.spark, f"{folder}/shard=*")
            for folder in folders
        }

    def _changes_path(self, table: Table) -> str:
        return self.path(f"changes/{table.name}")

    def _order_of_changes(self, table: Table) -> str | None:
        """Return the bookkeeping column that orders the change log, or ``None`` if it is empty."""
        folders = files.glob_paths(
            self.spark, f"{self._changes_path(table)}/ordered_by=*"
        )
        return folders[0].rpartition("=")[2] if folders else None

    def _changes(self, table: Table, order_column: str) -> DataFrame:
        changes_df = self.spark.read.schema(_file_schema(table)).parquet(
            self._changes_path(table)
        )
        return changes_df.select(
            *table.columns, *(field.name for field in AUDIT_FIELDS), order_column
        )

    def _clear_changes(self, table: Table) -> None:
        empty_df = _cast_to_file_schema(table, self._no_rows()).withColumn(
            "ordered_by", F.lit("")
        )
        writer = empty_df.write.partitionBy("ordered_by").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self._changes_path(table), mode="overwrite")

    def _shard_path(self, table: Table, shard: int) -> str:
        return self.path(f"{table.name}/shard={shard}")

    def _has_shard(self, table: Table, shard: int) -> bool:
        return files.exists(self.spark, self._shard_path(table, shard))

    def _shards_holding(self, rows: DataFrame, cve_id: str) -> list[int]:
        if self.shards == 1:
            return [] if rows.isEmpty() else [0]
        return [
            shard
            for (shard,) in rows.select(self.shard_of(cve_id)).distinct().collect()
        ]

    def _writer(self, table: Table, rows: DataFrame) -> DataFrameWriter:
        rows = _cast_to_file_schema(table, rows).withColumn(
            "shard", self.shard_of(table.cve_column)
        )
        if self.shards > _SHARDS_PER_TASK:
            # Rebalance to write few files per shard while splitting skewed shards across tasks.
            rows = rows.hint("rebalance", "shard")
        if self.shards > 1:
            # Sort so that a point lookup can skip most Parquet pages in its shard.
            rows = rows.sortWithinPartitions("shard", table.cve_column)
        writer = rows.write.format("parquet").partitionBy("shard")
        return writer.option("path", self.path(table.name))

    def _set_up(self, table: Table, contents: DataFrame | None, mode: str) -> None:
        if mode == "overwrite" and self._order_of_changes(table):
            self._clear_changes(table)
        if contents is not None or files.exists(self.spark, self.path(table.name)):
            initial_df = self._no_rows() if contents is None else contents
            self._writer(table, initial_df).save(
                mode=mode, partitionOverwriteMode="static"
            )
        if not files.has_entry(self.spark, self.path(table.name), "shard=.*"):
            self._empty_shard(table, _TEMPLATE_SHARD)

    def _empty_shard(self, table: Table, shard: int) -> None:
        """Overwrite a shard with one empty file, so other readers can still infer the schema."""
        empty_df = _cast_to_file_schema(table, self._no_rows())
        empty_df.write.mode("overwrite").parquet(self._shard_path(table, shard))

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select()


def compute_cve_hashes(batch: DataFrame, cve_id: str) -> DataFrame:
    """Return broadcast CVE id hashes for ``of_cves``, for a batch of at most ``BROADCAST_ROWS``."""
    return F.broadcast(batch.select(F.xxhash64(cve_id).alias("_cve_hash")))


def of_cves(stored: DataFrame, table: Table, hashes: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows matching ``hashes``, without a shuffle."""
    return stored.join(hashes, F.xxhash64(table.cve_column) == F.col("_cve_hash"), how)


def _filter_by_shards(rows: DataFrame, shards: Sequence[int] | None) -> DataFrame:
    if shards is not None:
        rows = rows.filter(
            f"shard in ({', '.join(map(str, shards))})" if shards else "false"
        )
    return rows.drop("shard")


def _file_schema(table: Table) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in _file_column_types(table).items()
    )


def _file_column_types(table: Table) -> dict[str, str]:
    return {field.name: field.data_type for field in table.stored_fields} | _BOOKKEEPING


def _cast_to_file_schema(table: Table, rows: DataFrame) -> DataFrame:
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in _file_column_types(table).items()
        )
    )


def _serialize_table_definitions() -> list[dict]:
    return [
        {
            "name": table.name,
            "key": list(table.key),
            "parent": table.parent,
            "columns": [
                asdict(f) | {"domain": list(f.domain)} for f in table.stored_fields
            ],
        }
        for table in ALL_TABLES
    ]


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
