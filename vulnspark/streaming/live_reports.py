"""Count reports that are updated incrementally as feed pages arrive."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vulnspark.operators.joins import union_all
from vulnspark.operators.merge import get_latest_per_key
from vulnspark.operators.records import get_latest_rows, valid_records
from vulnspark.operators.views import DEFAULT_CUTOFF
from vulnspark.plans import reports
from vulnspark.session import cached, run_concurrently
from vulnspark.sources import files
from vulnspark.sources.store import ORIGIN, ORIGIN_TYPE
from vulnspark.streaming.batches import concerning
from vulnspark.streaming.outputs import BatchTable
from vulnspark.streaming.state import MergedTable, Snapshot
from vulnspark.tables import CPE, CVES, IMPACT, Table


class LiveReport:
    """An incrementally maintained report over the stored tables and all subsequent feed pages.

    The stored tables must not change while the report is in use. They are aggregated once, and the
    required columns are partitioned by CVE. Each batch then looks up only its own CVEs, counts them
    before and after the update, and applies the delta. Of the previously streamed rows, only the
    latest per key are reread.
    """

    def __init__(
        self,
        stored_tables: Mapping[Table, DataFrame],
        count: Callable[..., DataFrame],
        rank: Callable[[DataFrame], DataFrame],
        folder: str,
    ):
        self._spark = spark = stored_tables[CVES].sparkSession
        self._stored = stored_tables
        self._count = count
        self._rank = rank
        self._stored_counts = count(*stored_tables.values())
        self._published = f"{folder}/current"
        self._totals = BatchTable(
            spark, f"{folder}/totals", self._stored_counts.schema.toDDL()
        )
        self._touched = BatchTable(spark, f"{folder}/touched", "cve_id string")
        self._snapshots = {}
        self._sent = {}
        self._arrivals = {}
        for table, df in stored_tables.items():
            schema = f"{df.schema.toDDL()}, {ORIGIN} {ORIGIN_TYPE}"
            path = f"{folder}/{table.name}"
            self._snapshots[table] = Snapshot(df, table.cve_column, f"{path}/stored")
            self._sent[table] = MergedTable(
                spark, f"{path}/sent", schema, partial(_get_latest_records, table)
            )
            self._arrivals[table] = BatchTable(spark, f"{path}/arrivals", schema)

    @classmethod
    def severity_distribution(
        cls,
        cves: DataFrame,
        impact: DataFrame,
        folder: str,
        cutoff: str = DEFAULT_CUTOFF,
    ) -> LiveReport:
        """Create a report of the number of CVEs per severity."""
        stored_tables = {
            CVES: _select_published_dates(cves),
            IMPACT: impact.select(*IMPACT.key, "base_severity"),
        }
        count = partial(reports.count_cves_by, "severity", cutoff=cutoff)
        return cls(stored_tables, count, reports.rank_severities, folder)

    @classmethod
    def worst_products(
        cls, cves: DataFrame, cpe: DataFrame, folder: str, cutoff: str = DEFAULT_CUTOFF
    ) -> LiveReport:
        """Create a report of the products with the most CPE matches."""
        stored_tables = {
            CVES: _select_published_dates(cves),
            CPE: cpe.select(*CPE.key, "cpe23_uri"),
        }
        count = partial(reports.count_matches_by_product, cutoff=cutoff)
        return cls(stored_tables, count, reports.rank_products, folder)

    def job(self, pages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes the report to ``<folder>/current`` after each batch."""
        return pages.writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        """Return the last published report, or the stored tables' report before the first batch."""
        if files.exists(self._spark, self._published):
            return self._spark.read.parquet(self._published)
        return self._rank(self._stored_counts)

    def _update(self, pages: DataFrame, batch_id: int) -> None:
        with cached(valid_records(pages)) as records_df:
            affected_ids_df = records_df.select(
                F.col("cve.id").alias("cve_id")
            ).distinct()
            affected_ids_df = self._touched.write(affected_ids_df, 0)
            signed_dfs = run_concurrently(
                self._spark,
                [
                    partial(self._take_in, table, records_df, affected_ids_df, batch_id)
                    for table in self._stored
                ],
            )
        counts_df = self._count(*signed_dfs, also_by=[F.col("cve_id.sign")])
        deltas_df = counts_df.withColumn("count", F.expr("sign * count"))
        # Alternate between two partitions so a retried batch can still read the previous totals.
        previous_totals_df = (
            self._totals.read_batch((batch_id - 1) % 2)
            if batch_id
            else self._stored_counts
        )
        group_column = previous_totals_df.columns[0]
        totals_df = (
            union_all([previous_totals_df, deltas_df])
            .groupBy(group_column)
            .agg(F.sum("count").alias("count"))
        )
        totals_df = self._totals.write(totals_df.filter("count > 0"), batch_id % 2)
        self._rank(totals_df).write.mode("overwrite").parquet(self._published)

    def _take_in(
        self,
        table: Table,
        records_df: DataFrame,
        affected_ids_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Save a batch's rows and return its CVEs' rows before (sign -1) and after (sign 1) it."""
        cve_column = table.cve_column
        streamed_table = self._sent[table]
        incoming_df = get_latest_rows(records_df, table).select(
            *self._stored[table].columns, ORIGIN
        )
        incoming_df = self._arrivals[table].write(incoming_df, 0)
        streamed_table.add(incoming_df, batch_id)
        previous_dfs = [
            self._snapshots[table].concerning(affected_ids_df),
            concerning(
                streamed_table.read(before=batch_id), affected_ids_df, cve_column
            ),
        ]
        versions = [
            union_all(previous_dfs).withColumn("signs", F.lit([1, -1])),
            incoming_df,
        ]
        signed_df = (
            union_all(versions)
            .withColumn("sign", F.explode(F.coalesce("signs", F.lit([1]))))
            .withColumn(cve_column, F.struct("sign", F.col(cve_column).alias("id")))
        )
        return _get_latest_records(table, signed_df.drop("sign", "signs"))


def _get_latest_records(table: Table, versions: DataFrame) -> DataFrame:
    # Wrap the origin in a struct so a stored row's null origin sorts before any feed position.
    return get_latest_per_key(versions, table.key, F.struct(ORIGIN))


def _select_published_dates(cves: DataFrame) -> DataFrame:
    return cves.select("id", "published_at")
