"""Streaming jobs that monitor the feed: health metrics, new revisions and critical alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vulnspark.functions.conversions import to_utc_time
from vulnspark.functions.cpe import product_of, vendor_of
from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.operators.merge import get_latest_per_key
from vulnspark.operators.pages import PAGE_KEY, parse_pages
from vulnspark.operators.records import (
    is_valid_record,
    deduplicate_items,
    valid_records,
    with_parent_cve,
)
from vulnspark.operators.views import get_current_ratings
from vulnspark.streaming.batches import foreach_deduplicated_batch
from vulnspark.streaming.outputs import BatchTable
from vulnspark.streaming.state import Snapshot
from vulnspark.tables import CPE, IMPACT


class FeedHealth:
    """Tracks counts of pages, bad pages, records and invalid records per fetch day."""

    _COUNTS = ("n_pages", "n_bad_pages", "n_records", "n_invalid_records")

    def __init__(self, spark: SparkSession, folder: str):
        count_columns_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"fetch_day date, {count_columns_ddl}, last_fetched_at timestamp_ntz"
        self.changed_days = BatchTable(spark, folder, schema)

    def job(self, pages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes updated metrics for the days affected by each batch."""
        records = F.coalesce("records.cve", F.array())
        page_metrics_df = parse_pages(pages).select(
            *PAGE_KEY,
            F.col("fetched_at").cast("date").alias("fetch_day"),
            F.lit(1).alias("n_pages"),
            F.isnull("records").cast("int").alias("n_bad_pages"),
            F.size(records).alias("n_records"),
            F.size(F.filter(records, lambda cve: ~is_valid_record(cve))).alias(
                "n_invalid_records"
            ),
            F.col("fetched_at").alias("last_fetched_at"),
        )
        return foreach_deduplicated_batch(page_metrics_df, self._publish)

    def result(self, before: int | None = None) -> DataFrame:
        """Return the latest metrics per day, optionally using only batch ids below ``before``."""
        published_df = self.changed_days.read_with_batch(before)
        return get_latest_per_key(published_df, ["fetch_day"], "batch").drop("batch")

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_metrics_df = (
            union_all([batch_df, self.result(before=batch_id)])
            .groupBy("fetch_day")
            .agg(
                *(F.sum(name).alias(name) for name in self._COUNTS),
                F.max("last_fetched_at").alias("last_fetched_at"),
                F.count("run_id").alias("n_new"),
            )
        )
        self.changed_days.write(
            daily_metrics_df.filter("n_new > 0").drop("n_new"), batch_id
        )


class NewRevisions:
    """A change stream that emits each CVE revision newer than the stored one exactly once."""

    _SCHEMA = "cve_id string, last_modified_at timestamp_ntz, is_new_cve boolean"

    def __init__(self, cves: DataFrame, folder: str):
        stored_df = cves.selectExpr("id as cve_id", "last_modified_at as stored")
        self._stored = Snapshot(stored_df, "cve_id", f"{folder}/_stored")
        self.revisions = BatchTable(cves.sparkSession, folder, self._SCHEMA)

    def job(self, pages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends revisions (CVE id and modification time) when first seen."""
        incoming_df = valid_records(pages).select(
            F.col("cve.id").alias("cve_id"),
            to_utc_time(F.col("cve.lastModified")).alias("last_modified_at"),
        )
        return foreach_deduplicated_batch(incoming_df, self._append)

    def result(self) -> DataFrame:
        """Return all revisions emitted so far."""
        return self.revisions.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        revisions_df = (
            join_skewed(batch_df, self._stored.concerning(batch_df), "cve_id", "left")
            .filter("stored is null or stored < last_modified_at")
            .select(*batch_df.columns, F.isnull("stored").alias("is_new_cve"))
        )
        self.revisions.write(revisions_df, batch_id)


class CriticalAlerts:
    """Emits one alert per affected product for CVEs rated critical in the feed but not the store."""

    _SCHEMA = "cve_id string, vendor string, product string, stored_severity string"

    def __init__(self, impact: DataFrame, folder: str):
        severities_df = impact.select(*IMPACT.key, "base_severity")
        self._impact = Snapshot(severities_df, "cve_id", f"{folder}/_stored")
        self.alerts = BatchTable(impact.sparkSession, folder, self._SCHEMA)

    def job(self, pages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends new alerts.

        Each record is evaluated independently, and alerts are never retracted.
        """
        cve = F.col("cve")
        affected_products_df = (
            with_parent_cve(valid_records(pages))
            .filter(_extract_severity(cve) == "CRITICAL")
            .select(
                "owner.id",
                F.inline(deduplicate_items(CPE, cve, "flag_vulnerable", "cpe23_uri")),
            )
            .filter("flag_vulnerable")
            .select("id", vendor_of("cpe23_uri"), product_of("cpe23_uri"))
            .toDF("cve_id", "vendor", "product")
        )
        return foreach_deduplicated_batch(affected_products_df, self._append)

    def result(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_ratings_df = get_current_ratings(
            self._impact.concerning(batch_df), "severity"
        )
        alerts_df = (
            join_skewed(batch_df, stored_ratings_df, "cve_id", "left")
            .filter("severity is distinct from 'CRITICAL'")
            .withColumnRenamed("severity", "stored_severity")
        )
        self.alerts.write(alerts_df, batch_id)


def _extract_severity(cve: Column) -> Column:
    """Return a record's severity from the highest CVSS version where it is not null."""
    severities_by_version = deduplicate_items(IMPACT, cve, "base_severity")[
        "base_severity"
    ]
    return F.try_element_at(F.array_compact(severities_by_version), F.lit(-1))
