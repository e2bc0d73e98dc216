"""Load feed pages into a store.

Pages are parsed once and every record is validated before anything is written. For each natural
key, the last row in feed order replaces the entire stored row, and nothing is deleted. A stored
row is only overwritten by a record later in the feed than its source record, so loads are
idempotent and independent of page order and batching. To recover from a crash, rerun the load.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.conversions import time_literal
from vulnspark.operators.joins import join_skewed
from vulnspark.operators.merge import exceeds_stored, upsert
from vulnspark.operators.pages import PAGE_KEY
from vulnspark.operators.records import (
    RECORD_KEY,
    get_latest_rows,
    record_violations,
    validate_feed,
)
from vulnspark.operators.segments import (
    PageKey,
    page_sort_key,
    filter_page_range,
    compute_segment_boundaries,
)
from vulnspark.session import cached, run_concurrently
from vulnspark.sources import files
from vulnspark.sources.outputs import write_table
from vulnspark.sources.portion import StoreSlice
from vulnspark.sources.scratch import materialize
from vulnspark.sources.store import ORIGIN, Store
from vulnspark.tables import CHILD_TABLES, CVES, AUDIT_FIELDS, Table

LoadTime = str | datetime | None
TableListener = Callable[[Table], None]

_log = logging.getLogger(__name__)


def load_with_quarantine(
    store: Store,
    pages: DataFrame,
    loaded_at: LoadTime = None,
    on_written: TableListener | None = None,
) -> None:
    """Quarantine bad pages and invalid records, and upsert the rest with ``write_records``."""
    with cached(validate_feed(pages)) as validated:
        write_valid = partial(
            write_records, store, validated.filter("valid"), loaded_at, on_written
        )
        run_concurrently(
            store.spark, [write_valid, partial(quarantine_rejects, store, validated)]
        )


def load_as_deltas(store: Store, pages: DataFrame, loaded_at: LoadTime = None) -> None:
    """Load like ``load_with_quarantine``, but only append deltas. Intended for small batches."""
    audit_columns = _build_audit_columns(loaded_at)
    with cached(validate_feed(pages)) as validated:

        def append_delta(table: Table) -> None:
            batch = get_latest_rows(validated.filter("valid"), table).withColumns(
                audit_columns
            )
            store.add_changes(table, batch, ORIGIN)

        append_delta(CVES)
        child_tasks = [partial(append_delta, table) for table in CHILD_TABLES]
        run_concurrently(
            store.spark, [*child_tasks, partial(quarantine_rejects, store, validated)]
        )


def load_until_failure(
    store: Store, pages: DataFrame, loaded_at: LoadTime = None
) -> DataFrame:
    """Load each run, stopping before its first page that is bad or contains an invalid record.

    Returns the ``run_outcomes``, which are also written to the store's load log.
    """
    with cached(validate_feed(pages)) as validated:
        outcomes = write_table(run_outcomes(validated), store.load_log, "run_outcomes")
        first_failures = outcomes.filter(F.isnotnull("stop_index")).select(
            "run_id", "stop_index"
        )
        records = join_skewed(
            validated.filter("valid"), first_failures, "run_id", "left"
        )
        is_before_failure = F.isnull("stop_index") | (
            F.col("start_index") < F.col("stop_index")
        )
        with cached(records.filter(is_before_failure)) as records_to_load:
            write_records(store, records_to_load, loaded_at)
    return outcomes


def load_in_batches(
    store: Store,
    pages: DataFrame,
    commits: int,
    start: PageKey | None = None,
    on_written: TableListener | None = None,
) -> None:
    """Run ``load_with_quarantine`` on batches in feed order, checkpointing after each commit.

    Without a ``start`` page, the load resumes after the last page of the store's latest commit.
    An interrupted batch is simply reloaded.
    """
    remaining = filter_page_range(pages, start or get_resume_page(store), None)
    for lower, upper in pairwise(
        [None, *compute_segment_boundaries(remaining, commits), None]
    ):
        segment = filter_page_range(remaining, lower, upper)
        load_with_quarantine(store, segment, on_written=on_written)
        last_page = (
            segment.agg(F.max(page_sort_key()).alias("page")).select("page.*").dropna()
        )
        commit = last_page.withColumn("committed_at", F.current_timestamp())
        commit.write.mode("append").parquet(f"{store.load_log}/progress")


def get_resume_page(store: Store) -> PageKey | None:
    """Return the page key to resume a batched load from, or ``None`` if there are no commits."""
    path = f"{store.load_log}/progress"
    if not files.exists(store.spark, path):
        return None
    schema = "run_id bigint, start_index bigint, committed_at timestamp"
    latest = (
        store.spark.read.schema(schema)
        .parquet(path)
        .orderBy(F.desc("committed_at"))
        .first()
    )
    return PageKey(latest.run_id, latest.start_index + 1) if latest else None


def write_records(
    store: Store,
    records: DataFrame,
    loaded_at: LoadTime = None,
    on_written: TableListener | None = None,
) -> None:
    """Upsert valid records into the five tables.

    The parent table is written first so that an interruption leaves no orphan rows. ``loaded_at``
    (default: now) is the audit timestamp of every row written. ``on_written`` is called with each
    table once its write completes.
    """
    audit_columns = _build_audit_columns(loaded_at)
    store_slice = StoreSlice.touched_by(store, records, "cve.id")

    def upsert_table(table: Table) -> None:
        batch = get_latest_rows(records, table).withColumns(audit_columns)
        store_slice.replace(
            table, upsert(store_slice.rows(table), batch, table, exceeds_stored(ORIGIN))
        )
        _log.info(
            "wrote %d of %d shards of %s",
            len(store_slice.shards),
            store.shards,
            table.name,
        )
        if on_written:
            on_written(table)

    upsert_table(CVES)
    run_concurrently(
        store.spark, [partial(upsert_table, table) for table in CHILD_TABLES]
    )


def quarantine_rejects(store: Store, screened: DataFrame) -> None:
    """Quarantine the bad pages and invalid records of a validated feed, with failure reasons."""
    bad_pages = screened.filter(F.isnotnull("reason")).select(
        *PAGE_KEY, "fetched_at", "status_code", "reason", "body"
    )
    invalid_records = screened.filter("not valid").select(
        *RECORD_KEY,
        F.col("cve.id").alias("cve_id"),
        F.array_distinct(record_violations()).alias("broken_rules"),
        F.to_json("cve").alias("record"),
    )
    run_concurrently(
        store.spark,
        [
            partial(store.quarantine, "pages", bad_pages, PAGE_KEY),
            partial(store.quarantine, "records", invalid_records, RECORD_KEY),
        ],
    )


def run_outcomes(screened: DataFrame) -> DataFrame:
    """Return the progress and stop reason of a fail-fast load for each run of a validated feed."""
    page_stats = materialize(
        screened.groupBy(*PAGE_KEY).agg(
            F.bool_or(F.isnotnull("reason")).alias("is_bad"),
            F.coalesce(F.max("record_pos") + 1, F.lit(0)).alias("n_records"),
            F.min(F.when(~F.col("valid"), F.col("record_pos"))).alias("first_invalid"),
        )
    )
    first_failures = (
        page_stats.filter(F.col("is_bad") | F.isnotnull("first_invalid"))
        .groupBy("run_id")
        .agg(
            F.min("start_index").alias("stop_index"),
            F.min_by("first_invalid", "start_index").alias("stop_record_pos"),
        )
    )
    is_loaded = F.isnull("stop_index") | (F.col("start_index") < F.col("stop_index"))
    outcome = (
        F.when(F.isnull("stop_index"), "finished")
        .when(F.isnull("stop_record_pos"), "bad_page")
        .otherwise("invalid_record")
    )
    return (
        join_skewed(page_stats, first_failures, "run_id", "left")
        .groupBy("run_id", outcome.alias("outcome"), "stop_index", "stop_record_pos")
        .agg(
            F.count_if(is_loaded).alias("pages_loaded"),
            F.sum(F.when(is_loaded, F.col("n_records")).otherwise(0)).alias(
                "records_loaded"
            ),
            F.count_if(~is_loaded).alias("pages_left"),
        )
    )


def _build_audit_columns(loaded_at: LoadTime) -> dict[str, Column]:
    load_time = time_literal(loaded_at or datetime.now(timezone.utc))
    return {field.name: load_time for field in AUDIT_FIELDS}
