"""Streaming jobs, each run by replaying its input tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vulnspark.operators.views import get_current_ratings
from vulnspark.plans import inventory
from vulnspark.queries.sandbox import copy_to_store, create_store_for_feed
from vulnspark.sources.inputs import (
    PAGES_TABLE,
    REQUESTS_TABLE,
    read_table,
    read_tables,
    get_total_table_size,
)
from vulnspark.sources.scratch import create_scratch_path
from vulnspark.sources.store import SEQ
from vulnspark.streaming.feed_events import CriticalAlerts, FeedHealth, NewRevisions
from vulnspark.streaming.ingest import ingest, upsert_stream
from vulnspark.streaming.live_reports import LiveReport
from vulnspark.streaming.lookups import LookupService
from vulnspark.streaming.orphans import OrphanBuffer
from vulnspark.streaming.replay import replay
from vulnspark.tables import CVES, IMPACT

_INPUT_BYTES_PER_STATE_PARTITION = 64 * 2**20


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed pages into the five tables as they arrive, and list the stored CVEs."""
    store = create_store_for_feed(spark, data_dir)
    _replay_tables(spark, data_dir, partial(ingest, store=store), PAGES_TABLE)
    scores = get_current_ratings(store.table(IMPACT), "base_score").withColumnRenamed(
        "cve_id", "id"
    )
    return inventory.cves_with_child_counts(store).join(scores, "id", "left")


def stream_upsert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of staged ratings into the stored impact table."""
    store = copy_to_store(spark, data_dir, CVES, IMPACT)
    _replay_tables(
        spark,
        data_dir,
        partial(upsert_stream, store=store, table=IMPACT),
        "staged_impact",
    )
    return store.rows(IMPACT).select(
        *IMPACT.key,
        "base_score",
        "base_severity",
        "vector_string",
        "access_vector",
        "exploitability_score",
        "impact_score",
        F.col(SEQ).alias("seq"),
        "_modified_at",
    )


def stream_severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the severity distribution as pages arrive."""
    cves, impact = read_tables(spark, data_dir, "cves", "cve_impact")
    report = LiveReport.severity_distribution(
        cves, impact, create_scratch_path(spark, "report")
    )
    _replay_tables(spark, data_dir, report.job, PAGES_TABLE)
    return report.result().drop("place")


def stream_worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the list of the ten most affected products as pages arrive."""
    cves, cpe = read_tables(spark, data_dir, "cves", "cve_cpe")
    report = LiveReport.worst_products(cves, cpe, create_scratch_path(spark, "report"))
    _replay_tables(spark, data_dir, report.job, PAGES_TABLE)
    return report.result()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily feed health metrics as pages arrive."""
    health = FeedHealth(spark, create_scratch_path(spark, "health"))
    _replay_tables(spark, data_dir, health.job, PAGES_TABLE)
    return health.result()


def stream_new_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each new revision of a CVE exactly once."""
    revisions = NewRevisions(
        read_table(spark, data_dir, "cves"), create_scratch_path(spark, "revisions")
    )
    _replay_tables(spark, data_dir, revisions.job, PAGES_TABLE)
    return revisions.result()


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per affected product when a CVE becomes critical."""
    impact = read_table(spark, data_dir, "cve_impact")
    alerts = CriticalAlerts(impact, create_scratch_path(spark, "alerts"))
    _replay_tables(spark, data_dir, alerts.job, PAGES_TABLE)
    return alerts.result()


def stream_cve_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a stream of lookup requests and list each day's most requested CVEs."""
    service = LookupService(
        read_table(spark, data_dir, "cves"), create_scratch_path(spark, "answers")
    )
    _replay_tables(spark, data_dir, service.job, REQUESTS_TABLE)
    return service.result()


def stream_hold_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each staged CPE match until its parent CVE is available."""
    orphan_buffer = OrphanBuffer(
        read_table(spark, data_dir, "cves"), create_scratch_path(spark, "hold")
    )
    _replay_tables(spark, data_dir, orphan_buffer.job, "staged_cpe", "staged_cves")
    return orphan_buffer.result()


def _replay_tables(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    *names: str,
) -> None:
    input_bytes = get_total_table_size(spark, data_dir, *names)
    n_partitions = max(4, math.ceil(input_bytes / _INPUT_BYTES_PER_STATE_PARTITION))
    replay(job, *read_tables(spark, data_dir, *names), state_partitions=n_partitions)
