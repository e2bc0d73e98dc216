"""Rebuild each CVE's history from the landed runs, since the store keeps only the current state.

Windows over a CVE's records run in two stages, within and then across ``segments`` of the feed,
so no single task holds all records of a CVE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vulnspark.functions.conversions import truncate_to_month, to_utc_time
from vulnspark.operators.joins import union_all
from vulnspark.operators.merge import get_latest_per_key
from vulnspark.operators.records import (
    RECORD_KEY,
    feed_order,
    extract_table_rows,
    valid_records,
)
from vulnspark.operators.segments import with_segment
from vulnspark.operators.views import latest_non_null
from vulnspark.sources.scratch import materialize
from vulnspark.tables import IMPACT, SEVERITIES

_SEGMENT_KEY = ["cve_id", "segment"]


def find_stale_overwrites(pages: DataFrame, cves: DataFrame) -> DataFrame:
    """Find valid records that are older than a stored or previously received version of their CVE.

    ``is_final`` marks those that no later record supersedes, which a load would therefore keep.
    """
    records = _build_timeline(pages)
    stored = cves.select(
        F.col("id").alias("cve_id"), F.col("last_modified_at").alias("stored")
    )
    segment_state = (
        records.groupBy(*_SEGMENT_KEY)
        .agg(F.max("last_modified_at").alias("newest"))
        .join(stored, "cve_id", "left")
        .select(
            *_SEGMENT_KEY,
            F.greatest(
                "stored", F.max("newest").over(_preceding_rows(_cross_segment_window()))
            ).alias("carried"),
            F.lead("segment")
            .over(_cross_segment_window())
            .isNull()
            .alias("in_last_segment"),
        )
    )
    newest_before = F.greatest(
        "carried",
        F.max("last_modified_at").over(_preceding_rows(_within_segment_window())),
    )
    is_final = (
        F.col("in_last_segment")
        & F.lead("record_pos").over(_within_segment_window()).isNull()
    )
    return (
        records.join(segment_state, _SEGMENT_KEY)
        .withColumns({"newest_before": newest_before, "is_final": is_final})
        .filter("last_modified_at < newest_before")
        .select(*RECORD_KEY, "cve_id", "last_modified_at", "newest_before", "is_final")
    )


def status_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each CVE's status.

    Each row is one period, numbered by ``spell``: a maximal sequence of consecutive records with
    the same status.
    """
    status = F.col("vuln_status")
    status_changed = F.coalesce(
        status != F.lag(status).over(_within_segment_window()), F.lit(False)
    )
    records = _build_timeline(pages).withColumns(
        {
            "switches": status_changed,
            "is_first": F.row_number().over(_within_segment_window()) == 1,
        }
    )
    segment_starts_period = ~F.col("first_status").eqNullSafe(
        F.lag("last_status").over(_cross_segment_window())
    )
    n_new_periods = F.col("n_switches") + F.col("opens").cast("int")
    segment_state = (
        records.groupBy(*_SEGMENT_KEY)
        .agg(
            F.min_by(status, feed_order()).alias("first_status"),
            F.max_by(status, feed_order()).alias("last_status"),
            F.count_if("switches").alias("n_switches"),
        )
        .withColumn("opens", segment_starts_period)
        .withColumn(
            "first_spell",
            F.sum(n_new_periods).over(_cross_segment_window()) - F.col("n_switches"),
        )
    )
    period_number = F.col("first_spell") + F.count_if("switches").over(
        _within_segment_window()
    )
    is_period_start = F.col("switches") | (F.col("is_first") & F.col("opens"))
    numbered = records.join(segment_state, _SEGMENT_KEY).withColumns(
        {
            "own_spell": period_number.cast("int"),
            "begins_at": F.when(is_period_start, F.col("fetched_at")),
        }
    )

    # The record that starts a period also closes the previous one, so it goes into both groups.
    record_period = F.col("own_spell")
    periods = F.when(
        F.isnotnull("begins_at") & (record_period > 1),
        F.array(record_period, record_period - 1),
    )
    is_in_period = F.col("spell") == record_period
    return (
        numbered.withColumn(
            "spell", F.explode(periods.otherwise(F.array(record_period)))
        )
        .groupBy("cve_id", "spell")
        .agg(
            F.max(F.when(is_in_period, status)).alias("vuln_status"),
            F.max(F.when(is_in_period, F.col("begins_at"))).alias("valid_from"),
            F.max(F.when(~is_in_period, F.col("begins_at"))).alias("valid_to"),
            F.count_if(is_in_period).alias("n_records"),
        )
    )


def compute_severity_snapshots(pages: DataFrame) -> DataFrame:
    """Compute the severity distribution as of the end of each month with a download.

    A CVE's severity is evaluated only in months in which it was rated, and each evaluation emits
    a delta of -1 for its previous severity and +1 for its new one. Rows are grouped by month
    first, so every window here is bounded by the number of months.
    """
    month = truncate_to_month(F.col("fetched_at")).alias("month_start")
    ratings = extract_table_rows(valid_records(pages), IMPACT).select(
        *IMPACT.key,
        month,
        "base_severity",
        F.struct(*RECORD_KEY, "item_pos").alias("order"),
    )
    monthly_ratings = get_latest_per_key(ratings, [*IMPACT.key, "month_start"], "order")

    rated_months = F.collect_set("month_start").over(Window.partitionBy("cve_id"))
    remaining_months = F.filter(
        "rated_months", lambda rated_month: rated_month >= F.col("month_start")
    )
    forward_filled = monthly_ratings.withColumn("rated_months", rated_months).select(
        *IMPACT.key,
        "base_severity",
        "order",
        F.explode(remaining_months).alias("month_start"),
    )
    transitions = (
        get_latest_per_key(forward_filled, [*IMPACT.key, "month_start"], "order")
        .groupBy("cve_id", "month_start")
        .agg(latest_non_null("base_severity").alias("now"))
        .withColumn(
            "was",
            F.lag("now").over(Window.partitionBy("cve_id").orderBy("month_start")),
        )
    )
    deltas = transitions.selectExpr(
        "month_start", "stack(2, now, 1, was, -1) as (severity, change)"
    )
    zero_deltas = (
        pages.select(month)
        .distinct()
        .select(
            "*",
            F.explode(F.lit(list(SEVERITIES))).alias("severity"),
            F.lit(0).alias("change"),
        )
    )
    cumulative_window = Window.partitionBy("severity").orderBy("month_start")
    return (
        union_all([deltas.filter(F.isnotnull("severity")), zero_deltas])
        .groupBy("month_start", "severity")
        .agg(F.sum(F.sum("change")).over(cumulative_window).alias("n_cves"))
        .filter("n_cves > 0")
    )


def _build_timeline(pages: DataFrame) -> DataFrame:
    """Return deduplicated valid records with their ``segment`` and the columns the windows need."""
    records = valid_records(with_segment(pages)).select(
        F.col("cve.id").alias("cve_id"),
        "segment",
        *RECORD_KEY,
        "fetched_at",
        to_utc_time(F.col("cve.lastModified")).alias("last_modified_at"),
        F.col("cve.vulnStatus").alias("vuln_status"),
    )
    return materialize(records.distinct())


def _within_segment_window() -> WindowSpec:
    return Window.partitionBy(*_SEGMENT_KEY).orderBy(*RECORD_KEY)


def _cross_segment_window() -> WindowSpec:
    return Window.partitionBy("cve_id").orderBy("segment")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
