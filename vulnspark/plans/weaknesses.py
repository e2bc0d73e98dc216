"""Backfill and rank the feed's weakness (CWE) codes, which the regular load does not store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.functions.conversions import to_utc_time
from vulnspark.operators.merge import get_latest_per_key
from vulnspark.operators.records import feed_order, get_latest_base_score, valid_records
from vulnspark.sources.outputs import write_table

TABLE_NAME = "cve_weaknesses"

_WEAKNESSES_SCHEMA = "array<struct<description: array<struct<value: string>>>>"


def backfill_weaknesses(pages: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the weaknesses table with one row per code in each CVE's latest valid record.

    Each row has ``cve_id``, ``code``, the CVE's publication ``year`` and latest ``score``, and
    ``code_no``, the zero-based index of the code within the CVE.
    """
    cve = F.col("cve")
    entries = F.flatten(F.array_compact(cve["weaknesses"]["description"]))
    records = valid_records(pages, weaknesses=_WEAKNESSES_SCHEMA).select(
        cve["id"].alias("cve_id"),
        feed_order().alias("sent"),
        F.sort_array(F.array_distinct(F.array_compact(entries["value"]))).alias(
            "codes"
        ),
        F.year(to_utc_time(cve["published"])).alias("year"),
        get_latest_base_score(cve).alias("score"),
    )
    exploded_codes = F.posexplode("codes").alias("code_no", "code")
    weaknesses = get_latest_per_key(records, ["cve_id"], "sent").select(
        "cve_id", exploded_codes, "year", "score"
    )
    return write_table(weaknesses, output_dir, TABLE_NAME)


def rank_weakness_codes(weaknesses: DataFrame) -> DataFrame:
    """Rank each year's codes by total CVE score, which reflects both frequency and severity.

    ``share`` is relative to the year's CVEs with at least one code. A CVE can have several codes,
    so a year's shares can sum to more than 1.
    """
    year_window = Window.partitionBy("year")
    totals = weaknesses.groupBy("year", "code").agg(
        F.count("*").alias("n_cves"),
        F.count_if(F.col("code_no") == 0).alias("n_first"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("decimal(20,1)").alias("total_score"),
        F.try_divide(F.sum("score").cast("double"), F.count("score")).alias(
            "mean_score"
        ),
    )
    return totals.select(
        "year",
        "code",
        "n_cves",
        (F.col("n_cves") / F.sum("n_first").over(year_window)).alias("share"),
        "total_score",
        "mean_score",
        F.row_number()
        .over(year_window.orderBy(F.desc("total_score"), "code"))
        .alias("place"),
    )
