"""Data quality checks to run on a downloaded feed before loading it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.keys import row_key_columns
from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.operators.pages import (
    METRIC_FAMILIES,
    PAGE_KEY,
    RECORD_FIELDS,
    build_cve_schema,
    parse_pages,
    deduplicate_pages,
)
from vulnspark.operators.records import (
    RECORD_KEY,
    explode_records,
    feed_order,
    last_records,
    get_latest_rows,
    record_violations,
    validate_feed,
    extract_table_rows,
    valid_records,
)
from vulnspark.sources.scratch import materialize
from vulnspark.tables import ALL_TABLES, IMPACT, Table

_OFFSETS_PER_BLOCK = 10_000


def good_pages(pages: DataFrame) -> DataFrame:
    """Return one row per good page with its envelope, record count and first and last CVE ids."""
    ids = F.col("records.cve.id")
    return deduplicate_pages(
        _parse_ids_only(pages)
        .filter(F.isnotnull("records"))
        .select(
            *PAGE_KEY,
            "results_per_page",
            "total_results",
            F.size("records").cast("bigint").alias("n_records"),
            F.try_element_at(ids, F.lit(1)).alias("first_cve_id"),
            F.try_element_at(ids, F.lit(-1)).alias("last_cve_id"),
        )
    )


def find_bad_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page that cannot be loaded, with the ``reason``."""
    bad_pages = _parse_ids_only(pages).filter(F.isnull("records"))
    return deduplicate_pages(
        bad_pages.select(*PAGE_KEY, "fetched_at", "status_code", "reason")
    )


def compute_page_coverage(pages: DataFrame) -> DataFrame:
    """Classify every expected or fetched offset of each run as present, bad or missing.

    A run's first good page determines its page size and total. Expected offsets start at the
    run's lowest landed offset and increase by the page size.
    """
    is_good = F.isnotnull("records")
    envelope = F.struct("start_index", "results_per_page", "total_results")
    landed = materialize(
        deduplicate_pages(
            _parse_ids_only(pages).select(
                *PAGE_KEY, F.when(is_good, envelope).alias("envelope")
            )
        )
    )
    expects_pages = F.expr("step > 0 and total > greatest(origin, 0)")
    n_expected = F.when(
        expects_pages, F.expr("(total - origin - 1) div step + 1")
    ).otherwise(0)
    runs = (
        landed.groupBy("run_id")
        .agg(
            F.min("start_index").alias("origin"),
            F.min("envelope")["results_per_page"].alias("step"),
            F.min("envelope")["total_results"].alias("total"),
        )
        .withColumn("n_expected", n_expected)
    )
    state = F.when(F.isnull("envelope"), "bad").otherwise("present").alias("state")
    actual_offsets = join_skewed(landed, runs, "run_id").select(
        *PAGE_KEY, "n_expected", state
    )
    return (
        _generate_expected_offsets(runs)
        .join(actual_offsets, [*PAGE_KEY, "n_expected"], "full_outer")
        .fillna({"expected": False, "state": "missing"})
        .select(*PAGE_KEY, "expected", "state", "n_expected")
    )


def find_rule_violations(pages: DataFrame) -> DataFrame:
    """Count the violating rows of each invalid record by table, column and rule."""
    violations = (
        validate_feed(pages)
        .filter("not valid")
        .select(
            *RECORD_KEY,
            F.col("cve.id").alias("cve_id"),
            record_violations().alias("findings"),
        )
    )
    return (
        violations.dropDuplicates(list(RECORD_KEY))
        .select(*RECORD_KEY, F.inline("findings"), "cve_id")
        .groupBy(*RECORD_KEY, "table_name", "column_name", "rule", "cve_id")
        .agg(F.count("*").alias("n_rows"))
    )


def find_unrecovered_cves(pages: DataFrame, cves: DataFrame) -> DataFrame:
    """Find CVEs whose last record is invalid and would be quarantined, with that record's key.

    After a load, such a CVE is ``missing`` if it was not already stored and has no valid record
    in the feed, and ``outdated`` otherwise.
    """
    last_valid = F.max(F.when(F.col("valid"), feed_order()))
    is_missing = F.isnull("last_valid") & F.isnull("is_stored")
    return (
        validate_feed(pages)
        .filter(F.isnotnull("cve.id"))
        .groupBy(F.col("cve.id").alias("cve_id"))
        .agg(F.max(feed_order()).alias("last"), last_valid.alias("last_valid"))
        .filter(~F.equal_null("last", "last_valid"))
        .join(cves.selectExpr("id as cve_id", "true as is_stored"), "cve_id", "left")
        .withColumn("state", F.when(is_missing, "missing").otherwise("outdated"))
        .select("cve_id", "last.*", "state")
    )


def find_unmapped_fields(pages: DataFrame) -> DataFrame:
    """Find the record fields and metric families in the feed that the load ignores."""
    map_schema = "map<string, string>"

    def extract_unmapped(
        fields: Column, prefix: str, known_fields: list[str]
    ) -> Column:
        names = F.array_except(
            F.coalesce(F.map_keys(fields), F.array()), F.lit(known_fields)
        )
        return F.transform(
            names,
            lambda name: F.struct(
                F.concat(F.lit(prefix), name).alias("field_path"),
                fields[name].isNotNull().alias("filled"),
            ),
        )

    cve = F.col("cve")
    unmapped = F.concat(
        extract_unmapped(cve, "cve.", list(RECORD_FIELDS)),
        extract_unmapped(F.col("metrics"), "cve.metrics.", list(METRIC_FAMILIES)),
    )
    return (
        explode_records(parse_pages(pages, map_schema))
        .withColumn("metrics", F.from_json(cve["metrics"], map_schema))
        .select(*RECORD_KEY, "fetched_at", F.inline(unmapped))
        .distinct()
        .groupBy("field_path")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if("filled").alias("n_filled"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )


def find_conflicting_ratings(pages: DataFrame) -> DataFrame:
    """Find CVEs whose last valid record has different base scores for the same CVSS version."""
    return (
        extract_table_rows(last_records(valid_records(pages), "metrics"), IMPACT)
        .groupBy(*IMPACT.key)
        .agg(
            F.count("*").alias("n_ratings"),
            F.min("base_score").alias("min_score"),
            F.max("base_score").alias("max_score"),
            F.max_by("base_score", "item_pos").alias("kept_score"),
            (~F.min("base_severity").eqNullSafe(F.max("base_severity"))).alias(
                "severity_differs"
            ),
        )
        .filter("min_score < max_score")
    )


def preview_load(
    pages: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Dry-run a load, classifying each incoming row as ``insert``, ``update`` or ``same``."""
    records = materialize(valid_records(pages))

    def preview_table(table: Table) -> DataFrame:
        stored = read_table(table).select(
            *table.key, F.struct(*table.value_columns).alias("stored")
        )
        is_stored = F.isnotnull("stored")
        changed_columns = [
            F.when(is_stored & ~F.equal_null(name, f"stored.{name}"), name)
            for name in sorted(table.value_columns)
        ]
        is_changed = F.col("changed_columns") != ""
        effect = (
            F.when(~is_stored, "insert").when(is_changed, "update").otherwise("same")
        )
        return (
            get_latest_rows(records, table)
            .join(stored, list(table.key), "left")
            .withColumn("changed_columns", F.concat_ws(",", *changed_columns))
            .select(*row_key_columns(table), effect.alias("effect"), "changed_columns")
        )

    return union_all(map(preview_table, ALL_TABLES))


def _parse_ids_only(pages: DataFrame) -> DataFrame:
    return parse_pages(pages, build_cve_schema(["id"]))


def _generate_expected_offsets(runs: DataFrame) -> DataFrame:
    """Generate offsets in blocks across the cluster, since a run's page count is unbounded."""
    block_starts = F.sequence(
        F.lit(0), F.col("n_expected") - 1, F.lit(_OFFSETS_PER_BLOCK)
    )
    block_end = F.least(F.col("block") + _OFFSETS_PER_BLOCK, "n_expected") - 1
    return (
        runs.filter("n_expected > 0")
        .withColumn("block", F.explode(block_starts))
        .repartition(
            runs.sparkSession.sparkContext.defaultParallelism, "run_id", "block"
        )
        .withColumn("number", F.explode(F.sequence("block", block_end)))
        .select(
            "run_id",
            F.expr("origin + number * step").alias("start_index"),
            "n_expected",
            F.lit(True).alias("expected"),
        )
    )
