"""Rebuild a valid store from a copy of the five tables that was written without constraints."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions import rules
from vulnspark.functions.conversions import time_literal
from vulnspark.functions.keys import row_id
from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.plans.quality import audit_tables
from vulnspark.session import run_concurrently
from vulnspark.sources.scratch import materialize
from vulnspark.sources.store import Store
from vulnspark.tables import CHILD_TABLES, CVES, AUDIT_FIELDS, Table


def repair_store(
    source_tables: Mapping[Table, DataFrame],
    location: str,
    shards: int,
    repaired_at: str | datetime | None = None,
) -> DataFrame:
    """Create a new store from tables with a unique ``row_no``, and return every row's ``outcome``.

    Each row gets the first outcome that applies:

    - ``invalid``: it violates a row-level rule. Missing audit timestamps are not violations.
    - ``orphan``: its CVE has no valid header.
    - ``superseded``: a valid row with the same key was modified later; ``row_no`` breaks ties.
    - ``renumbered``: an earlier retained child row has the same ``id``, so it gets a new one.
    - ``kept``.

    Rows with the first three outcomes are quarantined per table with all their columns. The rest
    are stored, parent table first, with missing audit timestamps set to ``repaired_at`` (default:
    now). The store is audited at the end.
    """
    repair_time = time_literal(repaired_at or datetime.now(timezone.utc))
    audit_columns = {
        field.name: F.coalesce(field.name, repair_time) for field in AUDIT_FIELDS
    }
    store = Store.create(source_tables[CVES].sparkSession, location, shards)
    is_retained = F.col("outcome").isin("kept", "renumbered")

    def repair_table(table: Table) -> DataFrame:
        classified = materialize(_with_outcomes(table, source_tables[table], store))
        retained = classified.filter(is_retained).withColumns(audit_columns)
        if table.parent:
            new_id = F.when(F.col("outcome") == "renumbered", row_id(table))
            retained = retained.withColumn(
                "id", F.coalesce(new_id, F.col("id").cast("string"))
            )
        store.append(table, retained)
        store.quarantine(table.name, classified.filter(~is_retained), ["row_no"])
        return classified.select(
            F.lit(table.name).alias("table_name"),
            "row_no",
            F.col(table.cve_column).alias("cve_id"),
            "outcome",
            F.when(is_retained, audit_columns["_modified_at"]).alias("_modified_at"),
        )

    outcomes = [repair_table(CVES)]
    outcomes += run_concurrently(
        store.spark, [partial(repair_table, table) for table in CHILD_TABLES]
    )
    if violations := audit_tables(store.table).filter("n_broken > 0").collect():
        raise RuntimeError(
            f"the repaired store at {location} is not sound: {violations}"
        )
    return union_all(outcomes)


def _with_outcomes(table: Table, df: DataFrame, store: Store) -> DataFrame:
    """Add ``outcome``. Deduplicate by aggregation and join back on ``row_no`` to avoid key skew."""
    rejection_reason = F.when(_is_invalid(table), "invalid")
    validated = df
    if table.parent:
        parents = store.table(CVES).selectExpr("id AS cve_id", "true AS _has_parent")
        validated = join_skewed(df, parents, "cve_id", "left")
        rejection_reason = rejection_reason.when(F.isnull("_has_parent"), "orphan")
    validated = validated.select(*df.columns, rejection_reason.alias("outcome"))

    latest = F.max(F.struct("_modified_at", "row_no", "id")).alias("latest")
    deduplicated = validated.filter(F.isnull("outcome")).groupBy(*table.key).agg(latest)
    deduplicated = materialize(deduplicated.select("latest.row_no", "latest.id"))
    first_row_per_id = deduplicated.groupBy("id").agg(F.min("row_no").alias("owner"))
    retained_outcomes = join_skewed(deduplicated, first_row_per_id, "id").selectExpr(
        "row_no", "if(row_no = owner, 'kept', 'renumbered') AS _verdict"
    )
    outcome = F.coalesce("outcome", "_verdict", F.lit("superseded"))
    return (
        validated.join(retained_outcomes, "row_no", "left")
        .withColumn("outcome", outcome)
        .drop("_verdict")
    )


def _is_invalid(table: Table) -> Column:
    """Flag row-level rule violations. Values are already typed, so conversion checks are skipped."""
    checks = (
        check for check in rules.build_checks(table) if check.rule != rules.CONVERSION
    )
    return reduce(operator.or_, (check.broken for check in checks))
