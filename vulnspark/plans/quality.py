"""Read-only data quality checks on staged batches and stored tables.

``staged`` maps the name of a staged input, such as ``staged_cves``, to its DataFrame.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions import cvss, rules
from vulnspark.functions.conversions import convert
from vulnspark.functions.keys import row_key_columns
from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.operators.views import get_descriptions_by_lang
from vulnspark.tables import (
    ALL_TABLES,
    CVES,
    IMPACT,
    SCORE_TYPE,
    STAGED_TARGETS,
    Field,
    Table,
)

StagedBatches = Mapping[str, DataFrame]

# Maps each column to its metric in the CVSS vector string; CVSS 2 uses Au instead of PR.
_VECTOR_METRICS = {
    "access_vector": "AV",
    "access_complexity": "AC",
    "authentication": "PR",
    "confidentiality_impact": "C",
    "integrity_impact": "I",
    "availability_impact": "A",
}


def find_missing_values(staged: StagedBatches) -> DataFrame:
    """Find nulls in required columns, reporting each with the row's CVE id."""
    return _find_violations(
        staged, rules.REQUIRED, lambda table, _: {"cve_id": F.col(table.cve_column)}
    )


def find_enum_violations(staged: StagedBatches) -> DataFrame:
    """Find values that are not among their column's allowed enum values."""
    return _find_violations(
        staged, rules.DOMAIN, lambda _, field: {"bad_value": F.col(field.name)}
    )


def find_length_violations(staged: StagedBatches) -> DataFrame:
    """Find ids that exceed their column's maximum length."""

    def build_details(_: Table, field: Field) -> dict[str, Column]:
        value = F.col(field.name)
        return {
            "bad_value": value,
            "n_chars": F.length(value),
            "max_chars": F.lit(field.max_chars),
        }

    return _find_violations(staged, rules.LENGTH, build_details)


def find_failed_conversions(staged: StagedBatches) -> DataFrame:
    """Find non-null timestamps, versions and scores that fail type conversion."""

    def build_details(_: Table, field: Field) -> dict[str, Column]:
        defaults = {
            "bad_text": F.lit(None).cast("string"),
            "bad_number": F.lit(None).cast("double"),
        }
        return defaults | {
            "bad_number" if field.data_type == SCORE_TYPE else "bad_text": F.col(
                field.name
            )
        }

    return _find_violations(staged, rules.CONVERSION, build_details)


def find_duplicate_keys(
    staged: StagedBatches, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Find natural keys that a plain insert of the staged batches would duplicate in the store."""

    def find_batch_duplicates(name: str, df: DataFrame) -> DataFrame:
        table = STAGED_TARGETS[name]
        key_columns = [
            convert(table.field(column), F.col(column)).alias(column)
            for column in table.key
        ]
        staged_by_key = df.select("seq", *key_columns).dropna().groupBy(*table.key)
        stored_keys = read_table(table).select(
            *table.key, F.lit(1).cast("bigint").alias("n_stored")
        )
        return (
            staged_by_key.agg(F.count_distinct("seq").alias("n_staged"))
            .join(stored_keys, list(table.key), "left")
            .fillna({"n_stored": 0})
            .filter("n_stored + n_staged > 1")
            .select(*row_key_columns(table), "n_stored", "n_staged")
        )

    return union_all(find_batch_duplicates(name, df) for name, df in staged.items())


def find_orphans(
    staged_children: StagedBatches, staged_cves: DataFrame, cves: DataFrame
) -> DataFrame:
    """Find staged child rows whose CVE will not exist once the valid staged headers are loaded."""
    headers = [
        cves.select("id", F.lit(True).alias("exists")),
        staged_cves.select("id", (~rules.breaks_a_rule(CVES)).alias("exists")),
    ]
    parents = union_all(headers).groupBy(F.col("id").alias("cve_id"))
    children = union_all(
        df.select(F.lit(name).alias("table_name"), "seq", "cve_id").filter(
            F.isnotnull("cve_id")
        )
        for name, df in staged_children.items()
    )
    reason = F.when(F.isnull("exists"), "parent_absent").when(
        ~F.col("exists"), "parent_invalid"
    )
    return (
        join_skewed(
            children, parents.agg(F.bool_or("exists").alias("exists")), "cve_id", "left"
        )
        .select("table_name", "seq", "cve_id", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
        .distinct()
    )


def audit_tables(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Count violating rows per stored table, column and rule. All counts are zero in a valid store.

    In addition to the row-level rules, ``unique`` counts the extra rows of duplicated natural keys
    and row ids, and ``parent`` counts orphan rows. Parquet enforces none of these constraints, so
    run this check on tables that were imported or written by other tools.
    """

    def summarize_violations(
        table: Table, df: DataFrame, counts: Mapping[tuple[str, str], Column]
    ) -> DataFrame:
        entries = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.coalesce(count, F.lit(0)).alias("n_broken"),
            )
            for (column, rule), count in counts.items()
        ]
        totals = df.agg(F.array(*entries).alias("entries"))
        return totals.select(F.lit(table.name).alias("table_name"), F.inline("entries"))

    summaries = []
    for table in ALL_TABLES:
        df = read_table(table)
        checks = [
            check
            for check in rules.build_checks(table)
            if check.rule != rules.CONVERSION
        ]
        counts = {
            (check.field.name, check.rule): F.count_if(check.broken) for check in checks
        }
        summaries.append(summarize_violations(table, df, counts))
        for key in dict.fromkeys([table.key, ("id",)]):
            duplicate_counts = {(",".join(key), "unique"): F.sum(F.col("count") - 1)}
            summaries.append(
                summarize_violations(table, df.groupBy(*key).count(), duplicate_counts)
            )
        if table.parent:
            counts_per_cve = df.groupBy(F.col("cve_id").alias("id")).count().dropna()
            orphans = counts_per_cve.join(read_table(CVES), "id", "left_anti")
            summaries.append(
                summarize_violations(
                    table, orphans, {("cve_id", "parent"): F.sum("count")}
                )
            )
    return union_all(summaries)


def find_vector_mismatches(impact: DataFrame) -> DataFrame:
    """Find stored rating values that do not match the rating's CVSS vector string."""
    vector = F.col("vector_string")

    def build_comparison(column: str, metric: str) -> Column:
        code = cvss.extract_metric_value(vector, metric)
        if metric == "PR":
            v2_code = cvss.extract_metric_value(vector, "Au")
            code = F.when(F.col("version") == 2, v2_code).otherwise(code)
        values_by_code = {value[0]: value for value in IMPACT.field(column).domain}
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("stored_value"),
            cvss.decode_metric_value(code, values_by_code).alias("implied_value"),
        )

    comparisons = F.array(
        *(build_comparison(*pair) for pair in _VECTOR_METRICS.items())
    )
    compared = impact.select(*IMPACT.key, F.inline(comparisons))
    return compared.filter(~F.equal_null("stored_value", "implied_value"))


def recompute_base_scores(impact: DataFrame) -> DataFrame:
    """Recompute each CVSS 3 base score from its vector string and compare it to the stored one."""
    vector = F.col("vector_string")
    terms = cvss.base_score_terms(
        {metric: F.col(metric) for metric in cvss.BASE_METRICS}
    )
    return (
        impact.filter("version in (3.0, 3.1)")
        .withColumns(
            {
                metric: cvss.extract_metric_value(vector, metric)
                for metric in cvss.BASE_METRICS
            }
        )
        .withColumns(terms)
        .withColumn("computed_score", cvss.base_score(*map(F.col, terms)))
        .select(*IMPACT.key, "base_score", "computed_score")
        .withColumn("agrees", F.col("computed_score") == F.col("base_score"))
    )


def completeness_by_source(
    cves: DataFrame,
    impact: DataFrame,
    descriptions: DataFrame,
    cpe: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Count the CVEs missing metrics, an English description, products or links, per source."""
    child_dfs = {
        "metrics": impact,
        "english": get_descriptions_by_lang(descriptions),
        "products": cpe,
        "links": links,
    }
    presence_flags = (
        union_all(
            df.select("cve_id", F.lit(True).alias(name))
            for name, df in child_dfs.items()
        )
        .groupBy(F.col("cve_id").alias("id"))
        .agg(*(F.bool_or(name).alias(name) for name in child_dfs))
    )
    return (
        cves.join(presence_flags, "id", "left")
        .groupBy("source_identifier")
        .agg(
            F.count("*").alias("n_cves"),
            *(
                F.count_if(F.isnull(name)).alias(f"n_without_{name}")
                for name in child_dfs
            ),
            F.count_if(reduce(operator.and_, map(F.isnotnull, child_dfs))).alias(
                "n_complete"
            ),
        )
        .withColumn("complete_share", F.col("n_complete") / F.col("n_cves"))
    )


def _find_violations(
    staged: StagedBatches,
    rule: str,
    build_details: Callable[[Table, Field], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per staged row and column violating ``rule``. Only violations are shuffled."""
    violation_dfs = []
    for name, df in staged.items():
        table = STAGED_TARGETS[name]
        checks = [check for check in rules.build_checks(table) if check.rule == rule]
        if not checks:
            continue
        check_results = [
            F.struct(
                check.broken.alias("broken"),
                F.lit(check.field.name).alias("column_name"),
                *(
                    value.alias(detail)
                    for detail, value in build_details(table, check.field).items()
                ),
            )
            for check in checks
        ]
        invalid_rows = df.filter(
            reduce(operator.or_, (check.broken for check in checks))
        )
        table_name = F.lit(name).alias("table_name")
        violation_dfs.append(
            invalid_rows.select(table_name, "seq", F.inline(F.array(*check_results)))
        )
    return union_all(violation_dfs).filter("broken").drop("broken").distinct()
