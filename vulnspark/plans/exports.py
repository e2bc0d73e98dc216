"""Export reports, lookup responses and full CVE documents as JSON, and read them back.

Null fields are always written, and each export overwrites any previous one at the same path.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vulnspark.operators.joins import union_all
from vulnspark.session import run_concurrently
from vulnspark.sources import files
from vulnspark.tables import CPE, CVES, DESCRIPTIONS, IMPACT, REFERENCES, Table

# Exported field names that differ from the report's column names.
_EXPORT_COLUMN_ALIASES = {
    "highest_impact": {"description": "Description", "impact_score": "Impact_score"},
    "top_attack_vectors": {"usage": "Usage"},
}

# The source table and fields of each array in a CVE document. The first field is the sort key.
_DOCUMENT_ARRAYS = {
    "metrics": (IMPACT, ("version", "base_score", "base_severity", "vector_string")),
    "descriptions": (DESCRIPTIONS, ("lang", "value")),
    "products": (CPE, ("match_criteria_id", "flag_vulnerable", "cpe23_uri")),
    "links": (REFERENCES, ("url", "source")),
}

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_MILLISECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"}
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def report_json(name: str, report: DataFrame) -> str:
    """Serialize a small, fixed-size report as ``{"data": [...]}``, with scores as strings."""
    score_columns = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    formatted = report.withColumns(
        {column: F.col(column).cast("string") for column in score_columns}
    )
    formatted = formatted.withColumnsRenamed(_EXPORT_COLUMN_ALIASES.get(name, {}))
    row = F.struct(*formatted.drop("place").columns).alias("line")
    rows = F.sort_array(F.collect_list(F.struct("place", row)))["line"]
    return formatted.agg(
        F.to_json(F.struct(rows.alias("data")), _KEEP_NULLS_OPTIONS)
    ).first()[0]


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each report to ``<folder>/<name>.json``, once all of them have been computed."""
    documents = run_concurrently(
        spark, [partial(report_json, *report) for report in reports.items()]
    )
    for name, document in zip(reports, documents):
        files.write_text(spark, f"{folder}/{name}.json", document)


def read_report_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported reports as one row per field of each report row, with JSON type and content."""
    documents = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    rows = F.from_json("value", "data array<map<string, variant>>")["data"]
    value_type = F.coalesce(F.schema_of_variant("content"), F.lit("VOID"))
    json_type = F.when(value_type == "STRING", "string").when(
        value_type == "VOID", "null"
    )
    return (
        documents.select(
            F.regexp_replace("_metadata.file_name", r"\.json\z", "").alias("report"),
            F.posexplode(rows).alias("pos", "line"),
        )
        .select("report", "pos", F.explode("line").alias("field", "content"))
        .select(
            "report",
            (F.col("pos") + 1).alias("place"),
            "field",
            json_type.otherwise("number").alias("json_type"),
            F.col("content").cast("string"),
        )
    )


def build_details_json(id_column: str = "cve_id") -> Column:
    """Serialize a header row as a JSON lookup response, truncating timestamps to milliseconds."""
    response = F.struct(F.col(id_column).alias("cve_id"), *CVES.value_columns)
    return F.to_json(response, _KEEP_NULLS_OPTIONS | _MILLISECOND_TIMESTAMP_OPTIONS)


def export_details(cves: DataFrame, folder: str) -> None:
    """Write the lookup response for every CVE as JSON Lines under ``<folder>/details``."""
    cves.select(build_details_json("id")).write.mode("overwrite").text(
        f"{folder}/details"
    )


def read_details(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported lookup responses, keeping every value as its original string."""
    schema = ", ".join(f"{name} string" for name in ("cve_id", *CVES.value_columns))
    return spark.read.json(f"{folder}/details", schema, mode="FAILFAST")


def build_cve_documents(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Denormalize each CVE into one nested row: its header and four sorted arrays of child rows.

    Spark limits a row to 2 GB. A CVE that exceeds this fails the job rather than being split.
    """
    children = [
        read_table(table).select("cve_id", F.struct(*fields).alias(name))
        for name, (table, fields) in _DOCUMENT_ARRAYS.items()
    ]
    headers = (
        read_table(CVES).select("id", F.struct(*CVES.columns)).toDF("cve_id", "header")
    )
    arrays = [
        F.sort_array(F.collect_list(name)).alias(name) for name in _DOCUMENT_ARRAYS
    ]
    return (
        union_all([headers, *children])
        .groupBy("cve_id")
        .agg(F.first("header", ignorenulls=True).alias("header"), *arrays)
        .filter(F.isnotnull("header"))
        .select("header.*", *_DOCUMENT_ARRAYS)
    )


def export_documents(documents: DataFrame, folder: str) -> None:
    """Write the output of ``build_cve_documents`` as JSON Lines under ``<folder>/documents``."""
    writer = documents.write.mode("overwrite").options(
        **_KEEP_NULLS_OPTIONS, **_MICROSECOND_TIMESTAMP_OPTIONS
    )
    writer.json(f"{folder}/documents")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported CVE documents with their stored types."""

    def build_ddl(table: Table, columns: Sequence[str]) -> str:
        return ", ".join(f"{name} {table.field(name).data_type}" for name in columns)

    arrays = [
        f"{name} array<struct<{build_ddl(*spec)}>>"
        for name, spec in _DOCUMENT_ARRAYS.items()
    ]
    schema = ", ".join([build_ddl(CVES, CVES.columns), *arrays])
    reader = spark.read.options(mode="FAILFAST", **_MICROSECOND_TIMESTAMP_OPTIONS)
    return reader.json(f"{folder}/documents", schema)
