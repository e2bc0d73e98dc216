"""Factories for small test feeds and tables. All CVEs, products and links are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vulnspark.sources.inputs import SCHEMAS

AUDIT_TIMESTAMP = datetime(2024, 10, 1)
CVSS_VECTOR = "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H"
_METRIC_FAMILIES = {"2.0": "cvssMetricV2", "3.0": "cvssMetricV30"}


def cpe(vendor_and_product):
    return f"cpe:2.3:a:{vendor_and_product}:1:*:*:*:*:*:*:*"


def make_rating(
    version, severity=None, vector=None, impact=None, exploitability=None, score=5.0
):
    """Build a CVSS rating using the feed schema for the given version."""
    cvss_data = {"version": version, "baseScore": score, "vectorString": CVSS_VECTOR}
    rating = {
        "cvssData": cvss_data,
        "impactScore": impact,
        "exploitabilityScore": exploitability,
    }
    if version == "2.0":
        rating["baseSeverity"], cvss_data["accessVector"] = severity, vector
    else:
        cvss_data["baseSeverity"], cvss_data["attackVector"] = severity, vector
    return rating


def match(criteria_id, cpe_uri, vulnerable=True):
    return {
        "matchCriteriaId": criteria_id,
        "criteria": cpe_uri,
        "vulnerable": vulnerable,
    }


def record(cve_id, published="2020-01-01", ratings=(), matches=(), **fields):
    """Build a feed record with valid defaults, which ``fields`` can override."""
    metrics = {}
    for rating in ratings:
        family = _METRIC_FAMILIES.get(rating["cvssData"]["version"], "cvssMetricV31")
        metrics.setdefault(family, []).append(rating)
    cve = {
        "id": cve_id,
        "published": published,
        "lastModified": published,
        "sourceIdentifier": "cna@example.org",
        "vulnStatus": "Analyzed",
        "descriptions": [{"lang": "en", "value": f"About {cve_id}"}],
        "metrics": metrics,
        "configurations": [
            {"nodes": [{"cpeMatch": [cpe_match]} for cpe_match in matches]}
        ],
    }
    return {"cve": cve | fields}


def page(run_id, start_index, *records, size=2, total=6, **columns):
    """Build a feed page with valid defaults, which ``columns`` can override."""
    body = {"resultsPerPage": size, "totalResults": total, "vulnerabilities": records}
    return {
        "run_id": run_id,
        "start_index": start_index,
        "fetched_at": datetime(2025, 1, 1)
        + timedelta(days=20 * run_id, minutes=start_index),
        "status_code": 200,
        "body": json.dumps(body, indent=start_index % 2 or None),
    } | columns


def header(cve_id, published=datetime(2020, 1, 1), status="Analyzed", **columns):
    """Build a stored ``cves`` row."""
    return {
        "id": cve_id,
        "published_at": published,
        "last_modified_at": published,
        "source_identifier": "cna@example.org",
        "vuln_status": status,
    } | columns


def make_impact_row(
    cve_id, version, severity=None, vector_string=CVSS_VECTOR, **columns
):
    """Build a stored ``cve_impact`` row."""
    return {
        "cve_id": cve_id,
        "version": Decimal(version),
        "base_score": Decimal("9.8"),
        "base_severity": severity,
        "vector_string": vector_string,
    } | columns


def make_cpe_row(cve_id, criteria_id, cpe_uri, vulnerable=True):
    """Build a stored or staged ``cve_cpe`` row."""
    return {
        "cve_id": cve_id,
        "match_criteria_id": criteria_id,
        "cpe23_uri": cpe_uri,
        "flag_vulnerable": vulnerable,
    }


def text(cve_id, value, lang="en"):
    """Build a stored ``cve_description`` row."""
    return {"cve_id": cve_id, "lang": lang, "value": value}


def make_staged_row(seq, row, **columns):
    """Build a staged row. By default, ``staged_at`` advances one hour per ``seq``."""
    return (
        {"seq": seq, "staged_at": datetime(2025, 1, 1) + timedelta(hours=seq)}
        | row
        | columns
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the named input schema and default ids and audit timestamps."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    audit_columns = {"_created_at": AUDIT_TIMESTAMP, "_modified_at": AUDIT_TIMESTAMP}
    full_rows = [
        {"id": row_id, **audit_columns, **row} for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(full_rows, schema)


def make_df(spark, table_name, rows):
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(output_dir, tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
