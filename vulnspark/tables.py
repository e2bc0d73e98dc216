"""Schema definitions for the store's five tables.

These definitions are the single source of truth for table creation, row validation, type
conversion and merge keys.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

STRING_TYPE = "string"
BOOLEAN_TYPE = "boolean"
TIME = "timestamp_ntz"
VERSION_TYPE = "decimal(2,1)"
SCORE_TYPE = "decimal(3,1)"

# Allowed values of the enum columns, each in declaration order. The last two include both
# CVSS 2 and CVSS 3 values, because ratings are stored without normalizing across versions.
STATUSES = (
    "Analyzed",
    "Awaiting Analysis",
    "Modified",
    "Received",
    "Rejected",
    "Undergoing Analysis",
)
SEVERITIES = ("NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL")
ATTACK_VECTORS = ("ADJACENT_NETWORK", "LOCAL", "NETWORK", "PHYSICAL")
COMPLEXITIES = ("LOW", "MEDIUM", "HIGH")
AUTHENTICATIONS = ("MULTIPLE", "HIGH", "NONE", "SINGLE", "LOW")
IMPACTS = ("COMPLETE", "NONE", "PARTIAL", "HIGH", "LOW")

_SOURCE_TYPE_OVERRIDES = {
    TIME: STRING_TYPE,
    VERSION_TYPE: STRING_TYPE,
    SCORE_TYPE: "double",
}


@dataclass(frozen=True)
class Field:
    """A column definition with its storage type and validation rules."""

    name: str
    data_type: str = STRING_TYPE
    required: bool = False
    max_chars: int | None = None
    domain: tuple[str, ...] = ()

    @property
    def raw_type(self) -> str:
        """The source data type, before conversion."""
        return _SOURCE_TYPE_OVERRIDES.get(self.data_type, self.data_type)


ROW_ID = Field("id", required=True)
AUDIT_FIELDS = (
    Field("_created_at", TIME, required=True),
    Field("_modified_at", TIME, required=True),
)


@dataclass(frozen=True)
class Table:
    """A table definition with its data fields, natural key and optional parent table."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    parent: str | None = None

    @property
    def cve_column(self) -> str:
        """The name of the CVE id column."""
        return self.key[0]

    @property
    def columns(self) -> list[str]:
        """The names of all data columns, including the key columns."""
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """The names of the non-key data columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        """The fields exposed to readers: row id (child tables only), data and audit timestamps."""
        row_id = (ROW_ID,) if self.parent else ()
        return (*row_id, *self.fields, *AUDIT_FIELDS)

    def field(self, name: str) -> Field:
        """Return the data field with the given name."""
        return self.fields[self.columns.index(name)]

    def limited_to(self, columns: Iterable[str]) -> Table:
        """Return a copy restricted to a batch's columns, which must include all required ones."""
        supplied_columns = set(columns)
        missing_columns = [
            f.name for f in self.fields if f.required and f.name not in supplied_columns
        ]
        if missing_columns:
            raise ValueError(
                f"a batch for {self.name} must supply {', '.join(missing_columns)}"
            )
        return replace(
            self, fields=tuple(f for f in self.fields if f.name in supplied_columns)
        )


_CVE_ID = Field("cve_id", required=True, max_chars=20)

CVES = Table(
    "cves",
    key=("id",),
    fields=(
        replace(_CVE_ID, name="id"),
        Field("published_at", TIME, required=True),
        Field("last_modified_at", TIME, required=True),
        Field("source_identifier", required=True),
        Field("vuln_status", required=True, domain=STATUSES),
    ),
)

IMPACT = Table(
    "cve_impact",
    key=("cve_id", "version"),
    parent=CVES.name,
    fields=(
        _CVE_ID,
        Field("version", VERSION_TYPE, required=True),
        Field("base_score", SCORE_TYPE, required=True),
        Field("base_severity", domain=SEVERITIES),
        Field("vector_string", required=True),
        Field("access_vector", domain=ATTACK_VECTORS),
        Field("access_complexity", domain=COMPLEXITIES),
        Field("authentication", domain=AUTHENTICATIONS),
        Field("confidentiality_impact", domain=IMPACTS),
        Field("integrity_impact", domain=IMPACTS),
        Field("availability_impact", domain=IMPACTS),
        Field("exploitability_score", SCORE_TYPE),
        Field("impact_score", SCORE_TYPE),
        Field("ac_insuf_info", BOOLEAN_TYPE),
        Field("obtain_all_privilege", BOOLEAN_TYPE),
        Field("obtain_user_privilege", BOOLEAN_TYPE),
        Field("obtain_other_privilege", BOOLEAN_TYPE),
        Field("user_interaction_required", BOOLEAN_TYPE),
    ),
)

DESCRIPTIONS = Table(
    "cve_description",
    key=("cve_id", "lang"),
    parent=CVES.name,
    fields=(_CVE_ID, Field("lang", required=True), Field("value", required=True)),
)

CPE = Table(
    "cve_cpe",
    key=("cve_id", "match_criteria_id"),
    parent=CVES.name,
    fields=(
        _CVE_ID,
        Field("match_criteria_id", required=True, max_chars=50),
        Field("flag_vulnerable", BOOLEAN_TYPE, required=True),
        Field("cpe23_uri", required=True),
    ),
)

REFERENCES = Table(
    "cve_references",
    key=("cve_id", "url"),
    parent=CVES.name,
    fields=(_CVE_ID, Field("url", required=True), Field("source")),
)

CHILD_TABLES = (IMPACT, DESCRIPTIONS, CPE, REFERENCES)
ALL_TABLES = (CVES, *CHILD_TABLES)
TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}

# Maps each staged input to its target table.
STAGED_TARGETS = {"staged_cves": CVES, "staged_impact": IMPACT, "staged_cpe": CPE}
