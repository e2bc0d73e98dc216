"""Parse CPE names: ``cpe:2.3:kind:vendor:product:version:`` followed by seven more fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fields of a CPE 2.3 name after its ``cpe:2.3`` prefix, in order.
NAME_FIELDS = (
    "kind",
    "vendor",
    "product",
    "version",
    "update_name",
    "edition",
    "lang",
    "sw_edition",
    "target_sw",
    "target_hw",
    "other",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long names.
_ESCAPED_FIELD_PATTERN = r"(?:[^\\:]++|\\.)*+"


def vendor_of(name: Column | str) -> Column:
    """Extract the vendor (field 4), splitting on escaped colons too; empty if missing."""
    return _extract_unescaped_field(name, 4)


def product_of(name: Column | str) -> Column:
    """Extract the product (field 5), splitting on escaped colons too; empty if missing."""
    return _extract_unescaped_field(name, 5)


def version_of(name: Column | str) -> Column:
    """Extract the version (field 6), splitting on escaped colons too; empty if missing."""
    return _extract_unescaped_field(name, 6)


def version_sort_key(version: Column) -> Column:
    """Build a string sort key for a numeric version, or null for a non-numeric one.

    A numeric version consists of dot-separated integers of any size. Components are compared in
    order and missing ones count as 0, so ``1.02`` and ``1.2.0`` produce the same key.
    """
    normalized = F.rtrim(F.regexp_replace(version, r"(?<![0-9])0+", ""), F.lit("."))
    length_prefixed_parts = F.transform(
        F.split(normalized, r"\."),
        lambda part: F.concat(F.lpad(F.hex(F.length(part)), 8, "0"), part),
    )
    return F.when(
        version.rlike(r"\A[0-9]++(?:\.[0-9]++)*+\z"),
        F.array_join(length_prefixed_parts, ""),
    )


def name_fields(name: Column) -> Column:
    """Parse a CPE name into an array of unescaped ``NAME_FIELDS`` values, or null if malformed."""
    n_fields = len(NAME_FIELDS)
    raw_fields = F.regexp_extract_all(name, F.lit(rf"(?s):({_ESCAPED_FIELD_PATTERN})"))
    unescaped_fields = F.transform(
        raw_fields, lambda f: F.regexp_replace(f, r"(?s)\\(.)", "$1")
    )
    # Few names contain escapes, so use the much cheaper plain split for the rest.
    fields = F.when(name.contains("\\"), unescaped_fields).otherwise(F.split(name, ":"))
    is_well_formed = name.rlike(
        rf"(?s)\Acpe:2\.3(?::{_ESCAPED_FIELD_PATTERN}){{{n_fields}}}\z"
    )
    return F.when(is_well_formed, F.slice(fields, -n_fields, n_fields))


def _extract_unescaped_field(name: Column | str, position: int) -> Column:
    """Extract a field like ``split_part``, but several times faster by avoiding a full split."""
    padded = F.concat(name, F.lit(":" * position))
    return F.substring_index(F.substring_index(padded, ":", position), ":", -1)
