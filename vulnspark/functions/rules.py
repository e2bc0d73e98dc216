"""Validation rules for incoming rows: required, length, conversion and domain.

Parquet enforces none of these constraints, so every write path evaluates them first.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnspark.functions.conversions import convert
from vulnspark.tables import SCORE_TYPE, Field, Table

REQUIRED = "required"
LENGTH = "length"
CONVERSION = "conversion"
DOMAIN = "domain"


class FieldCheck(NamedTuple):
    """A validation rule applied to one field. ``broken`` is true on a violation and never null."""

    field: Field
    rule: str
    broken: Column


def build_checks(
    table: Table, values: Mapping[str, Column] | None = None
) -> Iterator[FieldCheck]:
    """Yield a table's checks on the raw ``values``, by default the columns named by its fields."""
    for field in table.fields:
        raw_value = F.col(field.name) if values is None else values[field.name]
        is_present = raw_value.isNotNull()
        if field.data_type == SCORE_TYPE:
            is_present &= ~F.isnan(raw_value)
        if field.required:
            yield FieldCheck(field, REQUIRED, ~is_present)
        if field.max_chars is not None:
            yield FieldCheck(
                field, LENGTH, is_present & (F.length(raw_value) > field.max_chars)
            )
        if field.raw_type != field.data_type:
            yield FieldCheck(
                field, CONVERSION, is_present & convert(field, raw_value).isNull()
            )
        if field.domain:
            yield FieldCheck(field, DOMAIN, is_present & ~raw_value.isin(*field.domain))


def breaks_a_rule(table: Table, values: Mapping[str, Column] | None = None) -> Column:
    """Return whether a row violates any validation rule."""
    return reduce(operator.or_, (check.broken for check in build_checks(table, values)))


def broken_rules(table: Table, values: Mapping[str, Column] | None = None) -> Column:
    """Return a row's violations as an array of ``(table_name, column_name, rule)`` structs."""

    def build_violation(check: FieldCheck) -> Column:
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(check.field.name).alias("column_name"),
            F.lit(check.rule).alias("rule"),
        )

    violations = [
        F.when(check.broken, build_violation(check))
        for check in build_checks(table, values)
    ]
    return F.array_compact(F.array(*violations))
