"""Convert raw timestamps, versions and scores to their storage types.

An invalid value becomes null instead of failing the job; ``rules`` distinguishes it from a missing
value. Spark's casts accept more formats than the store allows (``2021``, ``2021-1-5``, padded
strings), so strings are validated against the patterns below before casting.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnspark.tables import SCORE_TYPE, TIME, VERSION_TYPE, Field

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_OF_DAY_PATTERN = rf"[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
_OFFSET_PATTERN = rf"[+-]{_HOUR_MINUTE_PATTERN}"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN}(?:Z|{_OFFSET_PATTERN})?)?"
)
_VERSION_PATTERN = r"[0-9](?:\.[0-9]0*)?"


def to_utc_time(text: Column) -> Column:
    """Parse an ISO date or timestamp to UTC. The time defaults to midnight and the zone to UTC."""
    local_time = F.left(text, F.length(text) - 6).try_cast(TIME)
    offset = F.right(text, F.lit(6)).try_cast("interval hour to minute")
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"),
        F.when(text.rlike(rf"{_OFFSET_PATTERN}\z"), local_time - offset).otherwise(
            text.try_cast(TIME)
        ),
    )


def to_version(text: Column) -> Column:
    """Parse a CVSS version as a number, so ``3.10`` equals ``3.1`` and ``3`` equals ``3.0``."""
    return F.when(
        text.rlike(rf"\A{_VERSION_PATTERN}\z"), text.substr(1, 3).try_cast(VERSION_TYPE)
    )


def to_score(number: Column) -> Column:
    """Round a score half up to one decimal place. NaN and magnitudes of 100 or more become null."""
    return number.try_cast(SCORE_TYPE)


_CONVERTERS = {TIME: to_utc_time, VERSION_TYPE: to_version, SCORE_TYPE: to_score}


def convert(field: Field, raw_value: Column) -> Column:
    """Convert a raw value to the field's storage type."""
    converter = _CONVERTERS.get(field.data_type)
    return converter(raw_value) if converter else raw_value


def parse_time(text: str) -> datetime:
    """Parse a timestamp parameter in the same format as the data, or raise ``ValueError``."""
    if not re.fullmatch(_TIMESTAMP_PATTERN, text):
        raise ValueError(f"not a time: {text!r}")
    return datetime.fromisoformat(text)


def time_literal(moment: str | datetime) -> Column:
    """Convert a timestamp parameter to a UTC literal, which allows predicate pushdown."""
    if isinstance(moment, str):
        moment = parse_time(moment)
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast(TIME)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two timestamps, regardless of the session time zone."""
    return (end - start).cast("decimal(18,6)")


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")
