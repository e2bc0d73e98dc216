"""Range-partition the feed into consecutive segments with roughly equal page counts.

A paged load commits one segment at a time. Segments also protect per-CVE window functions from
skew when one CVE accounts for a large share of the feed: the window runs within each segment, and
only one summary row per CVE and segment is carried over to the next segment.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.operators.pages import PAGE_KEY
from vulnspark.session import get_shuffle_partitions

_SAMPLES_PER_SEGMENT = 32
_MAX_WINDOW_SEGMENTS = 10_000


class PageKey(NamedTuple):
    """A page's position in the feed."""

    run_id: int
    start_index: int


def page_sort_key() -> Column:
    """Return a struct that sorts pages in feed order."""
    return F.struct(*PAGE_KEY)


def compute_segment_boundaries(pages: DataFrame, num_segments: int) -> list[PageKey]:
    """Return the sorted start keys of all segments but the first; fewer if there are few pages.

    Boundaries are quantiles of a fixed-size, hash-based sample of keys, so no page body is read.
    """
    keys_by_hash = pages.select(*PAGE_KEY).distinct().orderBy(F.xxhash64(*PAGE_KEY))
    keys = sorted(
        PageKey(*row) for row in keys_by_hash.take(num_segments * _SAMPLES_PER_SEGMENT)
    )
    positions = {len(keys) * i // num_segments for i in range(num_segments)} - {0}
    return [keys[position] for position in sorted(positions)]


def filter_page_range(
    pages: DataFrame, start: PageKey | None, end: PageKey | None
) -> DataFrame:
    """Filter pages to the range ``[start, end)``; ``None`` leaves that side unbounded."""
    run_id, start_index = map(F.col, PAGE_KEY)
    if start:
        within_run = (run_id == start.run_id) & (start_index >= start.start_index)
        pages = pages.filter((run_id > start.run_id) | within_run)
    if end:
        within_run = (run_id == end.run_id) & (start_index < end.start_index)
        pages = pages.filter((run_id < end.run_id) | within_run)
    return pages


def with_segment(pages: DataFrame) -> DataFrame:
    """Add a ``segment`` number that increases in feed order, at most one per shuffle partition."""
    boundaries = compute_segment_boundaries(
        pages, min(get_shuffle_partitions(pages.sparkSession), _MAX_WINDOW_SEGMENTS)
    )
    boundaries_json = F.lit(json.dumps([boundary._asdict() for boundary in boundaries]))
    boundaries_array = F.from_json(
        boundaries_json, "array<struct<run_id: bigint, start_index: bigint>>"
    )
    preceding_boundaries = F.filter(
        boundaries_array, lambda boundary: boundary <= page_sort_key()
    )
    return pages.withColumn("segment", F.size(preceding_boundaries))
