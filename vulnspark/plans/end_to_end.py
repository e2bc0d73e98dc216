"""Entry point for running the pipeline end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vulnspark.plans.load import load_with_quarantine
from vulnspark.plans.reports import build_all_reports
from vulnspark.sources.store import Store


def run_pipeline(pages: DataFrame, location: str, shards: int) -> dict[str, DataFrame]:
    """Create a store, load the pages while quarantining bad data, and build the five reports."""
    store = Store.create(pages.sparkSession, location, shards)
    load_with_quarantine(store, pages)
    return build_all_reports(store.table)
