"""Streaming job that resolves CVE lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from vulnspark.plans.lookups import (
    resolve_lookups,
    filter_lookup_requests,
    rank_daily_lookups,
)
from vulnspark.streaming.batches import foreach_deduplicated_batch
from vulnspark.streaming.outputs import BatchTable
from vulnspark.streaming.state import Snapshot


class LookupService:
    """Resolves each lookup once against the stored CVE headers and tracks the requested CVEs."""

    _SCHEMA = """
        request_id bigint, requested_at timestamp_ntz, cve_id string, found boolean,
        published_at timestamp_ntz, last_modified_at timestamp_ntz, source_identifier string,
        vuln_status string
    """

    def __init__(self, cves: DataFrame, folder: str):
        self._cves = Snapshot(cves, "id", f"{folder}/_stored")
        self.answers = BatchTable(cves.sparkSession, folder, self._SCHEMA)

    def job(self, requests: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a response for each lookup not yet resolved."""
        return foreach_deduplicated_batch(
            filter_lookup_requests(requests), self._append
        )

    def result(self) -> DataFrame:
        """Return the most requested CVEs per day so far."""
        return rank_daily_lookups(self.answers.read())

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self.answers.write(
            resolve_lookups(batch_df, self._cves.concerning(batch_df)), batch_id
        )
