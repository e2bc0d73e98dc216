"""Referential integrity between the streams of staged CPE matches and staged CVEs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vulnspark.functions.rules import breaks_a_rule
from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.session import cached, run_concurrently
from vulnspark.streaming.batches import concerning, foreach_deduplicated_batch
from vulnspark.streaming.outputs import BatchTable
from vulnspark.streaming.state import MergedTable, Snapshot
from vulnspark.tables import CPE, CVES


class OrphanBuffer:
    """Buffers each valid CPE match until its parent CVE is stored or has a valid staged row.

    Waiting rows are kept in a table rather than in per-key state, which would skew all rows of a
    CVE into one task. Each batch carries forward only the waiting rows and one header per CVE, so
    released and duplicate rows are never reread.
    """

    _ROW = """
        seq bigint, staged_at timestamp_ntz, cve_id string, match_criteria_id string,
        flag_vulnerable boolean, cpe23_uri string, state string
    """
    _HEADER = "cve_id string, header_staged_at timestamp_ntz"

    def __init__(self, cves: DataFrame, folder: str):
        self._spark = cves.sparkSession
        self._stored = Snapshot(
            cves.selectExpr("id AS cve_id"), "cve_id", f"{folder}/stored"
        )
        self.headers = MergedTable(
            self._spark, f"{folder}/headers", self._HEADER, _get_earliest_headers
        )
        # Alternate between two partitions so a retried batch can still read the previous buffer.
        self._waiting = BatchTable(self._spark, f"{folder}/waiting", self._ROW)
        self.released = BatchTable(self._spark, f"{folder}/released", self._ROW)

    def job(self, staged_cpe: DataFrame, staged_cves: DataFrame) -> DataStreamWriter:
        """Return a writer that releases each match once it and its CVE arrive, in either order."""
        matches_df = staged_cpe.filter(~breaks_a_rule(CPE))
        headers_df = staged_cves.filter(~breaks_a_rule(CVES)).selectExpr(
            "id as cve_id", "staged_at as header_staged_at"
        )
        return foreach_deduplicated_batch(
            union_all([matches_df, headers_df]), self._route
        )

    def result(self) -> DataFrame:
        """Return all matches so far with their ``state`` and the time they first had a parent.

        ``released_at`` is computed on read because a late-arriving header can make it earlier.
        """
        earliest_headers_df = _get_earliest_headers(self.headers.read())
        waiting_df = join_skewed(
            self._waiting.read().distinct(), earliest_headers_df, "cve_id", "left_anti"
        )
        released_at = F.when(
            F.col("state") == "stored_parent", F.col("staged_at")
        ).otherwise(F.greatest("staged_at", "header_staged_at"))
        released_df = join_skewed(
            self.released.read(), earliest_headers_df, "cve_id", "left"
        )
        matches_df = union_all(
            [released_df.withColumn("released_at", released_at), waiting_df]
        )
        return matches_df.select(
            "seq", "cve_id", "match_criteria_id", "state", "released_at"
        )

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        headers_df = _get_earliest_headers(batch_df)
        self.headers.add(headers_df, batch_id)
        match_dfs = [self._judge(batch_df.filter(F.isnotnull("seq")), batch_id)]
        if batch_id:
            buffered_df = self._waiting.read_batch((batch_id - 1) % 2).drop("state")
            parents_df = headers_df.selectExpr("cve_id", "'staged_parent' AS state")
            match_dfs.append(join_skewed(buffered_df, parents_df, "cve_id", "left"))
        with cached(union_all(match_dfs).fillna({"state": "waiting"})) as classified_df:
            write_released = partial(
                self.released.write,
                classified_df.filter("state != 'waiting'"),
                batch_id,
            )
            write_waiting = partial(
                self._waiting.write,
                classified_df.filter("state = 'waiting'"),
                batch_id % 2,
            )
            run_concurrently(self._spark, [write_released, write_waiting])

    def _judge(self, matches_df: DataFrame, batch_id: int) -> DataFrame:
        """Add a ``state`` column to a batch's matches, null for those with no parent CVE yet."""
        stored_df = self._stored.concerning(matches_df).withColumn(
            "is_stored", F.lit(True)
        )
        staged_df = concerning(self.headers.read(before=batch_id + 1), matches_df)
        state = F.when(F.bool_or("is_stored"), "stored_parent").otherwise(
            "staged_parent"
        )
        parents_df = (
            union_all([stored_df, staged_df])
            .groupBy("cve_id")
            .agg(state.alias("state"))
        )
        return join_skewed(
            matches_df.drop("header_staged_at"), parents_df, "cve_id", "left"
        )


def _get_earliest_headers(rows: DataFrame) -> DataFrame:
    headers_by_cve = rows.filter(F.isnotnull("header_staged_at")).groupBy("cve_id")
    return headers_by_cve.agg(F.min("header_staged_at").alias("header_staged_at"))
