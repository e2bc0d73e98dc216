"""Test streaming jobs with different arrival orders and with a batch retried after a crash."""

from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from vulnspark.queries import get_all_queries, get_sql_statements, streams
from vulnspark.sources.inputs import read_tables
from vulnspark.streaming import replay, runner, state
from vulnspark.streaming.lookups import LookupService
from vulnspark.streaming.orphans import OrphanBuffer

STREAMING_QUERIES = [name for name in get_all_queries() if name.startswith("stream_")]


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail the second micro-batch once, after its writes finish but before Spark commits it."""
    call_counter = count(1)
    crashes = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if next(call_counter) == 2:
                raise OSError("crashed for the test")

        return original_foreach_batch(writer, process_then_crash)

    def start_with_retry(*args, **kwargs):
        query = runner.start(*args, **kwargs)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            crashes.append(str(error))
            return runner.start(*args, **kwargs)
        return query

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(replay, "start", start_with_retry)
    yield
    assert len(crashes) == 1 and "crashed for the test" in crashes[0]


@pytest.mark.usefixtures("crash_after_second_batch")
@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_result_matches_sql_after_reordering_and_crash(
    spark, odd_tables, name, monkeypatch
):
    monkeypatch.setattr(
        streams, "replay", partial(replay.replay, deliveries=2, seed=11)
    )
    monkeypatch.setattr(state, "ROWS_PER_PART", 10)
    result = get_all_queries()[name](spark, odd_tables)
    assert_tables_equal(
        result.toArrow(), run_sql(odd_tables, get_sql_statements()[name])
    )


def test_each_lookup_is_answered_exactly_once(spark, odd_tables, tmp_path):
    requests, cves = read_tables(spark, odd_tables, "api_requests", "cves")
    service = LookupService(cves, str(tmp_path))
    replay.replay(service.job, requests, state_partitions=2)
    assert collect_sorted_rows(service.answers.read(), "request_id", "found") == [
        (n, n < 3) for n in range(8)
    ]


def test_orphan_cpe_matches_are_buffered_until_parent_arrives(spark, samples, tmp_path):
    table_names = ("staged_cpe", "staged_cves", "cves")
    matches, headers, cves = read_tables(spark, f"{samples}/sf0.01", *table_names)
    orphan_buffer = OrphanBuffer(cves, str(tmp_path))
    replay.replay(orphan_buffer.job, matches, headers, state_partitions=2)

    released = orphan_buffer.released.read_with_batch().filter(
        "state = 'staged_parent'"
    )
    for batch_id in range(3):
        known_parents = orphan_buffer.headers.read(before=batch_id + 1)
        assert (
            released.filter(f"batch = {batch_id}")
            .join(known_parents, "cve_id", "left_anti")
            .isEmpty()
        )
    buffered = spark.read.parquet(f"{tmp_path}/waiting/batch=1")
    assert not released.join(buffered, "seq").isEmpty()
