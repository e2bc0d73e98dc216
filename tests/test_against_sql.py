"""Test that every query with a reference SQL statement returns exactly the same result."""

import pytest

from tests.comparing import assert_tables_equal, get_physical_plan, run_sql
from vulnspark.queries import get_all_queries, get_sql_statements
from vulnspark.sources import store

QUERIES = get_all_queries()
STATEMENTS = get_sql_statements()


def assert_query_matches_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_tables_equal(result_df.toArrow(), expected)
    return result_df


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, samples, name, written_plans):
    plan = get_physical_plan(
        assert_query_matches_sql(spark, f"{samples}/sf0.01", name)
    ) + "".join(written_plans)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_multiple_shards(
    spark, odd_tables, name, monkeypatch
):
    monkeypatch.setattr(store, "SHARD_BYTES", 4000)
    assert_query_matches_sql(spark, odd_tables, name)
