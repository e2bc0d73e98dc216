"""Helpers for comparing Spark results with reference SQL results."""

import math
from collections import Counter

import duckdb

from vulnspark.sources.inputs import SCHEMAS


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir, query):
    """Run a DuckDB query and return its rows as tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.num_fields or actual_field.type == expected_field.type
        ), actual_field.name

    float_columns = [field.name for field in actual.schema if field.type == "double"]

    def split_floats(table):
        rows = table.to_pylist()
        floats = [[row.pop(name) for name in float_columns] for row in rows]
        return sorted(zip(map(repr, rows), floats), key=lambda pair: pair[0])

    actual_rows = split_floats(actual)
    expected_rows = split_floats(expected)
    actual_counts, expected_counts = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus {extra[:3]}, lacking {missing[:3]}"
    for (row, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        assert all(map(_is_close, actual_floats, expected_floats)), (
            row,
            actual_floats,
            expected_floats,
        )


def _is_close(ours, theirs):
    if ours is None or theirs is None:
        return ours is theirs
    return math.isclose(ours, theirs, rel_tol=1e-9)
