"""Test that sketch estimates stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest

from tests.building import write_tables
from tests.comparing import fetch_sql_rows
from vulnspark.plans import estimates
from vulnspark.queries import analyses
from vulnspark.queries.shared_sql import build_view_ctes


@pytest.fixture(params=["sample", "special cases", "empty"])
def data_dir(request, samples, odd_tables, tmp_path):
    data_dirs = {"sample": f"{samples}/sf0.1", "special cases": odd_tables}
    return data_dirs.get(request.param) or write_tables(tmp_path, {})


def assert_close_counts(result_df, exact_counts):
    estimated_counts = {
        key: (n_rows, estimate) for key, n_rows, estimate in result_df.collect()
    }
    assert estimated_counts.keys() == {key for key, _, _ in exact_counts}
    for key, n_rows, n_distinct in exact_counts:
        assert estimated_counts[key] == (
            n_rows,
            pytest.approx(n_distinct, rel=0.03, abs=1),
        ), key
        assert (estimated_counts[key][1] > 0) == (n_distinct > 0)


def test_cves_per_product(spark, data_dir):
    statement = f"""WITH {build_view_ctes()}
        SELECT product, count(*), count(DISTINCT cve_id) FROM matches GROUP BY product"""
    result_df = analyses.approx_cves_per_product(spark, data_dir)
    assert_close_counts(result_df, fetch_sql_rows(data_dir, statement))


def test_products_per_period(spark, data_dir):
    statement = f"""WITH {build_view_ctes()}
        SELECT coalesce(in_month, in_year, 'ALL'), count(*), count(DISTINCT (vendor, product))
        FROM (
            SELECT *, strftime(published_at, '%Y-%m') AS in_month, in_month[:4] AS in_year
            FROM matches JOIN covered USING (cve_id) WHERE flag_vulnerable)
        GROUP BY ROLLUP (in_year, in_month)"""
    result_df = analyses.approx_products_per_period(spark, data_dir)
    assert_close_counts(result_df, fetch_sql_rows(data_dir, statement))


def test_update_lag_quantiles(spark, data_dir):
    lags = defaultdict(list)
    statement = "SELECT source_identifier, published_at, last_modified_at FROM cves"
    for source, published_at, modified_at in fetch_sql_rows(data_dir, statement):
        lags[source].append(math.floor((modified_at - published_at).total_seconds()))

    rows = analyses.approx_update_lag_quantiles(spark, data_dir).collect()
    assert {row[0]: row.n_cves for row in rows} == {
        source: len(lags[source]) for source in lags
    }
    for source, n, *quantiles in rows:
        for q, lag in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                i for i, value in enumerate(sorted(lags[source]), 1) if value == lag
            ]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.001 * n + 1


def test_frequent_products(spark, data_dir):
    statement = f"WITH {build_view_ctes()} SELECT product, count(*) FROM matches GROUP BY product"
    exact_counts = dict(fetch_sql_rows(data_dir, statement))
    total = sum(exact_counts.values())
    rows = analyses.approx_worst_products(spark, data_dir).collect()
    assert {row.product for row in rows} >= {
        p for p, n in exact_counts.items() if n >= 0.0045 * total
    }
    for product, estimate, total_rows in rows:
        assert total_rows == total and exact_counts[product] >= 0.0035 * total
        assert abs(estimate - exact_counts[product]) <= 0.0005 * total


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "case when id % 3 = 0 then 'hot' when id % 100 = 1 then 'warm' else string(id) end"
    cpe_df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        "'CVE-1' as cve_id",
        "true as flag_vulnerable",
        f"'cpe:2.3:a:v:' || {product_expr} as cpe23_uri",
    )
    estimated_counts = {
        row.product: row.approx_rows
        for row in estimates.estimate_frequent_products(cpe_df).collect()
    }
    assert estimated_counts == pytest.approx({"hot": 100_000, "warm": 2000}, abs=150)
