"""Approximate aggregations with mergeable sketches, for when exact ones would shuffle every row."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.conversions import truncate_to_month, seconds_between
from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.operators.views import (
    DEFAULT_CUTOFF,
    get_product_matches,
    filter_published_before,
    get_vulnerable_matches,
)

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB, far less for small sets.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def estimate_cves_per_product(cpe: DataFrame) -> DataFrame:
    """Return the exact match count and approximate distinct CVE count per product."""
    estimate = F.hll_sketch_estimate(_build_distinct_sketch(F.xxhash64("cve_id")))
    n_rows = F.count("*")
    products = get_product_matches(cpe).groupBy("product")
    return products.agg(
        n_rows.alias("n_rows"), F.least(estimate, n_rows).alias("approx_cves")
    )


def build_monthly_product_sketches(
    cves: DataFrame, cpe: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the vulnerable match count and an HLL sketch of products per publication month."""
    month = truncate_to_month(F.col("published_at")).alias("month_start")
    matches = get_vulnerable_matches(cpe).select(
        "cve_id", F.xxhash64("vendor", "product").alias("item")
    )
    return (
        join_skewed(
            matches,
            filter_published_before(cves, cutoff).select("cve_id", month),
            "cve_id",
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("n_rows"),
            _build_distinct_sketch(F.col("item")).alias("sketch"),
        )
    )


def estimate_products_per_period(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate the distinct affected products per month, per year and overall (``ALL``)."""
    date_str = F.col("month_start").cast("string")
    periods = F.array(date_str.substr(1, 7), date_str.substr(1, 4), F.lit("ALL"))
    # Emit the total row even when the input is empty.
    total = monthly_sketches.sparkSession.sql("SELECT 'ALL' AS period, 0 AS n_rows")
    return (
        union_all([monthly_sketches.withColumn("period", F.explode(periods)), total])
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_products"),
        )
    )


def estimate_update_lag_quantiles(
    cves: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-source percentiles of the whole seconds from publication to last modification."""
    lag = F.floor(
        seconds_between(F.col("published_at"), F.col("last_modified_at"))
    ).cast("bigint")
    fractions = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(lag, fractions, _QUANTILE_ACCURACY)
    return cves.groupBy("source_identifier").agg(
        F.count("*").alias("n_cves"),
        *(
            quantiles[i].alias(f"p{percent}_seconds")
            for i, percent in enumerate(percents)
        ),
    )


def estimate_frequent_products(
    cpe: DataFrame, share: float = 0.004, error: float = 0.0005
) -> DataFrame:
    """Find products with at least about ``share`` of all matches, using a frequent-items sketch.

    Each count is off by at most ``error`` times the number of matches, and memory usage depends
    only on ``error``.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    max_items_tracked = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (share - error))
    accumulate = F.expr(f"approx_top_k_accumulate(product, {max_items_tracked})").alias(
        "sketch"
    )
    combine = F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
        "sketch"
    )
    # Group by a constant so that an empty table, which has no sketch to combine, yields no row.
    return (
        get_product_matches(cpe)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(accumulate, F.count("*").alias("n_rows"))
        .groupBy(F.lit(True))
        .agg(combine, F.sum("n_rows").alias("total_rows"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .toDF("product", "approx_rows", "total_rows")
        .filter(F.col("approx_rows") >= share * F.col("total_rows"))
    )


def _build_distinct_sketch(item_hash: Column) -> Column:
    """Build an HLL sketch. Items must be hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(item_hash, _HLL_LG_CONFIG_K)
