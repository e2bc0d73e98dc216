"""Predict the affected product from a CVE's description, for CVEs that list no product.

There are too many products for a classifier with per-class weights, so the model is a lookup table
that maps each word to its most frequently co-occurring product and a reliability weight. The
prediction is a weighted vote over a description's words. Training and inference are joins and
aggregations with one row per description and word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.text import words_of
from vulnspark.learning.folds import assign_fold, is_held_out
from vulnspark.operators.joins import join_skewed
from vulnspark.operators.views import get_affected_products, get_descriptions_by_lang
from vulnspark.sources.scratch import materialize, materialize_all

# A word is dropped as uninformative if its top product's share of its descriptions is below this.
_MIN_RELIABILITY = 0.2


def extract_word_sets(descriptions: DataFrame) -> DataFrame:
    """Return ``cve_id`` and the distinct ``words`` of each English description."""
    words = F.array_distinct(words_of("description")).alias("words")
    return get_descriptions_by_lang(descriptions).select("cve_id", words)


def train(word_sets: DataFrame, cve_products: DataFrame) -> DataFrame:
    """Build the ``word``, ``product``, ``weight`` table from word sets and their CVEs' products."""
    labelled = word_sets.join(
        _select_primary_products(word_sets, cve_products), "cve_id"
    )
    by_word_and_product = labelled.withColumn("word", F.explode("words")).groupBy(
        "word", "product"
    )
    top_product = F.max(F.struct("count", "product"))
    # Smooth the denominator by one so a single co-occurrence does not get full reliability.
    reliability = top_product["count"] / (F.sum("count") + 1)
    is_in_product_name = F.array_contains(words_of("product"), F.col("word"))
    weight = F.pow("reliability", 2) * F.when(is_in_product_name, 2).otherwise(1)
    return (
        by_word_and_product.count()
        .groupBy("word")
        .agg(top_product["product"].alias("product"), reliability.alias("reliability"))
        .filter(F.col("reliability") >= _MIN_RELIABILITY)
        # Decimal sums are order-independent, so identical descriptions get identical suggestions.
        .select("word", "product", weight.cast("decimal(7,6)").alias("weight"))
    )


def suggest_products(word_sets: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``cve_id`` and the ``suggested`` product for word sets with a word in the model."""
    return (
        join_skewed(_explode_words(word_sets), model, "word")
        .groupBy("cve_id", "product")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("cve_id")
        .agg(F.max(F.struct("votes", "product"))["product"].alias("suggested"))
    )


def train_and_suggest(descriptions: DataFrame, cpe: DataFrame) -> DataFrame:
    """Fit on the ``train`` fold and predict for all folds; ``hit`` marks a correct suggestion."""
    word_sets, cve_products = materialize_all(
        extract_word_sets(descriptions), get_affected_products(cpe)
    )
    model = materialize(
        train(word_sets.filter(~is_held_out()), cve_products.filter(~is_held_out()))
    )

    labelled_cves = cve_products.select(
        "cve_id", F.lit(True).alias("placed")
    ).distinct()
    ground_truth = cve_products.toDF("cve_id", "suggested").withColumn(
        "correct", F.lit(True)
    )
    is_hit = F.when(F.col("placed"), F.isnotnull("correct"))
    return (
        word_sets.join(suggest_products(word_sets, model), "cve_id", "left")
        .join(labelled_cves, "cve_id", "left")
        .join(ground_truth, ["cve_id", "suggested"], "left")
        .select(
            "cve_id",
            assign_fold(F.isnotnull("placed"), "unplaced"),
            "suggested",
            is_hit.alias("hit"),
        )
    )


def _select_primary_products(
    word_sets: DataFrame, cve_products: DataFrame
) -> DataFrame:
    """Select each CVE's primary product: the one whose name best matches the description's words.

    Products that only bundle the vulnerable code are not described and would add label noise.
    """
    product_words = cve_products.withColumn(
        "word", F.explode_outer(F.array_distinct(words_of("product")))
    )
    description_words = _explode_words(word_sets).withColumn("found", F.lit(True))
    return (
        join_skewed(product_words, description_words, ["cve_id", "word"], "left")
        .groupBy("cve_id", "product")
        .agg((F.count("found") / (F.count("*") + 1)).alias("fit"))
        .groupBy("cve_id")
        .agg(F.max(F.struct("fit", "product"))["product"].alias("product"))
    )


def _explode_words(word_sets: DataFrame) -> DataFrame:
    return word_sets.select("cve_id", F.explode("words").alias("word"))
