"""Discover recurring weakness types by mining phrases from full CVE descriptions.

A general topic model would be dominated by boilerplate about attackers, products and patches.
Weakness names stand out because a source uses them in similar contexts, so those contexts are
bootstrapped from the texts: a context that follows seed nouns such as "injection" or "overflow"
unusually often also raises the score of the other phrases it follows. TF-IDF breaks ties and ranks
phrases in texts with no seed nouns. Based on Riloff and Jones, "Learning dictionaries for
information extraction" (1999).
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.operators.joins import join_skewed
from vulnspark.operators.ranking import top_k
from vulnspark.operators.views import get_descriptions_by_lang
from vulnspark.sources.scratch import materialize, materialize_with_metrics

OTHER_TOPIC = "other"
_NUM_FALLBACK_TOPICS = 5

# Common head nouns of weakness names. They seed context scoring and do not restrict the topics.
SEED_NOUNS = (
    "injection overflow scripting traversal forgery corruption dereference".split()
)
# Domain stop words that signal a weakness without identifying its type.
_CUE_WORDS = (
    """vulnerability vulnerabilities vulnerable weakness issue flaw attack attacks found
    discovered exists allows contains suffers affected""".split()
)
_LINKING_WORDS = ("of", "after", "by")
_TOKEN_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}_-]*|[.,;:!?()\n]"
# Pseudo-count of non-seed occurrences added to each context, so rare contexts carry little weight.
_SMOOTHING_COUNT = 5


def extract_phrases(texts: DataFrame) -> DataFrame:
    """Return the distinct candidate ``phrase`` and ``wording`` pairs of each description.

    Every content word ends a phrase, which includes the preceding content word if it is adjacent
    ("heap overrun") or joined by a linking word ("use after free"). ``wording`` is the phrase's
    right context: the next two tokens.
    """
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), "via", *_CUE_WORDS]

    def is_content_word(token: Column) -> Column:
        return (token >= "a") & (F.length(token) > 1) & ~token.isin(stop_words)

    def sliding_windows(tokens: Column) -> Column:
        return F.transform(tokens, lambda _, i: F.slice(tokens, i + 1, 5))

    padded = F.concat(F.lit(".."), F.lower("description"), F.lit(".."))
    tokens = F.array(F.regexp_extract_all(padded, F.lit(_TOKEN_PATTERN), 0))
    first, prev, word, *right_context = (F.get("window", i) for i in range(5))
    phrase = (
        F.when(is_content_word(prev), F.concat_ws(" ", prev, word))
        .when(
            is_content_word(first) & prev.isin(*_LINKING_WORDS),
            F.concat_ws(" ", first, prev, word),
        )
        .otherwise(word)
    )
    return (
        texts.select(
            "cve_id", F.explode(F.transform(tokens, sliding_windows)[0]).alias("window")
        )
        .filter(is_content_word(word))
        .select(
            "cve_id",
            phrase.alias("phrase"),
            F.concat_ws(" ", *right_context).alias("wording"),
        )
        .distinct()
    )


def score_phrases(phrases: DataFrame, n_texts: int) -> DataFrame:
    """Compute a ``weight`` per phrase and context for recurring phrases with seed-like contexts."""
    is_seed = F.substring_index("phrase", " ", -1).isin(SEED_NOUNS)
    n_uses = F.sum("count")
    n_seed_uses = F.sum(F.when(is_seed, F.col("count")).otherwise(0))
    pair_counts, metrics = materialize_with_metrics(
        phrases.groupBy("phrase", "wording").count(),
        seed_rate=n_seed_uses / (n_uses + _SMOOTHING_COUNT),
    )
    seed_rates = pair_counts.groupBy("wording").agg(
        (n_seed_uses / (n_uses + _SMOOTHING_COUNT)).alias("seed_rate")
    )
    pair_stats = materialize(join_skewed(pair_counts, seed_rates, "wording"))
    mean_rate = F.sum(F.col("seed_rate") * F.col("count")) / n_uses
    candidates = (
        pair_stats.groupBy("phrase")
        .agg(
            n_uses.alias("n_uses"),
            F.when(is_seed, 1.0).otherwise(mean_rate).alias("usual_rate"),
        )
        .filter(
            (F.col("n_uses") > 1)
            & (F.col("usual_rate") >= (metrics["seed_rate"] or 0.0) / 2)
        )
    )
    tf_idf = F.log1p("n_uses") * F.log1p(n_texts / F.col("n_uses"))
    weight = (F.col("usual_rate") + F.col("seed_rate") + 1e-6) * tf_idf
    return join_skewed(pair_stats, candidates, "phrase").select(
        "phrase", "wording", weight.alias("weight")
    )


def select_top_phrase(scored: DataFrame) -> DataFrame:
    """Return the highest-weighted phrase for each ``cve_id`` as ``topic``."""
    best = F.min(F.struct(-F.col("weight"), "phrase"))
    return scored.groupBy("cve_id").agg(best["phrase"].alias("topic"))


def score_fallback_phrases(phrases: DataFrame, assignments: DataFrame) -> DataFrame:
    """Score the phrases of CVEs without a topic by how specific they are to those CVEs."""
    unassigned = (
        phrases.join(assignments, "cve_id", "left_anti")
        .select("cve_id", "phrase")
        .distinct()
    )
    unassigned = materialize(unassigned)
    weights = (
        unassigned.groupBy("phrase")
        .agg(F.count("*").alias("n_here"))
        .join(phrases.groupBy("phrase").count(), "phrase")
        .selectExpr("phrase", "n_here / count * n_here AS weight")
    )
    label = F.format_string(f"{OTHER_TOPIC} (%s)", "phrase")
    return join_skewed(unassigned, weights, "phrase").withColumn("phrase", label)


def assign_topics(scored: DataFrame, n_topics: int) -> DataFrame:
    """Assign each CVE its best ``topic`` among the phrases that rank first in the most CVEs."""
    scored = materialize(scored)
    topic_counts = (
        select_top_phrase(scored).groupBy("topic").count().filter("count > 1")
    )
    topics = top_k(topic_counts, n_topics, "count", "topic").selectExpr(
        "topic AS phrase"
    )
    # Safe to broadcast: there are at most ``n_topics`` rows.
    return materialize(select_top_phrase(scored.join(F.broadcast(topics), "phrase")))


def discover_cve_topics(
    cves: DataFrame, descriptions: DataFrame, n_topics: int = 50
) -> DataFrame:
    """Return ``cve_id``, ``published_year`` and ``topic`` for CVEs with an English description.

    Up to ``n_topics`` weakness types are discovered and matched anywhere in a description. CVEs
    with no match get a fallback topic based on their text, such as ``other (withdrawn)``, or
    default to ``other``.
    """
    texts = get_descriptions_by_lang(descriptions)
    phrases = materialize(extract_phrases(texts))
    weights = score_phrases(phrases, texts.count())
    primary = assign_topics(
        join_skewed(phrases, weights, ["phrase", "wording"]), n_topics
    )
    assignments = primary.union(
        assign_topics(score_fallback_phrases(phrases, primary), _NUM_FALLBACK_TOPICS)
    )
    years = cves.select(
        F.col("id").alias("cve_id"), F.year("published_at").alias("published_year")
    )
    cves_with_text = years.join(texts, "cve_id", "left_semi")
    return cves_with_text.join(assignments, "cve_id", "left").fillna(
        {"topic": OTHER_TOPIC}
    )


def compute_yearly_shares(assignments: DataFrame) -> DataFrame:
    """Count CVEs per publication year and topic, and compute their ``share`` of the year."""
    counts = assignments.groupBy("published_year", "topic").agg(
        F.count("*").alias("n_cves")
    )
    year_total = F.sum("n_cves").over(Window.partitionBy("published_year"))
    return counts.withColumn("share", F.col("n_cves") / year_total)


def with_yearly_shares(assignments: DataFrame) -> DataFrame:
    """Join each CVE to the ``compute_yearly_shares`` row for its topic and publication year."""
    assignments = materialize(assignments)
    joined = join_skewed(
        assignments, compute_yearly_shares(assignments), ["published_year", "topic"]
    )
    return joined.select(*assignments.columns, "n_cves", "share")
