"""Quality rules: does a document look like prose of its language?

Two histograms of each text, one of character classes and one of common words, are compared with
a language's reference by Jensen-Shannon distance. Everything is built from SQL functions, and
judging needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.llm.frames import (
    WORD_CHARACTER,
    typed_literal,
    bind_once,
    restore_with_results,
    split_words,
    isolate_columns,
)

# Small or uncased letters, capitals, digits and sentence punctuation. A histogram has white space
# before them and all remaining characters after them.
CHARACTER_CLASSES = (
    r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}¿、。，]""",
)
SYMBOL_PATTERN = r"[#*$%&|<>]"

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

_N_CLASSES = len(CHARACTER_CLASSES) + 2
# Common words stand for a language's function words, which are short, not for its topics.
_MAX_FUNCTION_WORD_CHARS = 6
# A text may exceed a limit by so many times the divergence that chance gives one of its length.
_NOISE_ALLOWANCE = 3
_REFERENCES_TYPE = """array<struct<
    lang: string, words: array<string>, class_shares: array<double>, word_shares: array<double>>>"""


@dataclass(frozen=True)
class LanguageReference:
    """A language's typical histograms. The last word share is that of all words not listed."""

    lang: str
    words: tuple[str, ...]
    class_shares: tuple[float, ...]
    word_shares: tuple[float, ...]


def learn_references(
    docs: DataFrame,
    n_common: int = 16,
    min_words: int = 50,
    min_documents: int = 10,
    max_languages: int = 256,
) -> list[LanguageReference]:
    """A reference for each ``lang``, from all its documents of at least ``min_words`` words.

    The common words are the short words found in the most documents. Each share is the median
    over the documents, so junk and copies do not bend it while they are under half of a language.
    Null is no language. One with fewer than ``min_documents`` that share a word, or outside the
    ``max_languages`` largest, gets no reference of its own.
    """
    work = isolate_columns(docs, "lang", "text").filter(F.col("lang").isNotNull())
    texts = work.select(
        F.col("lang").cast("string").alias("lang"),
        F.length("text").alias("n_chars"),
        F.explode(F.array(split_words("text"))).alias("words"),
    ).filter(F.size("words") >= max(min_words, 1))
    common = _find_common_words(texts, n_common, min_documents, max_languages)
    if not common:
        return []

    own_words = typed_literal(common, "map<string, array<string>>")[F.col("lang")]
    shares = texts.filter(F.col("lang").isin(list(common))).select(
        "lang",
        _class_shares(F.col("n_chars"), F.concat_ws("", "words")).alias("classes"),
        _word_shares(F.col("words"), own_words, set().union(*common.values())).alias(
            "common"
        ),
    )
    # Rounded shares leave the exact median at most 10,001 values to count per language.
    bins = [F.col("classes")[i] for i in range(_N_CLASSES)]
    bins += [F.get("common", i) for i in range(n_common + 1)]
    medians = shares.groupBy("lang").agg(
        F.array(*(F.median(F.rint(x * 10_000)) for x in bins))
    )
    return [
        LanguageReference(
            lang,
            tuple(common[lang]),
            _normalize(values[:_N_CLASSES]),
            _normalize(values[_N_CLASSES:][: len(common[lang]) + 1]),
        )
        for lang, values in sorted(medians.collect())
    ]


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    max_class_distance: float = 0.3,
    max_word_distance: float = 0.2,
    min_chars: int = 200,
    min_words: int = 50,
) -> DataFrame:
    """Judge documents with ``text`` and ``lang``, by default against references learnt from them.

    Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (``SYMBOL``);
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside five-word windows whose 64-bit hash occurs more than once;
    - ``base_failed``: there are fewer than ten words, or more than a fifth are repeat words;
    - ``reference_lang``, ``class_distance`` and ``word_distance``: the distances, from 0 to 1, to
      the reference of the document's language. The nearest reference stands in if ``lang`` is
      null, has no reference or does not fit the words, so a wrong label rejects nothing;
    - ``kept``: it has not failed and both distances are within their limits, which are widened
      for the sampling noise of short texts.

    A distance is null, and rejects nothing, if the text is shorter than ``min_chars`` or
    ``min_words`` or there are no references. Null and empty texts count zero and fail. Every row
    is judged on its own and on its whole text.
    """
    references = learn_references(docs) if references is None else references
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    n_words = F.col("n_words")
    without_symbols = F.regexp_replace(text, f"{SYMBOL_PATTERN}+", "")
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length("unspaced"),
        "n_symbols": F.octet_length(text) - F.octet_length(without_symbols),
        "n_dup_lines": _count_repeated_lines(text),
        "n_repeat_words": _count_repeated_words(
            F.col("windows"), F.col("sorted_windows")
        ),
    }
    nearest = F.col("nearest")
    n_word_bins = max(
        (len(reference.word_shares) for reference in references), default=1
    )
    classes_differ = partial(
        _exceeds_limit, limit=max_class_distance, n_bins=_N_CLASSES
    )
    words_differ = partial(_exceeds_limit, limit=max_word_distance, n_bins=n_word_bins)
    diverges = classes_differ(F.col("class_distance")) | words_differ(
        F.col("word_distance")
    )
    verdicts = {
        "base_failed": (n_words < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words),
        "reference_lang": nearest["lang"],
        "class_distance": F.when(F.col("n_chars") >= min_chars, nearest["classes"]),
        "word_distance": F.when(n_words >= min_words, nearest["words"]),
    }
    work = (
        isolate_columns(docs, "text", "lang")
        .withColumns({"words": split_words(text), "n_chars": F.length(text)})
        .withColumns(
            {"unspaced": F.concat_ws("", words), "windows": _window_hashes(words)}
        )
        .withColumn("sorted_windows", F.when(has_repeats, F.sort_array("windows")))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn(
            "nearest", F.when(n_words > 0, _match_reference(references, words_differ))
        )
        .withColumns(verdicts)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(diverges, F.lit(False)))
    )
    failed, *details = verdicts
    return restore_with_results(docs, work, *counts, failed, "kept", *details)


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """The distance of two arrays of shares: 0 if they are equal, 1 if they have no common bin."""

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(first, second, lambda p, q: (term(p, q) + term(q, p)) / 2)
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)))


def _find_common_words(
    texts: DataFrame, n_common: int, min_documents: int, max_languages: int
) -> dict[str, list[str]]:
    by_spread = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    languages = (
        texts.select("lang", F.explode(F.array_distinct("words")).alias("word"))
        .filter(F.length("word") <= _MAX_FUNCTION_WORD_CHARS)
        .groupBy("lang", "word")
        .count()
        .filter(F.col("count") >= min_documents)
        .withColumn("place", F.row_number().over(by_spread))
        .filter(F.col("place") <= n_common)
        .groupBy("lang")
        .agg(F.max("count").alias("spread"), F.collect_list("word").alias("words"))
    )
    largest = languages.orderBy(F.desc("spread"), "lang").limit(max_languages)
    return {row.lang: sorted(row.words) for row in largest.collect()}


def _normalize(amounts: Sequence[float]) -> tuple[float, ...]:
    total = sum(amounts)
    return tuple(amount / total if total else 1 / len(amounts) for amount in amounts)


def _class_shares(n_chars: Column, unspaced: Column) -> Column:
    def counts(before: Column, rest: Column, classes: Sequence[str]) -> Column:
        """Each class is counted by removing it, which leaves the next one less to read."""
        removed = before - F.length(rest)
        if not classes:
            return F.array(removed, F.length(rest))
        shorter = F.regexp_replace(rest, f"{classes[0]}+", "")
        later = bind_once(
            shorter, lambda left: counts(F.length(rest), left, classes[1:])
        )
        return F.array_prepend(later, removed)

    histogram = bind_once(
        unspaced, lambda rest: counts(n_chars, rest, CHARACTER_CLASSES)
    )
    return F.transform(histogram, lambda count: count / n_chars)


def _word_shares(words: Column, common: Column, of_any_language: set[str]) -> Column:
    def shares(hits: Column) -> Column:
        counts = F.transform(
            common, lambda word: F.size(hits) - F.size(F.array_remove(hits, word))
        )
        return F.transform(
            bind_once(counts, with_rest), lambda count: count / F.size(words)
        )

    def with_rest(counts: Column) -> Column:
        return F.array_append(
            counts, F.aggregate(counts, F.size(words), lambda rest, n: rest - n)
        )

    return bind_once(
        F.filter(words, lambda word: word.isin(sorted(of_any_language))), shares
    )


def _match_reference(
    references: Sequence[LanguageReference], words_differ: Callable[[Column], Column]
) -> Column:
    """The ``lang`` that a document is measured against, and its two distances from it."""
    known = typed_literal(
        [asdict(reference) for reference in references], _REFERENCES_TYPE
    )
    own = F.filter(
        known, lambda reference: reference["lang"] == F.col("lang").cast("string")
    )
    common = {word for reference in references for word in reference.words}

    def compare(classes: Column, reference: Column) -> Column:
        words = _word_shares(F.col("words"), reference["words"], common)
        return F.struct(
            jensen_shannon_distance(words, reference["word_shares"]).alias("words"),
            jensen_shannon_distance(classes, reference["class_shares"]).alias(
                "classes"
            ),
            reference["lang"].alias("lang"),
        )

    def choose(classes: Column) -> Column:
        def widen(best: Column, choices: Column) -> Column:
            nearest = F.array_min(
                F.transform(choices, lambda other: compare(classes, other))
            )
            return F.when(~words_differ(best["words"]), best).otherwise(nearest)

        none_yet = F.lit(None).cast(
            "struct<words: double, classes: double, lang: string>"
        )
        return F.aggregate(F.array(own, known), none_yet, widen)

    return bind_once(_class_shares(F.col("n_chars"), F.col("unspaced")), choose)


def _exceeds_limit(distance: Column, limit: float, n_bins: int) -> Column:
    """Whether a distance is over its limit by more than drawing so few words explains."""
    chance_divergence = F.try_divide(F.lit((n_bins - 1) / (8 * math.log(2))), "n_words")
    return F.pow(distance, 2) > limit**2 + _NOISE_ALLOWANCE * chance_divergence


def _count_repeated_lines(text: Column) -> Column:
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return bind_once(
        worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _window_hashes(words: Column) -> Column:
    """A hash of each five words in a row: their own hashes, shifted by their place and XORed."""

    def joined(heads: Column, tails: Column, head_words: int) -> Column:
        later = F.slice(tails, head_words + 1, F.size(tails))
        return F.zip_with(
            heads, later, lambda a, b: a.bitwiseXOR(F.shiftleft(b, head_words))
        )

    def fives(ones: Column) -> Column:
        fours = bind_once(joined(ones, ones, 1), lambda twos: joined(twos, twos, 2))
        n_windows = F.greatest(F.size(ones) - REPEAT_WINDOW + 1, F.lit(0))
        return F.slice(joined(fours, ones, 4), 1, n_windows)

    return bind_once(F.transform(words, lambda word: F.xxhash64(word)), fives)


def _count_repeated_words(windows: Column, sorted_windows: Column) -> Column:
    """How many words the repeated windows cover. ``sorted_windows`` is null if there are none."""
    repeated = F.filter(
        sorted_windows, lambda window, at: window == F.get(sorted_windows, at + 1)
    )

    def state(singles_passed: Column, uncovered: Column, covered: Column) -> Column:
        return F.struct(
            singles_passed.alias("at"), uncovered.alias("new"), covered.alias("total")
        )

    def walk(singles: Column) -> Column:
        """The unrepeated windows keep their order, so any but the next of them is repeated."""

        def step(so_far: Column, window: Column) -> Column:
            at = so_far["at"]
            new = so_far["new"]
            total = so_far["total"]
            is_single = window == F.get(singles, at)
            covering = state(at, F.lit(1), total + F.least(new, F.lit(REPEAT_WINDOW)))
            return F.when(is_single, state(at + 1, new + 1, total)).otherwise(covering)

        return F.aggregate(
            windows, state(F.lit(0), F.lit(REPEAT_WINDOW), F.lit(0)), step
        )["total"]

    covered = bind_once(F.array_except(windows, repeated), walk)
    return F.when(sorted_windows.isNotNull(), covered).otherwise(0)
