"""A trigram inverted index and the Boolean queries that prefilter it for regular expressions.

Based on Cox, "Regular expression matching with a trigram index" (2012). A query is a set of
clauses; a text can match only if it contains all trigrams of at least one clause, ignoring case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.llm.frames import typed_literal, document_key, bind_once, isolate_columns

TrigramQuery = frozenset[frozenset[str]]
MATCH_ALL: TrigramQuery = frozenset({frozenset()})

# Queries that exceed these limits are relaxed, which adds false positives but never drops a match.
_MAX_EXACT_STRINGS = 16
_MAX_CLAUSES = 64
_MAX_UNROLLED_REPEATS = 8

_CHUNK_BYTES = 1024
# Python and Java differ on nested and intersected character classes and on the u and x flags.
_JAVA_ONLY_SYNTAX = re.compile(r"(?<!\\)\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-zA-Z-]*[ux]")


def build_index(docs: DataFrame) -> DataFrame:
    """Build the postings: one row per ``trigram`` (three bytes of lowercased text) and ``doc_key``.

    Persist the index sorted by trigram to reuse it across searches. Querying it directly is much
    cheaper, because Spark filters out the trigrams that no query uses before the shuffle.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(_CHUNK_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, _CHUNK_BYTES + 2)
        )

    # Cast to binary because bytes, unlike characters, can be indexed in constant time.
    lowercase_bytes = F.lower("text").cast("binary")
    return (
        isolate_columns(docs, "doc_id", "text")
        .withColumn("doc_key", document_key())
        .select(
            "doc_key",
            F.explode(bind_once(lowercase_bytes, split_into_chunks)).alias("piece"),
        )
        .filter(F.length("piece") >= 3)
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("piece") - 2)))
        .select(
            F.substring("piece", F.col("start"), 3).cast("string").alias("trigram"),
            "doc_key",
        )
        .distinct()
    )


def candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``doc_key`` that satisfies any query, with the ``names`` of those queries.

    A clause's posting lists are intersected by counting the matching trigrams per document. The
    work is partitioned by document, so a trigram that occurs in every text is not a hot key.
    """
    if MATCH_ALL in queries.values():
        raise ValueError("a query without mandatory trigrams needs a full scan")
    terms = [
        {"trigram": trigram, "name": name, "clause": clause_id, "needed": len(clause)}
        for name, query in queries.items()
        for clause_id, clause in enumerate(query)
        for trigram in clause
    ]
    terms_array = typed_literal(
        terms, "array<struct<trigram:string, name:string, clause:int, needed:int>>"
    )
    return (
        index.filter(F.col("trigram").isin(sorted({term["trigram"] for term in terms})))
        .join(
            F.broadcast(
                index.sparkSession.range(0, 1, 1, 1).select(F.inline(terms_array))
            ),
            "trigram",
        )
        .repartition("doc_key")
        .groupBy("doc_key", "name", "clause", "needed")
        .count()
        .filter("count = needed")
        .groupBy("doc_key")
        .agg(F.collect_set("name").alias("names"))
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every match of ``pattern`` satisfies, falling back to ``MATCH_ALL``."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_required_query(*_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


# A subexpression is described by the exact set of strings it matches or, if that set is too large
# (None), by a query that all its matches satisfy.
_RegexInfo = tuple[set[str] | None, TrigramQuery]
_UNKNOWN: _RegexInfo = (None, MATCH_ALL)


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    return _analyze_concatenation(
        _analyze_node(opcode, operand) for opcode, operand in nodes
    )


def _analyze_concatenation(parts: Iterable[_RegexInfo]) -> _RegexInfo:
    exact_strings, query, is_exact = {""}, MATCH_ALL, True
    for part_strings, part_query in parts:
        if (
            part_strings is not None
            and len(exact_strings) * len(part_strings) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part_strings
            }
        else:
            query = _and_queries(_to_required_query(exact_strings, query), part_query)
            exact_strings, is_exact = part_strings or {""}, False
    return (
        (exact_strings, MATCH_ALL)
        if is_exact
        else (None, _to_required_query(exact_strings, query))
    )


def _analyze_node(opcode: object, operand: object) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return (
                ({chr(operand).lower()}, MATCH_ALL)
                if " " <= chr(operand) <= "~"
                else _UNKNOWN
            )
        case syntax.RANGE if operand[1] - operand[0] < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, c)
                    for c in range(operand[0], operand[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in operand])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, MATCH_ALL
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats = operand[0]
            max_repeats = operand[1]
            body_info = _analyze_sequence(operand[2])
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([({""}, MATCH_ALL), body_info])
            unrolled = [body_info] * min(min_repeats, _MAX_UNROLLED_REPEATS)
            return _analyze_concatenation(
                unrolled if len(unrolled) == max_repeats else [*unrolled, _UNKNOWN]
            )
    return _UNKNOWN


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(strings is not None for strings, _ in branches):
        union = set().union(*(strings for strings, _ in branches))
        if len(union) <= _MAX_EXACT_STRINGS:
            return union, MATCH_ALL
    return None, _simplify_clauses(
        clause for branch in branches for clause in _to_required_query(*branch)
    )


def _to_required_query(
    exact_strings: set[str] | None, query: TrigramQuery
) -> TrigramQuery:
    if exact_strings is None:
        return query
    clauses = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2))
        for text in exact_strings
    )
    return _and_queries(query, _simplify_clauses(clauses))


def _and_queries(left: TrigramQuery, right: TrigramQuery) -> TrigramQuery:
    if min(len(left), len(right)) > 1 and len(left) * len(right) > _MAX_CLAUSES:
        return min(left, right, key=len)
    return _simplify_clauses(a | b for a in left for b in right)


def _simplify_clauses(clauses: Iterable[frozenset[str]]) -> TrigramQuery:
    """Remove duplicate clauses and those that are a strict superset of another clause."""
    distinct = set(clauses)
    return frozenset(
        clause for clause in distinct if not any(other < clause for other in distinct)
    )
