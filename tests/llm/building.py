"""Factories for small DataFrames of synthetic documents."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und das zu den von mit ist im".split(),
}
# Column names that collide with output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = [
    *("words", "line", "id", "place", "doc_key", "count", "names", "removed", "scores"),
    *("KEPT", "n_words", "fingerprint", "matches", "token_ids", "secrets", "flagged"),
    *("_given_0", "_key_hash", "a.b"),
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, n_words=200, lang="en"):
    """Generate sentences of random pseudo-words mixed with the language's function words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(4)
        )

    lengths = [8] * (n_words // 8) + [n_words % 8]
    sentences = [
        " ".join(generate_word() for _ in range(n)).capitalize() + "."
        for n in lengths
        if n
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


def documents(spark, rows, lang="en"):
    """Build a DataFrame from texts (ids start at 0) or ``(doc_id, text[, lang])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, lang))) for row in rows], schema
    )
    return spark.createDataFrame(table)


LONG_TEXT = generate_prose("long", 60_000).replace("\n", " ")
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "en"),
    (3, " \t\r\n\x0b\x0c", "en"),
    (4, generate_prose(4), None),
    (4, generate_prose(4), None),
    (4, generate_prose(5), "en"),
    (None, generate_prose(6), "en"),
    (None, None, None),
    (-7, "Ünï 😀 \x00 İß\u00a0x\u2028y", "xx"),
    (2**63 - 1, LONG_TEXT, "en"),
]


def make_edge_case_documents(spark):
    """Build a DataFrame of edge cases.

    Covers nulls, blank and long texts, duplicate rows and ids, and conflicting column names.
    """
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return documents(spark, EDGE_CASE_ROWS).select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2))
    )


def assert_preserves_other_columns(result_df, *replaced_columns):
    """Assert that the row count and all extra columns except ``replaced_columns`` are preserved.

    ``result_df`` must be derived from ``make_edge_case_documents``. Returns the collected rows.
    """
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    for name in CONFLICTING_COLUMNS:
        assert (rows[0][name] == "extra") != (name.lower() in replaced_columns), name
    return rows
