"""Extract words, CVE mentions and URL hosts from free text. Case folding is ASCII-only."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equivalent to [A-Za-z0-9], but several times faster in Java's regex engine.
_WORD_CHARACTER = r"\p{Alnum}"
_CVE_ID_PATTERN = r"CVE-[0-9]{4}-[0-9]{4,}"


def words_of(text: Column | str) -> Column:
    """Tokenize text into lowercase ASCII alphanumeric words, preserving their order."""
    words = F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0)
    return F.transform(words, F.lower)


def count_word(text: Column | str, word: str) -> Column:
    """Count case-insensitive, whole-word occurrences of ``word``."""
    if not (word.isascii() and word.isalnum()):
        raise ValueError(f"a word consists of ASCII letters and digits: {word!r}")
    # Placing the lookbehind after the word is cheaper, as it only runs once the word has matched.
    pattern = f"(?i){word}(?<!{_WORD_CHARACTER}{word})(?!{_WORD_CHARACTER})"
    return F.regexp_count(text, F.lit(pattern))


def extract_first_other_cve_id(text: Column, own_id: Column) -> Column:
    """Extract the first CVE id other than ``own_id``, or null if there is none."""
    mentions = F.regexp_extract_all(text, F.lit(_CVE_ID_PATTERN), 0)
    return F.get(F.array_remove(mentions, own_id), 0)


def host_of(url: Column | str) -> Column:
    """Extract a URL's lowercase host without user info or port, or null if it has none.

    Spark's ``parse_url`` rejects URLs with a space in the path, which occur in real data.
    """
    authority = F.regexp_extract(url, r"\A[A-Za-z]+://([^/?#]*)", 1)
    host = F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]*\z", "")
    return F.nullif(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )
