"""Test the trigram-indexed secret scan against brute-force regex matching. All secrets are fake."""

import hashlib
import random
import re

import pytest
from tests.llm.building import documents
from vulnspark.llm import queries
from vulnspark.llm.trigram_index import MATCH_ALL, candidates, build_trigram_query

# Synthetic fragments for generating texts with and without secrets.
FRAGMENTS = [
    *(
        "PassWord",
        "token",
        "api_key",
        "ApiKey",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀İ",
        "abc",
    ),
    *("AKIA", "X" * 16, "0123456789ab", "ghp_" + "x" * 36, "xoxb-" + "0" * 10),
    *("eyJ" + "a" * 8 + ".eyJ" + "b" * 8 + "." + "c" * 8, "db://user:made-up@host"),
    "-----BEGIN TEST PRIVATE KEY-----",
]


def matches_trigram_query(text, query):
    return any(all(trigram in text.lower() for trigram in clause) for clause in query)


@pytest.mark.parametrize(
    "pattern, clauses",
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        ("api_?key", ["api pi_ i_k _ke key", "api pik ike key"]),
        ("(foo|bar).*baz", ["foo baz", "bar baz"]),
        (r"\bx[ab]y{2}", ["xay ayy", "xby byy"]),
        ("[0-9a-f]{24,}", [""]),
        ("(abc)*d|efgh", [""]),
        ("[^a]bc", [""]),
        (r"\p{Alpha}abc", [""]),
        ("[a-c&&[^b]]]]]", [""]),
    ],
)
def test_builds_trigram_query_from_regex(pattern, clauses):
    assert build_trigram_query(pattern) == {
        frozenset(clause.split()) for clause in clauses
    }


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(6)

    def generate_pattern(depth):
        if depth == 0:
            return rng.choice(
                ["a", "ab", "abc", "cA", "[ab]", "[^a]", ".", "(?=a)", "(?!abc)"]
            )
        template = rng.choice(
            ["{}{}", "{}{}", "({}|{})", "({})?{}", "({})+{}", "{}({}){{2}}"]
        )
        return template.format(generate_pattern(depth - 1), generate_pattern(depth - 1))

    texts = [
        "".join(rng.choices(["a", "b", "ab", "abc", "cA"], k=8)) for _ in range(200)
    ]
    n_selective_queries = 0
    for pattern in (generate_pattern(rng.randint(1, 3)) for _ in range(400)):
        query = build_trigram_query(pattern)
        n_selective_queries += query != MATCH_ALL
        assert all(
            matches_trigram_query(text, query)
            for text in filter(re.compile(pattern).search, texts)
        )
    assert n_selective_queries > 100
