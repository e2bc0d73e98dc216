"""Test URL parsing, rule matching and model accuracy on held-out hosts. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from vulnspark.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, train_url_model

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "tie.org"),
    UrlRule(BLOCK, "org", "/tie/"),
]


def generate_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        host_prefix = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
        topic = rng.choice(["casino", "pills", "library", "garden", "news", "school"])
        section = rng.choice(["warez", "about", "articles", "docs", "casino"])
        url = f"https://{host_prefix}{topic}.example/{section}/{rng.randrange(999)}"
        yield url, topic in ("casino", "pills") or section == "warez"


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        spark.createDataFrame([(None, True), ("http://a/", None)], LABELLED_SCHEMA)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    long_path = "/en/" + "x" * 300_000
    expected = {
        "HTTP://M.Example.NET/en/A?x=/b#c": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://tie.org/tie/": ("tie.org", "/tie/", "org/tie/", BLOCK),
        "a://ÉX.net:80/p\nq://r": ("Éx.net:80", "/p\nq://r", None, ALLOW),
        f"://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    urls_df = spark.createDataFrame([(url,) for url in expected] * 2, "url string")
    rows = filter_urls(urls_df.withColumn("Host", F.lit(1)), untrained, RULES).collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.Host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_model_distinguishes_host_and_path_features_on_unseen_urls(spark):
    model = train_url_model(
        spark.createDataFrame(generate_urls(1, 900), LABELLED_SCHEMA), max_examples=400
    )
    rows = filter_urls(
        spark.createDataFrame(generate_urls(2, 500), LABELLED_SCHEMA), model
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) >= 495


def test_handles_single_class_empty_input_and_invalid_rule(spark):
    allowed_df = spark.createDataFrame([("http://a.example/b", False)], LABELLED_SCHEMA)
    model = train_url_model(allowed_df)
    assert filter_urls(allowed_df, model).first().verdict == ALLOW
    assert filter_urls(allowed_df.limit(0), model, RULES).collect() == []
    with pytest.raises(ValueError):
        UrlRule("maybe", "net")
