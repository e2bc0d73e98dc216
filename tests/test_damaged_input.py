"""Fuzz-test page and timestamp parsing against Python's own parsers.

All input is synthetic and deliberately corrupted.
"""

import json
import random

from pyspark.sql import functions as F

from tests.building import make_df, match, page, make_rating, record
from vulnspark.functions.conversions import parse_time, to_utc_time
from vulnspark.operators.pages import parse_pages


def damaged(text, tokens, count):
    """Yield random mutations of the text: insertion, replacement, deletion, append or truncation."""
    rng = random.Random(3)
    for _ in range(count):
        position = rng.randrange(len(text))
        token = rng.choice(tokens)
        head, tail = text[:position], text[position:]
        yield head + rng.choice(
            [token + tail, token + tail[1:], tail[1:], tail + token, ""]
        )


def refuse(constant):
    raise ValueError(f"{constant} is not JSON")


def reference_parse_page(body):
    if not body.strip(" \t\r\n"):
        return "empty_body", None
    try:
        document = json.loads(body, parse_constant=refuse)
    except ValueError:
        return "bad_json", None
    if not isinstance(document, dict):
        return "bad_json", None
    records = document.get("vulnerabilities")
    return (None, len(records)) if isinstance(records, list) else ("no_records", None)


def parse_utc_time(text):
    try:
        timestamp = parse_time(text)
    except ValueError:
        return None
    return (
        timestamp.replace(tzinfo=None) - timestamp.utcoffset()
        if timestamp.tzinfo
        else timestamp
    )


def test_page_parsing_matches_python_reference(spark):
    full_record = record(
        "CVE-1",
        ratings=[make_rating("3.1")],
        matches=[match("m", "x")],
        unread={"a": [1]},
    )
    tokens = [*"{}[]\",:\\ 01-.e\n'", "null", "[]", "{}", "]}", ',"x":1', "/*x*/"]
    bodies = list(
        damaged(page(1, 0, full_record, record("CVE-2"))["body"], tokens, 3000)
    )
    for constant in ("NaN", "-INF", "+INF", "Infinity", "-Infinity"):
        bodies.append(f'{{"x":{constant},"vulnerabilities":[]}}')
        bodies.append(page(1, 0, full_record)["body"].replace("5.0", constant))
    for end_value in ("true", "0", "null"):
        bodies += [
            f'{{"vulnerabilities":[]}}],"end":{end_value}}}{suffix}'
            for suffix in ("", " junk")
        ]
    pages_df = make_df(
        spark, "feed_pages", [page(1, n, body=body) for n, body in enumerate(bodies)]
    )

    parsed_rows = (
        parse_pages(pages_df)
        .select("body", "reason", F.array_size("records"))
        .collect()
    )
    assert {reason for _, reason, _ in parsed_rows} >= {None, "bad_json", "no_records"}
    assert [
        body
        for body, *result in parsed_rows
        if tuple(result) != reference_parse_page(body)
    ] == []


def test_timestamp_parsing_matches_python_reference(spark):
    texts = damaged("2020-02-29T23:30:10.123456-05:30", "0123456789-:T Z+.", 3000)
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")

    converted = dict(texts_df.select("text", to_utc_time(F.col("text"))).collect())
    assert len(set(converted.values())) > 50
    assert converted == {text: parse_utc_time(text) for text in converted}
