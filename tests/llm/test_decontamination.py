"""Test q-gram filtered search against brute-force alignment and on injected benchmark passages."""

import random

import pytest

from tests.llm import building
from tests.llm.building import documents, generate_prose
from vulnspark.llm import passage_search, queries
from vulnspark.llm.decontamination import find_contamination
from vulnspark.llm.passage_search import PassageIndex, MatchTolerance, normalise

BENCHMARK_SCHEMA = "item_id long, text string"


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("at_once", [2**19, 3])
def test_qgram_filter_has_no_false_negatives(monkeypatch, at_once):
    for name in ("_SYMBOLS_AT_ONCE", "_HITS_AT_ONCE", "_BANDS_AT_ONCE"):
        monkeypatch.setattr(passage_search, name, at_once)
    rng = random.Random(at_once)

    def random_text(size):
        return "".join(rng.choices("aabbCé, ", k=size))

    items = [random_text(size) for size in (5, 22, 30, 45)] + ["ab" * 15]
    texts = [
        random_text(rng.choice([0, 15]))
        + apply_random_edits(rng, rng.choice(items[1:]), i % 8)
        + random_text(i % 3 * 9)
        for i in range(80)
    ]
    texts += ["", items[3][:20], items[3][20:]]
    tolerance = MatchTolerance(
        passage_chars=24, stride=7, error_rate=0.15, min_chars=12, q=3
    )
    index = PassageIndex(items, tolerance)
    indexed_text = "".join(map(chr, index.symbols))
    passages = [
        indexed_text[start : start + n] for start, n in zip(index.starts, index.lengths)
    ]
    expected = {
        (row_idx, passage_idx): edits
        for row_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, normalise(text))) <= 0.15 * len(passage)
    }
    matches = index.search(texts)
    assert (
        dict(zip(zip(matches["row"], matches["passage"]), matches["edits"])) == expected
    )
    assert set(expected.values()) == {0, 1, 2, 3}


def test_finds_benchmark_items_in_sample_documents(spark, corpus_dir, corpus):
    items = queries.read_table(spark, corpus_dir, "benchmark").collect()
    normalised_docs = {doc_id: normalise(text) for doc_id, text in corpus.items()}
    normalised_items = {item.item_id: normalise(item.text) for item in items}
    expected = {
        (d, i)
        for d, text in normalised_docs.items()
        for i, item in normalised_items.items()
        if item in text
    }
    rows = queries.decontamination(spark, corpus_dir).collect()
    assert len(rows) == len(corpus) and expected
    assert {
        (row.doc_id, match.item_id) for row in rows for match in row.matches
    } == expected


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_detects_injected_benchmark_passages(spark, block_chars):
    item = generate_prose("item", 40)
    other_item = generate_prose("other", 40)
    misspelt = "".join("#" if pos % 20 == 9 else c for pos, c in enumerate(item))
    texts = [
        f"😀 Quote: {item} End.",
        generate_prose(1, 30_000) + " " + item.upper().replace(" ", " ,\n "),
        misspelt,
        f"{other_item[50:150]} {item}",
        item[:40],
        " ".join(reversed(item.split())),
    ]
    items = [
        (1, item),
        (1, item),
        (2, other_item),
        (3, "the of"),
        (4, None),
        (5, "?" * 50),
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, block_chars=block_chars
    )
    rows = sorted(result_df.collect())
    assert [[m.item_id for m in row.matches] for row in rows] == [
        [1],
        [1],
        [1],
        [1, 2],
        [],
        [],
    ]
    assert [row.contaminated for row in rows] == [True] * 4 + [False] * 2
    assert rows[0].matches == [(1, 9, 9 + len(item) - 1, 0, 1.0)]
    assert rows[2].matches[0].edits > 0 and rows[3].matches[1].coverage < 0.5


def test_rejects_error_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="q-gram"):
        MatchTolerance(error_rate=0.2)


def test_edge_cases_and_empty_input(spark):
    edge_case_df = building.make_edge_case_documents(spark)
    benchmark_df = spark.createDataFrame([(None, generate_prose(4))], BENCHMARK_SCHEMA)
    for row in building.assert_preserves_other_columns(
        find_contamination(edge_case_df, benchmark_df), "matches"
    ):
        expected = [(None, 1.0)] if row.text == generate_prose(4) else []
        assert [(match.item_id, match.coverage) for match in row.matches] == expected
    assert find_contamination(edge_case_df.limit(0), benchmark_df).collect() == []
    assert (
        find_contamination(edge_case_df, benchmark_df.limit(0))
        .filter("contaminated")
        .isEmpty()
    )
