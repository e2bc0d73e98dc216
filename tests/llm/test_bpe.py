"""Test byte-pair encoding against the tokenizers library and a naive reference implementation."""

import hashlib
import os
import random
import struct
import sys
import unicodedata

import pytest
from tokenizers import Tokenizer

from tests.llm import building
from vulnspark.llm import bpe, queries


@pytest.fixture(scope="module")
def vocabulary():
    return queries.default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_digests_match_reference(spark, corpus_dir, corpus, library):
    def compute_digests(text):
        ids = reference_token_ids(library, text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (packed, text.encode())
        )

    rows = queries.bpe_round_trip(spark, corpus_dir).collect()
    assert {row[0]: row[1:] for row in rows} == {
        i: compute_digests(text) for i, text in corpus.items()
    }


def test_edge_case_texts_match_reference_and_round_trip(spark, vocabulary, library):
    rng = random.Random(3)
    fragments = [
        *" " * 6,
        *"\n\t\r\x00\x1c\x85\u00a0\u2003\u3000",
        "'s",
        "'",
        "the",
        "É",
        "12",
        "😀",
    ]
    fragments += ["<|endoftext|>", "<|", "中文", "e\u0301", "...", "²"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    all_chars = map(chr, range(sys.maxunicode))
    assigned_chars = [
        c for c in all_chars if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    texts += [
        "a" * 50_000,
        " " * 5_000,
        "".join(f" {c}'s" for c in rng.sample(assigned_chars, 5_000)),
    ]
    decoded_df = bpe.decode(
        bpe.encode(building.documents(spark, texts), vocabulary), vocabulary
    )
    for row in decoded_df.collect():
        assert (row.token_ids, row.decoded) == (
            reference_token_ids(library, row.text),
            row.text,
        )


def test_queue_based_merge_matches_naive_merge(vocabulary):
    def naive_merge(piece):
        ids = [vocabulary.byte_ids[byte] for byte in piece]
        while candidates := [
            (vocabulary.ranks[left][right], pos)
            for pos, (left, right) in enumerate(zip(ids, ids[1:]))
            if right in vocabulary.ranks[left]
        ]:
            rank, pos = min(candidates)
            ids[pos : pos + 2] = [vocabulary.merged_ids[rank]]
        return ids

    rng = random.Random(4)
    for _ in range(1000):
        piece = bytes(rng.choices(b"aaethin.= 0", k=rng.randrange(25)))
        assert vocabulary.merge(piece) == naive_merge(piece)


def test_decode_handles_null_and_invalid_token_ids(spark, vocabulary, library):
    partial_char_ids = reference_token_ids(library, "😀")[:1]
    id_lists = [None, [], [None, 64, -1, 10**6], partial_char_ids]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    decoded = [row.decoded for row in bpe.decode(df, vocabulary).collect()]
    assert decoded == ["", "", "a", library.decode(partial_char_ids)]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_edge_cases_and_empty_input(spark, vocabulary, library):
    edge_case_df = building.make_edge_case_documents(spark)
    for row in building.assert_preserves_other_columns(
        bpe.encode(edge_case_df, vocabulary), "token_ids"
    ):
        assert row.token_ids == reference_token_ids(library, row.text)
    assert (
        bpe.decode(bpe.encode(edge_case_df.limit(0), vocabulary), vocabulary).collect()
        == []
    )
