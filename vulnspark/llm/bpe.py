"""Byte-level BPE encoding and decoding, using a vocabulary file from the tokenizers library."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnspark.llm.batches import as_bytes, limit_arrow_batch_size, iter_slices
from vulnspark.llm.frames import restore_with_results, isolate_columns

# Byte-level pre-tokenization pattern: contractions, then runs of letters, digits or other symbols
# with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible UTF-8 lead bytes of a whitespace or control character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_CHARS = 40
_TOMBSTONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token id and the merge rules.

    ``ranks[left][right]`` is the merge rank of two ids, and ``merged_ids[rank]`` is the result.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged_ids: list[int]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a byte-level ``tokenizer.json``. The file is only needed on the driver."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_settings(spec):
            raise ValueError(
                f"{path} is no plain byte-level BPE: {', '.join(unsupported)}"
            )
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, t))
            for t, i in ids.items()
            if t not in special_ids
        }
        id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
        merges = [
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        ]
        tokens = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        # The extra last entry is for ``_TOMBSTONE`` (index -1), which never merges.
        ranks: list[dict[int, int]] = [{} for _ in range(len(tokens) + 1)]
        for rank, (left, right) in enumerate(merges):
            ranks[ids[left]][ids[right]] = rank
        byte_ids = [ids[char] for char in alphabet]
        return cls(
            tokens, byte_ids, ranks, [ids[a + b] for a, b in merges], special_ids
        )

    def merge(self, piece: bytes) -> list[int]:
        """Encode one piece in O(n log n) by repeatedly merging the leftmost lowest-ranked pair.

        Symbols form a doubly linked list, and candidate pairs are kept in a min-heap with rank and
        position packed into one integer. A merge leaves stale heap entries for its neighbours;
        they are skipped because their rank no longer matches the rank at their position.
        """
        ranks, merged_ids = self.ranks, self.merged_ids
        symbols = [_TOMBSTONE, *map(self.byte_ids.__getitem__, piece), _TOMBSTONE]
        size = len(symbols)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size - 1))
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)]
        heap = [
            rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if pair_ranks[pos] != rank:
                continue
            left, removed = prev_pos[pos], next_pos[pos]
            symbols[pos] = symbol = merged_ids[rank]
            symbols[removed], pair_ranks[removed] = _TOMBSTONE, None
            next_pos[pos] = right = next_pos[removed]
            prev_pos[right] = pos
            pair_ranks[left] = rank = ranks[symbols[left]].get(symbol)
            if rank is not None:
                heappush(heap, rank * size + left)
            pair_ranks[pos] = rank = ranks[symbol].get(symbols[right])
            if rank is not None:
                heappush(heap, rank * size + pos)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``, without a shuffle.

    Null and empty texts produce no ids. Special tokens are not added, but any that appear
    literally in a text are encoded as their own id.
    """
    return with_codec(
        docs,
        vocabulary,
        "text",
        lambda codec, texts: [codec.encode(texts)],
        "token_ids array<int>",
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the concatenated tokens of ``token_ids``, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8,
    such as a sequence truncated mid-character, is replaced with U+FFFD.
    """
    return with_codec(
        df,
        vocabulary,
        "token_ids",
        lambda codec, ids: [codec.decode(ids)],
        "decoded string",
    )


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``round_trips``: whether they decode to the text (empty if null)."""

    def round_trip(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, pc.equal(codec.decode(ids), texts.fill_null(""))]

    result_schema = "token_ids array<int>, round_trips boolean"
    return with_codec(docs, vocabulary, "text", round_trip, result_schema)


def with_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    input_col: str,
    func: Callable[[Codec, pa.Array], list[pa.Array]],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to slices of ``input_col`` and add the columns in ``result_schema``.

    Steps combined in ``func`` run in the same Python worker, so intermediate token ids are not
    serialized to the JVM and back.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_cols = StructType.fromDDL(result_schema).names

    @F.arrow_udf(result_schema)
    def codec_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for values in batches:
            for span in iter_slices(values):
                yield pa.StructArray.from_arrays(func(codec, values[span]), result_cols)

    work_df = isolate_columns(df, input_col).withColumn(
        "computed", codec_udf(input_col)
    )
    return restore_with_results(df, work_df.select("*", "computed.*"), *result_cols)


class Codec(dict):
    """Per-task encoder and decoder, with a bounded cache from text pieces to packed token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.spellings = pa.array([*vocabulary.tokens, b""], pa.binary())
        self.split = regex.compile(SPLIT_PATTERN).findall
        specials = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, specials)) or '(?!)'})"
        )
        self.may_be_special = any(token.isalpha() for token in specials)
        # Split before a space that precedes a word, and between a letter and a period or comma.
        self.opens_word = np.ones(256, bool)
        self.opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in specials)]
        ] = False
        self.closes_word = np.zeros(256, bool)
        self.closes_word[
            [ord(char) for char in ".," if char not in "".join(specials)]
        ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split texts at boundaries that no token can span and encode each distinct piece once."""
        text_bytes = as_bytes(texts)
        text_starts = np.cumsum([0, *map(len, text_bytes)])
        data = np.frombuffer(b"".join(text_bytes), np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self.opens_word[data[spaces + 1]]]] = is_boundary[
            text_starts
        ] = True
        punct = np.flatnonzero(self.closes_word[data[1:]]) + 1
        is_boundary[
            punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))]
        ] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        dict_array = pieces.dictionary_encode()
        distinct_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(list(map(self.__getitem__, distinct_pieces)), pa.binary())
        offsets, ids = _gather_entries(
            packed, dict_array.indices, np.searchsorted(bounds, text_starts)
        )
        return pa.ListArray.from_arrays(offsets // 4, np.frombuffer(ids, np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids by concatenating the bytes of its tokens."""
        unknown_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        offsets, data = _gather_entries(self.spellings, lookup_ids, np.append(0, ends))
        decoded = [
            str(data[start:end], "utf-8", "replace") for start, end in pairwise(offsets)
        ]
        return pa.array(decoded, pa.string())

    def __missing__(self, piece: str) -> bytes:
        if piece in self.vocabulary.special_ids:
            packed = array("i", [self.vocabulary.special_ids[piece]]).tobytes()
        elif len(parts := self._parts_of(piece)) > 1:
            packed = b"".join(map(self.__getitem__, parts))
        else:
            packed = array("i", self.vocabulary.merge(piece.encode())).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self[piece] = packed
        return packed

    def _parts_of(self, piece: str) -> list[str]:
        if piece.removeprefix(" ").isalpha() and not self.may_be_special:
            return [piece]
        segments = self.special.split(piece)
        return segments if len(segments) > 1 else self.split(piece)


def _gather_entries(
    table: pa.BinaryArray, indices: np.ndarray | pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, memoryview]:
    """Concatenate the entries at ``indices``; return the byte offsets at ``bounds`` and the data."""
    _, offsets, data = table.take(indices).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(indices) + 1)
    return offsets[bounds], memoryview(data or b"")[: offsets[-1]]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one above 255."""
    unused = count(256)
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(unused))
        for b in range(256)
    ]


def _find_unsupported_settings(spec: dict) -> list[str]:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "model": model.get("type", "BPE") != "BPE",
        "normalizer": spec.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added_tokens": any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        ),
        **{option: model.get(option) for option in options},
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]
