"""Hash word n-grams to 64-bit keys and serialise them compactly for shuffles.

One row per token would make the shuffle several times larger than the corpus. Instead, each task
buffers a chunk of texts, deduplicates its n-grams and sends one compressed block to each shard. An
n-gram is therefore shuffled at most once per chunk, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from vulnspark.llm.batches import HASH_SEED, TokenizedTexts, hash_strings, iter_slices

# The context key for unigrams and, at every order, for the first token of a text.
NO_CONTEXT = 0
# End-of-text token. It contains a space, so it cannot collide with a real word.
END = " end"

_CHUNK_TOKENS = 2_000_000
# The five primes of XXH64.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


@dataclass(frozen=True)
class TokenChunk:
    """Complete texts as a flat array of token hashes: each text's ASCII-lowercased words, then ``END``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first token."""
        return np.cumsum(self.lengths) - self.lengths

    def previous(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the context, suffix and key of the n-gram ending at each token, for n = 1..order.

        The context is the key of the n-gram without its last token, and the suffix is the key
        without its first. A unigram's suffix is ``xxhash64(token)``, and every key is
        ``xxhash64(context, suffix)``.
        """
        contexts = np.full_like(self.tokens, NO_CONTEXT)
        suffixes = self.tokens
        for _ in range(order):
            keys = _hash_longs(suffixes, _hash_longs(contexts, HASH_SEED))
            yield contexts, suffixes, keys
            contexts = self.previous(keys, NO_CONTEXT)
            suffixes = keys

    def to_row(self) -> pa.RecordBatch:
        """Serialise the chunk to a single row with ``CHUNK_SCHEMA``."""
        encoded = pa.array(self.tokens).dictionary_encode()
        return pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(self.doc_ids)], self.doc_ids
                ),
                "lengths": [pack(self.lengths)],
                "vocabulary": [pack(encoded.dictionary.to_numpy())],
                "tokens": [pack(encoded.indices.to_numpy())],
            }
        )

    @classmethod
    def from_row(cls, rows: pa.RecordBatch | pa.Table, row_idx: int) -> TokenChunk:
        """Deserialise a chunk written by ``to_row``."""
        lengths = unpack(rows["lengths"][row_idx], np.int64)
        tokens = unpack(rows["vocabulary"][row_idx], np.uint64)[
            unpack(rows["tokens"][row_idx], np.int32)
        ]
        return cls(rows["doc_ids"][row_idx].values, lengths, tokens)


CHUNK_SCHEMA = "doc_ids array<bigint>, lengths binary, vocabulary binary, tokens binary"


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenChunk]:
    """Tokenize rows of ``doc_id`` and ``text`` and yield chunks of about two million tokens."""
    buffer: list[TokenChunk] = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]) if len(batch) else ():
            words = TokenizedTexts.of(pc.ascii_lower(batch["text"][row_slice]))
            lengths = words.lengths
            end_hash = xxhash.xxh64_intdigest(END.encode(), HASH_SEED)
            tokens = np.insert(
                hash_strings(words.vocabulary)[words.ids], np.cumsum(lengths), end_hash
            )
            buffer.append(TokenChunk(batch["doc_id"][row_slice], lengths + 1, tokens))
            if sum(len(chunk.tokens) for chunk in buffer) >= _CHUNK_TOKENS:
                yield _flush_chunk(buffer)
    if buffer:
        yield _flush_chunk(buffer)


def shard_ranges(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, list[slice]]:
    """Range-partition sorted unsigned keys, returning the non-empty shard ids and their slices."""
    shards = ((sorted_keys >> 32) * n_shards >> 32).astype(np.int64)
    offsets = np.flatnonzero(np.diff(shards, prepend=-1))
    return shards[offsets], [slice(a, b) for a, b in pairwise([*offsets, len(shards)])]


def pack(values: np.ndarray) -> bytes:
    """Compress a numeric array with zstd, byte-shuffling it first so small values compress well."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: pa.Scalar, dtype: type) -> np.ndarray:
    """Decompress an array written by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def pack_keys(sorted_keys: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress them with ``pack``."""
    return pack(np.diff(sorted_keys, prepend=np.uint64(0)))


def unpack_keys(packed: pa.Scalar) -> np.ndarray:
    """Decode keys written by ``pack_keys``."""
    return np.cumsum(unpack(packed, np.uint64))


def unpack_all(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack every block in a column and concatenate the results."""
    return np.concatenate(
        [np.zeros(0, dtype), *(unpack(block, dtype) for block in column)]
    )


def _flush_chunk(buffer: list[TokenChunk]) -> TokenChunk:
    merged = TokenChunk(
        pa.concat_arrays([chunk.doc_ids for chunk in buffer]),
        np.concatenate([chunk.lengths for chunk in buffer]),
        np.concatenate([chunk.tokens for chunk in buffer]),
    )
    buffer.clear()
    return merged


def _hash_longs(values: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    """Compute XXH64 of 8-byte values, matching how Spark's ``xxhash64`` hashes each long."""
    state = values * np.uint64(_P2)
    state = (state << 31 | state >> 33) * np.uint64(_P1)
    state ^= seeds + np.uint64(_P5 + 8)
    state = (state << 27 | state >> 37) * np.uint64(_P1) + np.uint64(_P4)
    for shift, prime in ((33, _P2), (29, _P3)):
        state ^= state >> shift
        state *= np.uint64(prime)
    return state ^ state >> 32
