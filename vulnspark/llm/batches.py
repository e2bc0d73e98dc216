"""Helpers for processing Arrow batches of text on executors, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Matches the seed of Spark's ``xxhash64``, so hashes computed here can be reproduced in SQL.
HASH_SEED = 42

_SLICE_SIZE = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of whole strings or lists, each with about two million bytes or elements."""
    length_fn = pc.list_value_length if values.type.num_fields else pc.binary_length
    sizes = length_fn(values).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _SLICE_SIZE)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in slices sized by its first argument."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[span] for column in columns))
            for span in iter_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in order, each stored as a row index and a vocabulary id.

    Dictionary encoding lets per-word values be computed once per distinct word.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        rows = pc.list_parent_indices(tokens).to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        return cls(encoded.dictionary, ids[is_word], rows[is_word], len(texts))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_rows)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to UTF-8 ``bytes``, treating null as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array, seed: int = HASH_SEED) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    hashes = map(xxhash.xxh64_intdigest, as_bytes(strings), repeat(seed))
    return np.fromiter(hashes, np.uint64, len(strings))


def to_code_points(texts: list[str], separator: str) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with ``separator`` around each text, and the start offsets."""
    joined = separator.join(["", *texts, ""]).encode("utf-32-le")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(joined, "<u4"), np.cumsum(lengths + len(separator)) - lengths


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 32-bit hash of each n-gram of ``length`` symbols. The high bits are best mixed."""
    hashes = np.zeros(max(len(symbols) - length + 1, 0), np.uint32)
    for offset in range(length):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= _GRAM_MULTIPLIER
    return hashes


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (ends - np.cumsum(sizes))[range_ids]
