"""Near-duplicate document detection using SimHash and a meet-in-the-middle search.

Two fingerprints within a given Hamming distance share a variant about half that distance from each.
Every distinct fingerprint is therefore expanded to its Hamming ball of half the radius, and a
single shuffle on the variants co-locates all neighbours. Bucket size is bounded by the ball size.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.llm.batches import (
    HASH_SEED,
    as_bytes,
    limit_arrow_batch_size,
    sliced_udf,
)
from vulnspark.llm.frames import (
    typed_literal,
    document_key,
    settle,
    restore_with_results,
    isolate_columns,
)
from vulnspark.operators.components import connected_components
from vulnspark.operators.joins import join_skewed

# The Hamming ball has 65 variants for distances 1-2, 2,081 for 3-4, and 43,745 for 5-6.
MAX_HAMMING_DISTANCE = 4


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest ``doc_id``. Null and empty texts have fingerprint 0 and
    are grouped like any other. Rows with a null id are grouped too; a component containing only
    such rows has a null id.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    labelled_df = settle(_with_components(fingerprints_df, max_distance))
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_skewed(labelled_df, component_ids_df, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping one full row per ``group_near_duplicates`` component.

    Keeps the row with the smallest id, nulls last. Ties on the id are broken by a hash.
    """
    labelled_df = _with_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    retained_keys_df = settle(
        labelled_df.groupBy("component").agg(F.min("doc_key").alias("doc_key"))
    )
    input_df = isolate_columns(docs, "doc_id", "text")
    tiebreak_cols = [
        alias
        for alias, name in zip(input_df.columns, docs.columns)
        if name.lower() != "text"
    ]
    dedup_window = Window.partitionBy("doc_key").orderBy(
        F.xxhash64(F.to_json(F.struct(*tiebreak_cols)))
    )
    deduplicated_df = (
        input_df.withColumn("doc_key", document_key())
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return restore_with_results(
        docs, deduplicated_df.join(retained_keys_df, "doc_key", "left_semi")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, repeated shingles count once per occurrence, and a text shorter
    than one shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return enough pairs ``a``, ``b`` within ``max_distance`` to preserve connected components.

    Each bucket member is paired only with the member nearest to the variant. Any close pair shares
    a variant within half the distance, rounded down, of one endpoint. That bucket's nearest member
    is at least as close to the variant, so it is within ``max_distance`` of both endpoints.
    """
    flip_counts = range((max_distance + 1) // 2 + 1)
    masks = [
        sum(1 << bit for bit in bits)
        for n in flip_counts
        for bits in combinations(range(64), n)
    ]
    mask_array = typed_literal(
        [mask - (mask >> 63 << 64) for mask in masks], "array<bigint>"
    )
    # Shuffle the mask index instead of the fingerprint: it is smaller and sorts by distance.
    variants_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .select("fingerprint", F.posexplode(mask_array).alias("number", "mask"))
        .select(
            F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "number"
        )
    )
    endpoints = [
        F.col("variant").bitwiseXOR(mask_array[F.col(name)])
        for name in ("number", "nearest")
    ]
    return (
        variants_df.withColumn(
            "nearest", F.min("number").over(Window.partitionBy("variant"))
        )
        .filter("number != nearest")
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    limit_arrow_batch_size(docs.sparkSession)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    fingerprint_col = sliced_udf(fingerprint_batch, "bigint")("text").alias(
        "fingerprint"
    )
    return settle(
        docs.select("doc_id", document_key().alias("doc_key"), fingerprint_col)
    )


def _with_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    components_df = connected_components(
        find_near_duplicate_pairs(fingerprints_df, max_distance)
    )
    labelled_df = join_skewed(
        fingerprints_df,
        components_df.toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    return labelled_df.withColumn("component", F.coalesce("component", "fingerprint"))
