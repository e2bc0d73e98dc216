"""DataFrame and column helpers shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnspark.session import session_settings
from vulnspark.sources.scratch import materialize

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_MAX_DOC_ID = 2**63 - 1
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def split_words(text: Column | str) -> Column:
    """Split a text into an array of words. Null produces an empty array."""
    # Splitting on a single literal character is twice as fast as regex-matching every word.
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def document_key() -> Column:
    """Return a key that identifies and orders documents, even with duplicate or null ids.

    Keys sort by ``doc_id``, nulls last, and then by a hash of the text. Rows with the same id and
    text count as one document.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64("doc_id", "text").alias("digest"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def isolate_columns(df: DataFrame, *input_cols: str) -> DataFrame:
    """Expose only ``input_cols`` under their own names, to avoid column name collisions.

    All original columns pass through under positional aliases until ``restore_with_results``.
    """
    names = [name.lower() for name in df.columns]
    if missing := [name for name in input_cols if name not in names]:
        raise ValueError(f"the rows have no column {', '.join(missing)}")
    aliased = df.toDF(*map(_passthrough_name, range(len(names))))
    return aliased.select(
        "*",
        *(
            F.col(_passthrough_name(names.index(name))).alias(name)
            for name in input_cols
        ),
    )


def restore_with_results(
    df: DataFrame, work_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo ``isolate_columns``, overwriting or extending ``df``'s columns with ``result_cols``."""
    aliases = [_passthrough_name(i) for i in range(len(df.columns))]
    if result_cols:
        # The generator blocks pushdown of filters on result columns, which would recompute them.
        work_df = work_df.select(*aliases, F.inline(F.array(F.struct(*result_cols))))
    names = [name.lower() for name in df.columns]
    existing_cols = [
        name if name in result_cols else alias for name, alias in zip(names, aliases)
    ]
    new_cols = [name for name in result_cols if name not in names]
    return work_df.select(*existing_cols, *new_cols).toDF(*df.columns, *new_cols)


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes use zstd and remove their shuffle files on completion."""
    return session_settings(spark, _LOW_DISK_CONF)


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss."""
    with low_disk_usage(df.sparkSession):
        return materialize(df)


def _passthrough_name(place: int) -> str:
    return f"_given_{place}"
