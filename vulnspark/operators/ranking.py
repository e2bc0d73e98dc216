"""Top-k ranking. Ties are broken by ascending label, with nulls last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, amount: Column | str, label: str) -> DataFrame:
    """Return the ``k`` rows with the highest amount, in order, with a 1-based rank ``place``.

    Each task emits only its local top ``k``, which avoids a full sort.
    """
    sort_keys = [
        -F.col(amount) if isinstance(amount, str) else -amount,
        F.isnull(label),
        F.col(label),
    ]
    entry = F.struct(*sort_keys, F.struct(*df.columns).alias("row"))
    return (
        df.orderBy(*sort_keys)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode(F.col("entries")["row"]).alias("pos", "row"))
        .select((F.col("pos") + 1).alias("place"), "row.*")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, amount: str, label: str
) -> DataFrame:
    """Return each group's ``k`` rows with the highest amount, with a 1-based rank ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every task before the shuffle, so a skewed group is never shuffled in full to one partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc(amount), F.asc_nulls_last(label)
    )
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )
