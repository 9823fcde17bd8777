"""Skew-aware join between rows and their per-key aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from partwise.llm.columns import slice_count


def join_with_key_counts(
    df: DataFrame, counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner join ``df`` with ``counts``, which has one narrow row per key with its row ``count``.

    A key is hot if it accounts for more than ``1 / slice_count`` of the total count, so there are
    always fewer hot keys than slices. Hot keys use a broadcast join, and only the remaining rows
    are shuffled. Both DataFrames are scanned more than once.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_hot = col("count") > total // slice_count(df.sparkSession)
    hot_df = counts.where(is_hot)
    cold_df = df.join(broadcast(hot_df.select(keys)), keys, "left_anti")
    return df.join(broadcast(hot_df), keys).unionByName(
        cold_df.join(counts.where(~is_hot), keys)
    )
