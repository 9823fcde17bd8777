"""Exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries summary finds candidate heavy-hitter digests, which are then counted exactly. The id
to keep for each confirmed heavy hitter is broadcast, so its duplicates are marked map-side. The
remaining rows contain no large groups and are shuffled by digest. Everything runs in the JVM.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    octet_length,
    pmod,
    row_number,
    sha2,
    translate,
    unhex,
    when,
    xxhash64,
)

from partwise.errors import SizeLimitError
from partwise.llm.columns import named, row_struct
from partwise.runtime.scratch import materialize

DEFAULT_COUNTERS = 4096

# Bounds the broadcast size, which is at most one row per counter.
MAX_COUNTERS = 1 << 18

_SUMMARIES_PER_MERGE = 16


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of the text after lowercasing A-Z. Null is treated as empty."""
    text = coalesce(text, lit(""))
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return unhex(sha2(lowercased, 256))


def exact_copy_groups(
    docs_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and text ``digest``.

    Rows are grouped by ``text_digest``, so null and empty texts form one group. Exactly one row per
    group is kept, even if rows repeat: the one with the largest id, where null sorts lowest. Texts
    are never truncated. Other columns are dropped, and empty input produces empty output. No
    shuffled group contains more than ``1 / (counters + 1)`` of the rows.
    """
    digest = text_digest(named(text_column)).alias("digest")
    digests_df = materialize(docs_df.select(named(id_column).alias("id"), digest))
    return _mark_duplicates(digests_df, frequent_groups(digests_df, counters)).select(
        col("id").alias(id_column), "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_copies(
    docs_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Return the rows kept by ``exact_copy_groups``, preserving all columns regardless of name."""
    digest = text_digest(named(text_column)).alias("digest")
    hashed_df = docs_df.select(named(id_column).alias("id"), digest, row_struct())
    frequent_df = frequent_groups(materialize(hashed_df.drop("row")), counters)
    return _mark_duplicates(hashed_df, frequent_df).where("kept").select("row.*")


def frequent_groups(digests_df: DataFrame, counters: int) -> DataFrame:
    """Find the duplicate groups that contain more than ``1 / (counters + 1)`` of the rows.

    Returns ``digest``, ``winner`` (the id to keep) and ``copies`` (the group size).
    """
    if not 1 <= counters <= MAX_COUNTERS:
        raise SizeLimitError(f"use from 1 to {MAX_COUNTERS:,} counters")
    row_count = digests_df.count()
    candidates_df = misra_gries(digests_df.select("digest"), row_count, counters)
    exact_counts_df = (
        digests_df.join(broadcast(candidates_df.select("digest")), "digest")
        .groupBy("digest")
        .agg(F.max("id").alias("winner"), count("*").alias("copies"))
    )
    return materialize(
        exact_counts_df.where(col("copies") > max(1, row_count // (counters + 1)))
    )


def misra_gries(digests_df: DataFrame, row_count: int, counters: int) -> DataFrame:
    """Build a Misra-Gries summary with at most ``counters`` rows of ``digest`` and ``weight``.

    A weight underestimates the true count by at most ``row_count / (counters + 1)``, so every
    digest with a higher count is included. Rows are assigned to blocks independently of digest, and
    block summaries are merged by tree reduction (Agarwal et al., "Mergeable Summaries", PODS 2012).
    """
    n_blocks = max(1, math.ceil(row_count / (counters * _SUMMARIES_PER_MERGE)))
    df = digests_df.select(
        xxhash64(monotonically_increasing_id()).alias("block"),
        "digest",
        lit(1).alias("weight"),
    )
    while True:
        df = _merge_summaries(df.withColumn("block", pmod("block", n_blocks)), counters)
        if n_blocks == 1:
            return df.drop("block")
        n_blocks = math.ceil(n_blocks / _SUMMARIES_PER_MERGE)


def _merge_summaries(summaries_df: DataFrame, counters: int) -> DataFrame:
    """Sum the weights in each block, then decrement them so at most ``counters`` digests remain."""
    weight_window = (
        Window.partitionBy("block")
        .orderBy(desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = coalesce(nth_value("weight", counters + 1).over(weight_window), lit(0))
    return (
        summaries_df.repartition("block")
        .groupBy("block", "digest")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("weight", col("weight") - decrement)
        .where(col("weight") > 0)
    )


def _mark_duplicates(df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    joined_df = df.join(broadcast(frequent_df), "digest", "left")
    is_known_duplicate = col("copies").isNotNull() & ~col("id").eqNullSafe(
        col("winner")
    )
    duplicates_df = joined_df.where(is_known_duplicate).withColumns(
        {"keep_id": col("winner"), "group_size": col("copies"), "kept": lit(False)}
    )
    rank_window = Window.partitionBy("digest").orderBy(desc("id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_df = joined_df.where(~is_known_duplicate).withColumns(
        {
            "keep_id": F.max("id").over(group_window),
            "group_size": coalesce("copies", count("*").over(group_window)),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    return duplicates_df.unionByName(remaining_df)
