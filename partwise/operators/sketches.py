"""Approximate aggregates that use fixed-size, mergeable sketches to avoid a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    lit,
    nanvl,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from partwise.operators.trailing import DAYS_BACK, rolling_aggregate

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Per-task sketches are first merged in this many groups, so no single task receives them all.
MERGE_GROUPS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)


def trailing_distinct(
    sketches_df: DataFrame, window_days: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over each named rolling window, from one ``sketch`` per ``day``."""

    def estimate_distinct(days: int) -> Column:
        sketch_in_window = when(col(DAYS_BACK) < days, col("sketch"))
        return hll_sketch_estimate(hll_union_agg(sketch_in_window))

    estimates = (
        estimate_distinct(days).alias(name) for name, days in window_days.items()
    )
    return rolling_aggregate(sketches_df, "day", max(window_days.values()), *estimates)


def estimated_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the non-null count (``<column>_count``) and named approximate quantiles per group."""
    value = col(column)
    count = col(f"{column}_count")
    # The sketch can't order NaN, so replace it with infinity and distinguish the two by rank.
    sortable_value = nanvl(value, lit(math.inf))
    summary_df = df.groupBy(*group_cols).agg(
        F.count(value).alias(f"{column}_count"),
        count_if(isnan(value)).alias("_nans"),
        bool_or(value == math.inf).alias("_has_infinity"),
        percentile_approx(
            sortable_value, list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("_values"),
    )

    def get_quantile(index: int, probability: float) -> Column:
        estimate = get("_values", index)
        is_nan_rank = ~col("_has_infinity") | (
            count * probability > count - col("_nans")
        )
        return when((estimate == math.inf) & is_nan_rank, math.nan).otherwise(estimate)

    indexed_quantiles = enumerate(quantiles.items())
    return summary_df.select(
        *group_cols,
        count,
        *(get_quantile(i, p).alias(name) for i, (name, p) in indexed_quantiles),
    )


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find non-null values that account for about ``min_share`` of the rows or more, in one pass.

    Returns ``value``, ``estimated_rows`` and the exact ``total_rows``. The estimation error is
    under a tenth of ``min_share``, so every value meeting the threshold is returned and none below
    ``0.8 * min_share`` is.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("min_share must be from 0.001 to 1")
    max_tracked = lit(math.ceil(40 / min_share))
    num_candidates = lit(math.ceil(2 / min_share))
    sketches_df = (
        df.where(col(column).isNotNull())
        .select(column, pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("_group"))
        .groupBy("_group")
        .agg(
            call_function("approx_top_k_accumulate", col(column), max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    merged_df = sketches_df.groupBy(lit(column)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), num_candidates)
    return merged_df.select(
        inline(top_k).alias("value", "estimated_rows"), "total_rows"
    ).where(col("estimated_rows") >= 0.9 * min_share * col("total_rows"))
