"""Per-key lag and as-of joins, sliced by time to spread hot keys across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    lag,
    last,
    lead,
    struct,
    when,
)

from partwise.functions.times import DAY, period_start
from partwise.runtime.frames import union_by_name
from partwise.runtime.scratch import materialize

# Slice length as a multiple of max_gap. About one row in this many is copied to the next slice.
GAPS_PER_SLICE = 8


def with_previous(
    df: DataFrame, key: str, time_col: str, value_col: str, max_gap: int
) -> DataFrame:
    """Add ``previous_<value_col>`` and ``seconds_since`` from the preceding row of the same key.

    Rows are ordered by ``time_col``, then ``value_col``. Both new columns are null if there is no
    preceding row within ``max_gap`` seconds. Rows near the end of a slice are copied to the next
    slice, so a single window also finds preceding rows across slice boundaries.
    """
    slice_seconds = GAPS_PER_SLICE * max(max_gap, 1)
    row_slice = period_start(col(time_col), slice_seconds)
    slices = array_distinct(
        array(row_slice, period_start(col(time_col) + max_gap, slice_seconds))
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(time_col, value_col)
    elapsed = col(time_col) - lag(time_col).over(slice_window)
    lag_exprs = {
        f"previous_{value_col}": when(
            elapsed <= max_gap, lag(value_col).over(slice_window)
        ),
        "seconds_since": when(elapsed <= max_gap, elapsed),
    }
    return (
        df.withColumn("_slice", explode(slices))
        .withColumns(lag_exprs)
        .where(col("_slice") == row_slice)
        .drop("_slice")
    )


def as_of_join(
    df: DataFrame,
    states_df: DataFrame,
    key: str,
    time_col: str,
    output_col: str,
    slice_seconds: int = DAY,
) -> DataFrame:
    """Join each row to its key's latest state at or before its time, with no lookback limit.

    ``states_df`` must have one row per key and time. The matching state's non-key columns are
    returned in the struct ``output_col``, which is null if there is no match. Windows process only
    distinct seconds, and states are forward-filled across slices using one row per key and slice.
    """
    state_cols = [
        column for column in states_df.columns if column not in (key, time_col)
    ]
    timeline_df = union_by_name(
        [
            states_df.select(
                key, time_col, struct(time_col, *state_cols).alias(output_col)
            ),
            df.select(key, time_col).distinct(),
        ]
    ).dropna(subset=[key, time_col])

    slice_window = Window.partitionBy(key, "_slice").orderBy(time_col, "_asked")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = materialize(
        timeline_df.withColumn("_slice", floor(col(time_col) / slice_seconds))
        .withColumn("_asked", col(output_col).isNull())
        .withColumns(
            {
                output_col: last(output_col, ignorenulls=True).over(running_window),
                "_ends_slice": lead(time_col).over(slice_window).isNull(),
            }
        )
        .where(col("_asked") | col("_ends_slice"))
    )

    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_states_df = filled_df.where("_ends_slice").select(
        key,
        "_slice",
        last(output_col, ignorenulls=True).over(preceding_window).alias("_carried"),
    )
    matches_df = (
        filled_df.where("_asked")
        .join(prior_states_df, [key, "_slice"])
        .select(key, time_col, coalesce(output_col, "_carried").alias(output_col))
    )
    return df.join(matches_df, [key, time_col], "left")
