"""Rolling aggregates over trailing windows of calendar days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence, when

DAYS_BACK = "days_back"


def rolling_aggregate(
    daily_df: DataFrame, date_col: str, window_days: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate over the ``window_days`` days ending on each date present in the input.

    ``daily_df`` should already be at daily grain. Each row is exploded to the dates it contributes
    to, which avoids a window over the whole series; missing dates still count toward the window
    length. Aggregates can reference ``days_back``, which is 0 for the current date. Rows with a
    null date are ignored.
    """
    offsets = when(col(date_col).isNotNull(), sequence(lit(0), lit(window_days - 1)))
    return (
        daily_df.withColumn(DAYS_BACK, explode(offsets))
        .groupBy(date_add(date_col, DAYS_BACK).alias(date_col))
        .agg(F.min(DAYS_BACK).alias("_nearest"), *agg_exprs)
        .where(col("_nearest") == 0)
        .drop("_nearest")
    )


def on_the_day(column: str) -> Column:
    """Return an aggregate that selects the column's value on the last day of the window."""
    return F.max(when(col(DAYS_BACK) == 0, col(column))).alias(column)
