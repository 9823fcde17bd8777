"""Reports on application logs. Log levels are trimmed and parsed case-insensitively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from partwise.catalog import PartitionSpec
from partwise.catalog.partitions import between
from partwise.functions.text import (
    LOG_LEVELS,
    contains_ignoring_case,
    log_level,
    message_pattern,
)
from partwise.functions.times import calendar_date
from partwise.operators.trailing import DAYS_BACK, on_the_day, rolling_aggregate
from partwise.shop import LOGS

_DAY = ("year", "month", "day")


def search(
    logs: DataFrame,
    phrase: str,
    first_day: PartitionSpec,
    last_day: PartitionSpec,
    levels: Sequence[str] = ("WARN", "ERROR"),
) -> DataFrame:
    """Filter logs by date range, level and a case-insensitive phrase match on the message."""
    return logs.where(
        between(LOGS.partition(first_day), LOGS.partition(last_day))
        & log_level(col("level")).isin(*levels)
        & contains_ignoring_case(col("message"), phrase)
    )


def error_spikes(logs: DataFrame, baseline_days: int = 7, factor: int = 2) -> DataFrame:
    """Count records by level for each calendar day and flag spikes in the error rate.

    A spike is an error rate above ``factor`` times that of the preceding ``baseline_days`` days.
    """
    level = col("level")
    counts = {
        "record_count": F.count("*"),
        **{f"{name.lower()}_count": count_if(level == name) for name in LOG_LEVELS},
        "other_count": count_if(level.isNull()),
    }
    daily_counts = (
        logs.withColumn("level", log_level(level))
        .groupBy(*_DAY)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("date", calendar_date(*map(col, _DAY)))
    )

    def sum_over_baseline(column: str) -> Column:
        return F.sum(when(col(DAYS_BACK) > 0, col(column)))

    def multiply(left: str, right: str) -> Column:
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    with_baseline = rolling_aggregate(
        daily_counts,
        "date",
        baseline_days + 1,
        *map(on_the_day, (*_DAY, *counts)),
        sum_over_baseline("error_count").alias("past_errors"),
        sum_over_baseline("record_count").alias("past_records"),
    )
    # Cross-multiply so that rounding can't turn a rate exactly at the threshold into a spike.
    is_spike = multiply("error_count", "past_records") > factor * multiply(
        "past_errors", "record_count"
    )
    return with_baseline.select(
        *_DAY,
        *counts,
        (col("error_count") / col("record_count")).alias("error_share"),
        (col("past_errors") / col("past_records")).alias("baseline_share"),
        coalesce(is_spike, lit(False)).alias("is_spike"),
    )


def message_patterns(logs: DataFrame) -> DataFrame:
    """Count records per ``message_pattern``, with the first and last day seen as ``yyyymmdd``."""
    year, month, day = (col(name).cast("bigint") for name in _DAY)
    date_key = year * 10_000 + month * 100 + day
    return (
        logs.where(col("message").isNotNull())
        .groupBy(message_pattern(col("message")).alias("pattern"), *_DAY)
        .agg(
            F.count("*").alias("records"),
            count_if(log_level(col("level")) == "ERROR").alias("errors"),
        )
        .groupBy("pattern")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("errors").alias("error_count"),
            F.count("*").alias("day_count"),
            F.min(date_key).alias("first_day"),
            F.max(date_key).alias("last_day"),
        )
    )
