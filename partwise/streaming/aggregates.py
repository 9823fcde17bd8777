"""Running counts over event and log streams. These also work on batch DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    month,
    year,
)

from partwise.catalog import define_table
from partwise.functions.payloads import with_payload_fields
from partwise.functions.text import log_level
from partwise.functions.times import HOUR, is_valid_event_time, period_start, utc_date

HOURLY_EVENTS = define_table(
    "hour_start bigint, event_type string, event_count bigint, late_count bigint, "
    "total_amount double",
    "year int, month int",
)
HOURLY_EVENTS_KEY = ("year", "month", "hour_start", "event_type")

DAILY_LEVELS = define_table(
    "day int, level string, record_count bigint", "year int, month int"
)
DAILY_LEVELS_KEY = ("year", "month", "day", "level")


def hourly_event_counts(events_df: DataFrame) -> DataFrame:
    """Count events and late events, and sum payload amounts, per UTC hour and event type.

    An event is late if its ``date`` partition is after the UTC date of its timestamp.
    """
    event_time = col("timestamp")
    hour_date = utc_date(greatest("hour_start", lit(1)))
    return (
        with_payload_fields(
            events_df.where(is_valid_event_time(event_time)), ["amount"]
        )
        .groupBy(period_start(event_time, HOUR).alias("hour_start"), "event_type")
        .agg(
            count("*").alias("event_count"),
            count_if(col("date") > utc_date(event_time).cast("string")).alias(
                "late_count"
            ),
            F.sum("amount").alias("total_amount"),
        )
        .withColumns({"year": year(hour_date), "month": month(hour_date)})
    )


def daily_level_counts(logs_df: DataFrame) -> DataFrame:
    """Count records per day and log level. A missing or unknown level counts as ``OTHER``."""
    level = coalesce(log_level(col("level")), lit("OTHER"))
    return logs_df.groupBy("year", "month", "day", level.alias("level")).agg(
        count("*").alias("record_count")
    )
