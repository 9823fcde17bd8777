"""Reports on web events.

Events can be heavily skewed towards one account. Rows are therefore pre-aggregated per user and
day or second, so no window processes more than 86,400 rows per user per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    getbit,
    lit,
    shiftleft,
    sort_array,
    when,
)

from partwise.functions.payloads import PAYLOAD_OK, with_payload_fields
from partwise.functions.times import is_valid_event_time, utc_date, utc_text, week_start
from partwise.operators.sequences import as_of_join
from partwise.operators.sessions import CLOSES, OPENS, START, Sessionizer
from partwise.runtime.frames import sorted_by
from partwise.shop import SESSION_GAP

EVENT_TYPES = ("login", "view", "click", "purchase", "logout")
FUNNEL_STAGES = ("login", "view", "click", "purchase")

# The stage bitmask and a timestamp must fit together in 64 bits.
MAX_FUNNEL_STAGES = 24

# Maps payload keys to output column names.
PAYLOAD_COLUMNS = {
    "ip": "ip",
    "page": "page",
    "element": "element",
    "id": "item_id",
    "session": "session_id",
    "product": "product",
    "amount": "amount",
}


def is_type(event_type: str) -> Column:
    return col("event_type") == event_type


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null user id and a valid timestamp."""
    return events.where(
        col("user_id").isNotNull() & is_valid_event_time(col("timestamp"))
    )


def event_timeline(events: DataFrame) -> DataFrame:
    """Sort events by timestamp, nulls first, and format the timestamp as a UTC string."""
    event_time = utc_text(col("timestamp")).alias("event_time")
    return sorted_by(events, "timestamp").select(
        "user_id", "event_type", "event_data", event_time, "date"
    )


def flatten_payloads(events: DataFrame) -> DataFrame:
    """Replace each event's payload with ``payload_ok`` and the typed ``PAYLOAD_COLUMNS``."""
    fields = (col(key).alias(name) for key, name in PAYLOAD_COLUMNS.items())
    return with_payload_fields(events, list(PAYLOAD_COLUMNS)).select(
        "user_id", "event_type", "timestamp", PAYLOAD_OK, *fields, "date"
    )


def user_aggregates() -> list[Column]:
    """Return the aggregate expressions for a per-user summary."""
    return [
        count("*").alias("event_count"),
        count_if(is_type("purchase")).alias("purchase_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ]


def daily_activity(events: DataFrame) -> DataFrame:
    """Count events by type, active users and first-time users for each date partition."""
    count_columns = ["event_count", *(f"{name}_count" for name in EVENT_TYPES)]
    user_days = events.groupBy("user_id", "date").agg(
        count("*").alias("event_count"),
        *(count_if(is_type(name)).alias(f"{name}_count") for name in EVENT_TYPES),
    )
    is_new = col("user_id").isNotNull() & (col("date") == col("first_date"))
    return (
        user_days.withColumn(
            "first_date", F.min("date").over(Window.partitionBy("user_id"))
        )
        .groupBy("date")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.sum(col("event_count") - sum(map(col, count_columns[1:]))).alias(
                "other_count"
            ),
            count("user_id").alias("active_users"),
            count_if(is_new).alias("new_users"),
        )
    )


def user_sessions(events: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Group each user's events into numbered sessions.

    A login starts a session; a logout or more than ``max_gap`` seconds of inactivity ends it.
    A user's events in the same second always share a session, since their order is unknown.
    """
    flagged_events = filter_attributable_events(events).select(
        "user_id",
        col("timestamp").alias(START),
        is_type("login").eqNullSafe(True).alias(OPENS),
        is_type("logout").eqNullSafe(True).alias(CLOSES),
        lit(1).alias("event_count"),
        when(is_type("purchase"), 1).otherwise(0).alias("purchase_count"),
    )
    sessionizer = Sessionizer("user_id", max_gap, ["event_count", "purchase_count"])
    return sessionizer.sessions(sessionizer.spans(flagged_events))


def funnel(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Count users per UTC day who reach each stage in order, at strictly increasing timestamps.

    Greedily matching each stage to its earliest event is optimal, so one pass per user and day is
    enough. The pass is over distinct seconds, which caps it at 86,400 elements for any user.
    """
    if not 0 < len(stages) <= MAX_FUNNEL_STAGES:
        raise ValueError(f"a funnel has 1 to {MAX_FUNNEL_STAGES} stages")
    # Pack each second into one integer: timestamp in the high bits, stage bitmask in the low bits.
    stage_bits = sum(
        when(is_type(name), 1 << n).otherwise(0) for n, name in enumerate(stages)
    )
    packed_seconds = (
        filter_attributable_events(events)
        .where(col("event_type").isin(*stages))
        .groupBy("user_id", "timestamp")
        .agg(
            (shiftleft("timestamp", len(stages) + 1) + bit_or(stage_bits)).alias(
                "second"
            )
        )
    )
    sorted_seconds = sort_array(collect_list("second"))
    stages_reached = aggregate(
        sorted_seconds, lit(0), lambda acc, x: acc + getbit(x, acc)
    )
    user_counts = [
        count_if(col("reached") >= stage_number).alias(f"{name}_users")
        for stage_number, name in enumerate(stages, start=1)
    ]
    return (
        packed_seconds.groupBy("user_id", utc_date(col("timestamp")).alias("day"))
        .agg(stages_reached.alias("reached"))
        .where(col("reached") > 0)
        .groupBy(col("day").cast("string").alias("event_day"))
        .agg(*user_counts)
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users and retention, with cohorts defined by first active week."""
    week = week_start(utc_date(col("timestamp")))
    user_weeks = (
        filter_attributable_events(events)
        .select("user_id", week.alias("week"))
        .distinct()
    )
    cohorts = (
        user_weeks.withColumn(
            "cohort", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            col("cohort").cast("string").alias("cohort_week"),
            (datediff("week", "cohort") / 7).cast("int").alias("week_offset"),
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_users", cohort_size).withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def purchases_with_login(events: DataFrame) -> DataFrame:
    """Enrich each purchase with the timestamp and IP of the user's latest login at or before it."""
    purchases = events.where(is_type("purchase")).select(
        "user_id", "timestamp", "event_data"
    )
    logins = (
        with_payload_fields(
            filter_attributable_events(events).where(is_type("login")), ["ip"]
        )
        .groupBy("user_id", "timestamp")
        .agg(F.min("ip").alias("ip"))
    )
    joined = as_of_join(purchases, logins, "user_id", "timestamp", "login")
    login = when(is_valid_event_time(col("timestamp")), col("login"))
    return with_payload_fields(joined, ["product", "amount"]).select(
        "user_id",
        "timestamp",
        "product",
        "amount",
        login["timestamp"].alias("login_timestamp"),
        login["ip"].alias("login_ip"),
    )
