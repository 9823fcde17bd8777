"""Approximate aggregation jobs that accept bounded error to avoid shuffling rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from partwise.catalog import Warehouse, define_table
from partwise.functions.times import parse_iso_date
from partwise.operators import sketches
from partwise.operators.statistics import estimated_column_statistics
from partwise.runtime.frames import union_by_name
from partwise.sources.datasets import read_dataset

DAILY_SKETCHES = define_table("day date, sketch binary", "year int")
ACTIVE_USER_SPANS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
BUCKETING_CANDIDATES = (("user_events", "user_id"), ("sales_data", "product"))
HOT_KEY_MIN_SHARE = 0.01


def partition_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column statistics per event partition, with approximate distinct counts."""
    events_df = read_dataset(spark, data_dir, "user_events")
    return estimated_column_statistics(
        events_df, ["date"], ["user_id", "event_data", "timestamp"]
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and merge them to estimate 1-, 7- and 30-day active users."""
    daily_sketches_df = (
        read_dataset(spark, data_dir, "user_events")
        .where(col("user_id").isNotNull())
        .groupBy("date")
        .agg(sketches.distinct_sketch(col("user_id")).alias("sketch"))
        .withColumn("day", parse_iso_date(col("date")))
        .withColumn("year", year("day"))
    )
    table = Warehouse.scratch(spark).create_table("daily_users", DAILY_SKETCHES)
    table.append(daily_sketches_df)
    return sketches.trailing_distinct(table.scan(), ACTIVE_USER_SPANS).select(
        col("day").cast("string").alias("date"), *ACTIVE_USER_SPANS
    )


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale amounts per month."""
    sales_df = read_dataset(spark, data_dir, "sales_data")
    return sketches.estimated_quantiles(
        sales_df, ["year", "month"], "amount", AMOUNT_QUANTILES
    )


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in candidate bucketing columns to detect skew before choosing a layout."""
    return union_by_name(
        sketches.frequent_values(
            read_dataset(spark, data_dir, dataset), column, HOT_KEY_MIN_SHARE
        ).select(
            lit(f"{dataset}.{column}").alias("key_column"),
            col("value").cast("string").alias("key_value"),
            "estimated_rows",
            "total_rows",
        )
        for dataset, column in BUCKETING_CANDIDATES
    )
