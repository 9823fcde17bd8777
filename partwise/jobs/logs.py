"""Reports on application logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise.jobs.inputs import create_dataset_table
from partwise.reports import logs as reports
from partwise.sources.datasets import read_dataset

SEARCH_PHRASE = "order"
SEARCH_DAYS = ("year=2024,month=1,day=15", "year=2024,month=2,day=14")


def log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings and errors that mention orders, pruning partitions outside the date range."""
    table = create_dataset_table(spark, data_dir, "app_logs")
    return reports.search(table.scan(), SEARCH_PHRASE, *SEARCH_DAYS)


def log_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily records by level, flagging days with over twice the prior week's error rate."""
    return reports.error_spikes(read_dataset(spark, data_dir, "app_logs"))


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message pattern's frequency and the days it was first and last seen."""
    return reports.message_patterns(read_dataset(spark, data_dir, "app_logs"))
