"""Reports on web events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise.catalog import Warehouse, define_table
from partwise.plans.writes import clustered_by
from partwise.reports import events as reports
from partwise.reports import networks
from partwise.sources.datasets import read_dataset


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events ordered by timestamp, with a formatted event time."""
    return reports.event_timeline(_events(spark, data_dir))


def event_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON event payloads into typed columns in a date-partitioned Parquet table."""
    # Shuffle before parsing, while the rows are still narrow.
    flat_df = reports.flatten_payloads(clustered_by(_events(spark, data_dir), ["date"]))
    definition = define_table(flat_df.drop("date").schema, "date string")
    table = Warehouse.scratch(spark).create_table("flat_events", definition)
    table.append(flat_df, clustered=True)
    return table.scan()


def daily_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type, active users and new users per day."""
    return reports.daily_activity(_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events using logins, logouts and inactivity gaps."""
    return reports.user_sessions(_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per day at each funnel stage: login, view, click and purchase."""
    return reports.funnel(_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first active week."""
    return reports.weekly_retention(_events(spark, data_dir))


def purchase_login_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each purchase to the user's most recent login and its IP address."""
    return reports.purchases_with_login(_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transitions between each user's consecutive page views."""
    return networks.page_transitions(_events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page by its centrality in the page transition graph."""
    return networks.page_importance(_events(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared login IP addresses."""
    return networks.linked_accounts(_events(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "user_events")
