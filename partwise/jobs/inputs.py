"""Input readers and table setup helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise import shop
from partwise.catalog import Table, TableDefinition, Warehouse
from partwise.operators.loading import load_routed
from partwise.plans.loads import LoadRequest, collect_requests
from partwise.sources.datasets import read_dataset
from partwise.sources.delivery import Delivery

# Target month for the single-month jobs.
REPORT_MONTH = {"year": 2024, "month": 1}

DATASET_DEFINITIONS = {
    "sales_data": shop.SALES,
    "user_events": shop.EVENTS,
    "app_logs": shop.LOGS,
}


def create_populated_table(
    warehouse: Warehouse, name: str, definition: TableDefinition, df: DataFrame
) -> Table:
    """Create a table and load ``df`` into it."""
    table = warehouse.create_table(name, definition)
    load_routed(table, df)
    return table


def create_dataset_table(
    spark: SparkSession, data_dir: str, name: str, warehouse: Warehouse | None = None
) -> Table:
    """A new partitioned table that holds all rows of the dataset with that name."""
    df = read_dataset(spark, data_dir, name)
    return create_populated_table(
        warehouse or Warehouse.scratch(spark), name, DATASET_DEFINITIONS[name], df
    )


def ensure_feed_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the table for each current feed, creating any that are missing."""
    return {
        feed: warehouse.ensure_table(name, shop.FEED_DEFINITIONS[feed])
        for feed, name in shop.FEED_TABLES.items()
    }


def read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    manifest = read_dataset(spark, data_dir, "source_files")
    return Delivery.from_frames(manifest, read_dataset(spark, data_dir, "source_lines"))


def read_load_requests(spark: SparkSession, data_dir: str) -> list[LoadRequest]:
    return collect_requests(read_dataset(spark, data_dir, "load_requests"))
