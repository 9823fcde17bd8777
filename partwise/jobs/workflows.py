"""End-to-end workflows: the load queue, the demo, and an introductory analytics walkthrough."""

from __future__ import annotations

import contextlib
import itertools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from partwise import shop
from partwise.catalog import Table, Warehouse
from partwise.demo import run_demo
from partwise.jobs.inputs import (
    REPORT_MONTH,
    ensure_feed_tables,
    create_populated_table,
    read_delivery,
    read_load_requests,
)
from partwise.jobs.maintenance import KEEP_LOGS_FROM
from partwise.operators.journal import LoadJournal
from partwise.operators.load_queue import Loader
from partwise.operators.loading import load_routed, load_valid_files
from partwise.operators.migration import convert_format
from partwise.operators.retention import archive_definition, archive_expired
from partwise.plans.loads import OUTCOME_SCHEMA, Outcome
from partwise.reports.deliveries import reconcile_loads
from partwise.reports.sales import monthly_sales, product_sales_in_month
from partwise.runtime.frames import control_frame, union_by_name
from partwise.runtime.session import map_concurrently
from partwise.sources.datasets import read_dataset

logger = logging.getLogger(__name__)


class _SimulatedCrash(Exception):
    """Raised to abort the loader after rows are written but before the write is journaled."""


def load_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load requests and report what each loaded or why it was rejected."""
    warehouse = Warehouse.scratch(spark)
    ensure_feed_tables(warehouse)
    with read_delivery(spark, data_dir).as_text_files() as files:
        outcomes = Loader(warehouse, files).run(read_load_requests(spark, data_dir))
    return control_frame(spark, outcomes, OUTCOME_SCHEMA).drop("reason", "table_name")


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash halfway through the load queue, then resume from the journal.

    Returns the row count and last request ID for each partition affected by a request.
    """
    warehouse = Warehouse.scratch(spark)
    requests = read_load_requests(spark, data_dir)
    tables = ensure_feed_tables(warehouse)
    journal_dir = (warehouse.root / "journal").uri

    def crash_halfway(completed: int, total: int) -> None:
        if completed > total // 2:
            logger.info(
                "stopping after write %d of %d, before it is recorded", completed, total
            )
            raise _SimulatedCrash

    with read_delivery(spark, data_dir).as_text_files() as files:

        def create_loader() -> Loader:
            return Loader(warehouse, files, journal=LoadJournal(spark, journal_dir))

        with contextlib.suppress(_SimulatedCrash):
            create_loader().run(requests, on_written=crash_halfway)
        outcomes = create_loader().run(requests)

    table_summaries = map_concurrently(
        spark,
        lambda table: _summarize_loaded_partitions(table, outcomes),
        tables.values(),
    )
    return control_frame(
        spark,
        (row for rows in table_summaries for row in rows),
        "table_name string, partition_name string, row_count bigint, last_request_id bigint",
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source files against load requests to find missing or duplicate loads."""
    definitions = {
        name: shop.FEED_DEFINITIONS[feed] for feed, name in shop.FEED_TABLES.items()
    }
    requests = read_load_requests(spark, data_dir)
    return reconcile_loads(read_delivery(spark, data_dir), requests, definitions)


def demo_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the demo on all sales and event files and return each partition's record count."""
    warehouse = Warehouse.scratch(spark)
    reports_dir = (warehouse.root / "reports").uri
    return run_demo(
        warehouse, read_delivery(spark, data_dir), reports_dir, **REPORT_MONTH
    )


def analytics_walkthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the sales table, load January, add and load February, and report on both.

    Returns the union of the ``product`` report for January and the ``month`` report.
    """
    table = Warehouse.scratch(spark).create_table(shop.FEED_TABLES["sales"], shop.SALES)
    january, february = (
        shop.SALES.partition({"year": 2024, "month": month}) for month in (1, 2)
    )
    sales_files = read_delivery(spark, data_dir).of_feeds("sales")
    with sales_files.for_partitions(
        shop.SALES, january, february
    ).as_text_files() as files:
        load_valid_files(table, files.for_partitions(shop.SALES, january))
        table.add_partitions([february], if_not_exists=False)
        load_valid_files(table, files.for_partitions(shop.SALES, february))
    logger.info(
        "%s has partitions %s",
        table.name,
        [partition.name for partition in table.partitions()],
    )

    product_sales = product_sales_in_month(table.scan(), *january.values)
    reports = [
        product_sales.withColumns({"report": lit("product"), **january.literals()}),
        monthly_sales(table.scan()).withColumn("report", lit("month")),
    ]
    columns = "report", "year", "month", "product", "record_count", "total_sales"
    return union_by_name(reports).select(*columns)


def warehouse_across_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate, replace, reload, convert and archive tables, reopening the warehouse between steps.

    Returns the storage format and row count of every partition after a final reopen.
    """
    warehouse = Warehouse.scratch(spark)
    datasets = {
        name: read_dataset(spark, data_dir, name)
        for name in ("sales_data", "user_events", "app_logs")
    }
    table_specs = [
        ("sales_data", shop.SALES, datasets["sales_data"]),
        ("user_events", shop.EVENTS, datasets["user_events"].where(col("date") != "")),
        ("app_logs", shop.LOGS.stored_as("orc"), datasets["app_logs"]),
    ]
    map_concurrently(
        spark, lambda spec: create_populated_table(warehouse, *spec), table_specs
    )

    warehouse.reopened().create_table("sales_data", shop.SALES, replace=True)

    sales = warehouse.reopened().table("sales_data")
    load_routed(sales, read_dataset(spark, data_dir, "sales_revisions"))
    sales.add_partitions([{"year": 2024, "month": 12}])

    convert_format(warehouse.reopened(), "user_events", "parquet")

    logs = warehouse.reopened().table("app_logs")
    archive = logs.warehouse.create_table(
        "logs_archive", archive_definition(logs.definition, 2)
    )
    archive_expired(logs, archive, KEEP_LOGS_FROM)

    def summarize_partitions(table: Table) -> list[tuple]:
        row_counts = table.row_counts(table.partitions())
        storage_format = table.definition.storage_format
        return [
            (table.name.table, partition.name, storage_format, count)
            for partition, count in row_counts.items()
        ]

    return control_frame(
        spark,
        itertools.chain(
            *map_concurrently(
                spark, summarize_partitions, warehouse.reopened().tables()
            )
        ),
        "table_name string, partition_name string, storage_format string, row_count bigint",
    )


def _summarize_loaded_partitions(
    table: Table, outcomes: list[Outcome]
) -> list[tuple[str, str, int, int]]:
    last_request_ids = {
        outcome.partition_name: outcome.request_id
        for outcome in outcomes
        if outcome.table_name == str(table.name)
    }
    row_counts = {
        partition.name: count
        for partition, count in table.row_counts(table.partitions()).items()
    }
    return [
        (table.name.table, name, row_counts.get(name, 0), request_id)
        for name, request_id in last_request_ids.items()
    ]
