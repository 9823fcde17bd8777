"""Jobs that define tables, store rows in each format, and list and scan partitions."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from partwise import shop
from partwise.catalog import TableName, Warehouse
from partwise.catalog.formats import is_unsafe_for_text_format
from partwise.catalog.table import DESCRIPTION_SCHEMA
from partwise.jobs.inputs import (
    DATASET_DEFINITIONS,
    REPORT_MONTH,
    create_dataset_table,
    create_populated_table,
)
from partwise.operators.bucketing import (
    aggregate_by_bucket_key,
    append_bucketed,
    bucket_count,
)
from partwise.operators.creation import TableRequest, run_table_requests
from partwise.operators.loading import load_routed
from partwise.operators.sql_queue import SqlRequest, run_sql_requests
from partwise.operators.statistics import count_rows, scan_cost
from partwise.reports.events import user_aggregates
from partwise.runtime.frames import collect_control, control_frame
from partwise.runtime.session import map_concurrently, run_concurrently
from partwise.sources.datasets import dataset_path, read_dataset

logger = logging.getLogger(__name__)

DAILY_OVERVIEW = """
    SELECT day, sum(sales) AS sales, sum(revenue) AS revenue,
           sum(web_purchases) AS web_purchases, sum(errors) AS errors
    FROM (
        SELECT sale_date AS day, 1 AS sales, amount AS revenue, 0 AS web_purchases, 0 AS errors
        FROM sales_data
        WHERE year = :year AND month = :month
        UNION ALL
        SELECT date, 0, NULL, 1, 0
        FROM user_events
        WHERE event_type = 'purchase'
        UNION ALL
        SELECT format_string('%04d-%02d-%02d', year, month, day), 0, NULL, 0, 1
        FROM app_logs
        WHERE year = :year AND month = :month AND level = 'ERROR'
    )
    WHERE day LIKE format_string('%04d-%02d-__', :year, :month)
    GROUP BY day
    ORDER BY day
"""


def create_partitioned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all table requests against an empty warehouse and describe the resulting tables."""
    rows = collect_control(
        read_dataset(spark, data_dir, "table_requests"), "table requests"
    )
    requests = [TableRequest(**row.asDict()) for row in rows]
    description_rows = []
    for request_id, table in run_table_requests(
        Warehouse.scratch(spark), requests
    ).items():
        logger.info(
            "%s lies at %s with partitions %s",
            table,
            table.location,
            table.partitions(),
        )
        table_metadata = (table.definition.storage_format, request_id)
        description_rows += [
            (*table.name, *column, *table_metadata)
            for column in table.definition.describe()
        ]
    return control_frame(
        spark,
        description_rows,
        f"database_name string, table_name string, {DESCRIPTION_SCHEMA}, "
        "storage_format string, request_id bigint",
    )


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the populated sales table from revisions, dropping all old rows and partitions."""
    warehouse = Warehouse.scratch(spark)
    old_table = create_dataset_table(spark, data_dir, "sales_data", warehouse)
    table = warehouse.create_table(old_table.name, old_table.definition, replace=True)
    load_routed(table, read_dataset(spark, data_dir, "sales_revisions"))
    return table.scan()


def parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales to a Parquet table partitioned by month and read them back."""
    return create_dataset_table(spark, data_dir, "sales_data").scan()


def orc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events to a daily ORC table and read them back, keeping the date as a string."""
    return create_dataset_table(spark, data_dir, "user_events").scan()


def text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write logs as portable plain text, quarantining rows that are unsafe for that format.

    Rejected rows are written unchanged to the Parquet table ``app_logs_rejected``.
    """
    warehouse = Warehouse.scratch(spark)
    logs = read_dataset(spark, data_dir, "app_logs")
    is_unsafe = reduce(
        or_, (is_unsafe_for_text_format(col(name)) for name in shop.LOGS.column_names)
    )
    rejected_definition = shop.LOGS.coarsened(2).stored_as("parquet")
    table, _ = run_concurrently(
        spark,
        lambda: create_populated_table(
            warehouse, "app_logs", shop.LOGS, logs.where(~is_unsafe)
        ),
        lambda: create_populated_table(
            warehouse, "app_logs_rejected", rejected_definition, logs.where(is_unsafe)
        ),
    )
    return table.scan()


def bucketed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events bucketed by user and aggregate per user without a shuffle."""
    events = read_dataset(spark, data_dir, "user_events")
    num_dates = events.select("date").distinct().count()
    num_buckets = bucket_count(
        dataset_path(spark, data_dir, "user_events").size(), num_dates
    )
    definition = shop.EVENTS.bucketed(num_buckets, "user_id")
    table = Warehouse.scratch(spark).create_table("user_events", definition)
    return aggregate_by_bucket_key(
        table, *user_aggregates(), hot=append_bucketed(table, events)
    )


def partition_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-create a partition for each month of the report year and list the table's partitions."""
    table = create_dataset_table(spark, data_dir, "sales_data")
    added = table.add_partitions(
        {**REPORT_MONTH, "month": month} for month in range(1, 13)
    )
    partitions_df = table.partition_frame(
        ((partition, partition in added) for partition in table.partitions()),
        "was_added boolean",
    )
    row_counts = table.scan().groupBy("year", "month").count()
    return partitions_df.join(row_counts, ["year", "month"], "left").select(
        "year", "month", coalesce("count", lit(0)).alias("row_count"), "was_added"
    )


def partition_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions of the sales, event and log tables using only catalog metadata."""
    warehouse = Warehouse.scratch(spark)
    datasets = {
        name: read_dataset(spark, data_dir, name) for name in DATASET_DEFINITIONS
    }
    datasets["user_events"] = datasets["user_events"].where(col("date") != "")

    def populate_table(name: str) -> None:
        create_populated_table(
            warehouse, name, DATASET_DEFINITIONS[name], datasets[name]
        )

    map_concurrently(spark, populate_table, datasets)
    partition_rows = [
        (table.name.table, partition.name)
        for table in warehouse.tables()
        for partition in table.partitions()
    ]
    return control_frame(
        spark, partition_rows, "table_name string, partition_name string"
    )


def partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows in the report month's partition, pruning all other partitions."""
    return create_dataset_table(spark, data_dir, "sales_data").scan(REPORT_MONTH)


def partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the report month's partition."""
    return count_rows(create_dataset_table(spark, data_dir, "sales_data"), REPORT_MONTH)


def pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows, files and bytes read by a scan of January partitions across all years."""
    return scan_cost(create_dataset_table(spark, data_dir, "sales_data"), {"month": 1})


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = DAILY_OVERVIEW
) -> DataFrame:
    """Run SQL over the partitioned sales, event and log tables; defaults to a daily overview.

    The named parameters ``:year`` and ``:month`` are bound to the report month.
    """
    return _sql_warehouse(spark, data_dir, DATASET_DEFINITIONS).sql(
        statement, **REPORT_MONTH
    )


def sql_request_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all users' SQL statements in order and return their result rows or errors."""
    table_names = "analytics.sales_data", "analytics.user_events", "default.app_logs"
    rows = collect_control(
        read_dataset(spark, data_dir, "sql_requests"), "SQL requests"
    )
    return run_sql_requests(
        _sql_warehouse(spark, data_dir, table_names), (SqlRequest(*row) for row in rows)
    )


def _sql_warehouse(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> Warehouse:
    """Load datasets into an isolated warehouse where SQL can query them by name, in UTC."""
    warehouse = Warehouse.isolated(spark)
    session = warehouse.spark
    session.conf.set("spark.sql.session.timeZone", "UTC")

    def populate_table(name: str) -> None:
        dataset = TableName.parse(name).table
        create_populated_table(
            warehouse,
            name,
            DATASET_DEFINITIONS[dataset],
            read_dataset(session, data_dir, dataset),
        )

    map_concurrently(session, populate_table, table_names)
    return warehouse
