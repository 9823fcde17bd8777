"""End-to-end demo: build the sales and event tables from files and write the demo reports."""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from partwise import shop
from partwise.catalog import Table, TableName, Warehouse
from partwise.operators.loading import load_by_period
from partwise.plans.explain import partition_filters
from partwise.reports.events import event_timeline
from partwise.reports.sales import monthly_sales, product_summary, sales_detail
from partwise.runtime.frames import union_by_name
from partwise.runtime.paths import StoragePath
from partwise.runtime.session import map_concurrently
from partwise.sources.delivery import Delivery
from partwise.sources.layouts import MalformedRecordPolicy

logger = logging.getLogger(__name__)

DATABASE = "demo_db"
TABLES = {
    "sales": TableName(DATABASE, "sales_data"),
    "events": TableName(DATABASE, "user_events"),
}


def run_demo(
    warehouse: Warehouse, delivery: Delivery, report_dir: str, year: int, month: int
) -> DataFrame:
    """Replace both tables, load their feeds, and write every report as Parquet.

    Each run writes its reports to a new subdirectory: ``run-1``, ``run-2`` and so on. ``year`` and
    ``month`` select the month for the detail report. Returns one row per partition with its
    ``record_count`` and, for sales, ``total_sales``.
    """
    spark = warehouse.spark
    run_dirs = (
        StoragePath(spark, report_dir) / f"run-{number}"
        for number in itertools.count(1)
    )
    run_dir = next(path for path in run_dirs if not path.exists())
    with delivery.of_feeds(*TABLES).as_text_files() as files:

        def rebuild_table(feed: str) -> Table:
            definition = shop.FEED_DEFINITIONS[feed]
            comment = f"Demo table of the {feed} feed"
            table = warehouse.create_table(
                TABLES[feed], definition, comment=comment, replace=True
            )
            load_by_period(
                table, files.of_feeds(feed), MalformedRecordPolicy.KEEP_WITH_NULLS
            )
            return table

        sales, events = map_concurrently(spark, rebuild_table, TABLES)

    reports = {
        "sales_columns": sales.describe(),
        "sales_partitions": _partition_names_df(sales),
        "monthly_sales": monthly_sales(sales.scan()),
        "product_summary": product_summary(sales.scan()),
        "sales_detail": sales_detail(sales.scan(), year, month),
        "event_timeline": event_timeline(events.scan()),
    }
    logger.info(
        "the detail report reads only %s", partition_filters(reports["sales_detail"])
    )
    map_concurrently(
        spark, lambda name: reports[name].write.parquet((run_dir / name).uri), reports
    )
    logger.info("reports are in %s", run_dir.uri)
    return union_by_name(
        [
            _summarize_partitions(sales, F.sum("amount").alias("total_sales")),
            _summarize_partitions(events),
        ]
    )


def _partition_names_df(table: Table) -> DataFrame:
    names = ((partition, partition.name) for partition in table.partitions())
    return table.partition_frame(names, "partition_name string")


def _summarize_partitions(table: Table, *aggs: Column) -> DataFrame:
    partition_cols = table.definition.partition_names
    stats_df = (
        table.scan()
        .groupBy(partition_cols)
        .agg(count("*").alias("record_count"), *aggs)
    )
    return (
        _partition_names_df(table)
        .join(stats_df, partition_cols, "left")
        .select(lit(table.name.table).alias("table_name"), "*")
        .drop(*partition_cols)
        .fillna({"record_count": 0})
    )
