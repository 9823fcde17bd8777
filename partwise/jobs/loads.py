"""Jobs that append, overwrite or upsert sales revisions into a populated sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, year

from partwise import shop
from partwise.catalog import PartitionSpec, Warehouse, define_table
from partwise.catalog.partitions import in_partitions
from partwise.functions.times import parse_iso_date
from partwise.jobs.inputs import (
    REPORT_MONTH,
    create_dataset_table,
    create_populated_table,
)
from partwise.operators.loading import load_partition, load_routed
from partwise.operators.rewriting import latest_by_key, upsert
from partwise.reports.audits import overwrite_preview
from partwise.reports.sales import monthly_product_summary
from partwise.sources.datasets import read_dataset

SALES_SUMMARY = define_table(
    "product string, sales_count bigint, total_amount double, avg_amount double, refreshed boolean",
    "year int, month int",
)


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one batch to an existing partition and another to a new partition."""
    table = create_dataset_table(spark, data_dir, "sales_data")
    for spec in ("year=2024,month=01", "year=2024,month=4"):
        load_partition(table, _read_revision_batch(spark, data_dir, spec), spec)
    return table.scan()


def load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the report month with its revision batch, leaving other partitions unchanged."""
    table = create_dataset_table(spark, data_dir, "sales_data")
    load_partition(
        table,
        _read_revision_batch(spark, data_dir, REPORT_MONTH),
        REPORT_MONTH,
        overwrite=True,
    )
    return table.scan()


def load_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamically partition sales by sale month; unparseable dates go to the default partition."""
    sale_date = parse_iso_date(col("sale_date"))
    sales = read_dataset(spark, data_dir, "sales_data")
    sales_with_month = sales.withColumns(
        {"year": year(sale_date), "month": month(sale_date)}
    )
    return create_populated_table(
        Warehouse.scratch(spark), "sales_data", shop.SALES, sales_with_month
    ).scan()


def load_dynamic_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the revised months with a single dynamic partition overwrite."""
    table = create_dataset_table(spark, data_dir, "sales_data")
    load_routed(table, read_dataset(spark, data_dir, "sales_revisions"), overwrite=True)
    return table.scan()


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sale's latest revision by id, moving it across partitions if its month changed."""
    table = create_dataset_table(spark, data_dir, "sales_data")
    revisions = read_dataset(spark, data_dir, "sales_revisions").where(
        col("id").isNotNull()
    )
    upsert(table, latest_by_key(revisions, ["id"], shop.REVISION_PRECEDENCE), ["id"])
    return table.scan()


def sales_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that a backfill would add to or remove from each partition."""
    sales = read_dataset(spark, data_dir, "sales_data")
    return overwrite_preview(
        sales, read_dataset(spark, data_dir, "sales_revisions"), shop.SALES
    )


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a monthly product summary, then recompute only the backfilled months."""

    def build_summary(dataset: str, refreshed: bool) -> DataFrame:
        summary = monthly_product_summary(read_dataset(spark, data_dir, dataset))
        return summary.withColumn("refreshed", lit(refreshed))

    table = Warehouse.scratch(spark).create_table("sales_summary", SALES_SUMMARY)
    table.append(build_summary("sales_data", refreshed=False))
    table.overwrite(build_summary("sales_revisions", refreshed=True))
    return table.scan().select(
        *SALES_SUMMARY.partition_names, *SALES_SUMMARY.column_names
    )


def _read_revision_batch(
    spark: SparkSession, data_dir: str, spec: PartitionSpec
) -> DataFrame:
    """Read one month's sales revisions, excluding the partition columns."""
    revisions = read_dataset(spark, data_dir, "sales_revisions")
    month_revisions = revisions.where(in_partitions([shop.SALES.partition(spec)]))
    return month_revisions.select(shop.SALES.column_names)
