"""Sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwise.jobs.inputs import REPORT_MONTH
from partwise.reports import sales as reports
from partwise.sources.datasets import read_dataset


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count and total amount per month, in chronological order."""
    return reports.monthly_sales(_read_sales(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales count, total and average amount, ordered by total descending."""
    return reports.product_summary(_read_sales(spark, data_dir))


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report month's sales, ordered by id."""
    return reports.sales_detail(_read_sales(spark, data_dir), **REPORT_MONTH)


def product_sales_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per product for the report month."""
    return reports.product_sales_in_month(_read_sales(spark, data_dir), **REPORT_MONTH)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and month, with monthly and yearly subtotals and a grand total."""
    return reports.sales_rollup(_read_sales(spark, data_dir))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by sales amount, with their share of its total."""
    return reports.top_products_per_month(_read_sales(spark, data_dir))


def product_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly sales month over month and year over year."""
    return reports.product_growth(_read_sales(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by sale date, with rolling seven-day and year-to-date totals."""
    return reports.daily_sales_trend(_read_sales(spark, data_dir))


def web_purchases_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile web purchase events with booked sales by month and product."""
    events = read_dataset(spark, data_dir, "user_events")
    return reports.web_purchases_vs_sales(events, _read_sales(spark, data_dir))


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "sales_data")
