"""Data quality audits: mispartitioned rows, duplicate keys, partition gaps and overwrite diffs."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    grouping,
    lit,
    median,
    month,
    struct,
    when,
    year,
)

from partwise.catalog import TableDefinition
from partwise.catalog.partitions import collect_by_partition, in_partitions
from partwise.functions.times import parse_iso_date
from partwise.runtime.frames import control_frame, union_by_name
from partwise.runtime.scratch import materialize


def misfiled_sales(sales: DataFrame) -> DataFrame:
    """Count and sum each partition's sales by how the sale date compares with the partition month.

    The ``verdict`` is ``ok``, ``late`` (dated in an earlier month), ``early``, ``bad_date`` or
    ``missing``. Sales are grouped by date string first, so each is parsed once per partition.
    """
    raw_date = col("sale_date")
    parsed_date = col("day")
    sale_month = struct(
        year(parsed_date).alias("year"), month(parsed_date).alias("month")
    )
    partition_month = struct("year", "month")
    status = (
        when(raw_date.isNull() | (raw_date == ""), "missing")
        .when(parsed_date.isNull(), "bad_date")
        .when(sale_month < partition_month, "late")
        .when(sale_month > partition_month, "early")
        .otherwise("ok")
    )
    return (
        sales.groupBy("year", "month", "sale_date")
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
        .withColumn("day", parse_iso_date(raw_date))
        .groupBy("year", "month", status.alias("verdict"))
        .agg(F.sum("rows").alias("row_count"), F.sum("amount").alias("total_amount"))
    )


def key_conflicts(df: DataFrame, definition: TableDefinition, key: str) -> DataFrame:
    """Find and classify duplicate non-null keys.

    The ``kind`` is ``conflict`` if the other data columns differ, otherwise ``scattered`` if the
    rows span several partitions, otherwise a harmless ``repeat``. Duplicates are rare, so they are
    identified from the key column alone before full rows are compared.
    """
    value_cols = [name for name in definition.column_names if name != key]
    partition_cols = definition.partition_names
    df = df.where(col(key).isNotNull())
    duplicate_keys_df = (
        df.groupBy(key).agg(count("*").alias("rows")).where(col("rows") > 1)
    )
    variants_df = (
        df.join(materialize(duplicate_keys_df.select(key)), key, "left_semi")
        .groupingSets(
            [[key, *value_cols], [key, *partition_cols]],
            key,
            *value_cols,
            *partition_cols,
        )
        .agg(
            count("*").alias("rows"),
            (grouping(partition_cols[0]) == 0).alias("is_partition"),
        )
    )
    is_partition = col("is_partition")
    kind = (
        when(col("version_count") > 1, "conflict")
        .when(col("partition_count") > 1, "scattered")
        .otherwise("repeat")
    )
    return (
        variants_df.groupBy(key)
        .agg(
            F.sum(when(is_partition, col("rows"))).alias("row_count"),
            count_if(~is_partition).alias("version_count"),
            count_if(is_partition).alias("partition_count"),
        )
        .withColumn("kind", kind)
    )


def overwrite_preview(
    existing_df: DataFrame, batch_df: DataFrame, definition: TableDefinition
) -> DataFrame:
    """Return the rows whose occurrence count would change if the batch overwrote its partitions.

    Only the partitions present in ``batch_df`` are read from ``existing_df``.
    """
    columns = [*definition.partition_names, *definition.column_names]
    partitions_df = batch_df.select(definition.partition_names).distinct()
    partition_filter = in_partitions(
        dict(collect_by_partition(partitions_df, definition.partition_columns))
    )
    is_new = col("is_new")
    tagged_dfs = [
        existing_df.where(partition_filter).select(
            *columns, lit(False).alias("is_new")
        ),
        batch_df.select(*columns, lit(True).alias("is_new")),
    ]
    return (
        union_by_name(tagged_dfs)
        .groupBy(columns)
        .agg(count_if(~is_new).alias("old_count"), count_if(is_new).alias("new_count"))
        .where(col("old_count") != col("new_count"))
    )


def partition_gaps(
    daily_counts: Mapping[str, DataFrame],
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Classify each table and day in the inclusive range as ``missing``, ``thin`` or ``ok``.

    Each input DataFrame has ``day`` and ``count`` columns. A day is ``thin`` if its row count is
    below half the median of the table's non-empty days in the range.
    """
    counts_df = union_by_name(
        df.select(lit(name).alias("table_name"), "day", "count")
        for name, df in daily_counts.items()
    )
    calendar_rows = [
        (name, day, 0)
        for name in daily_counts
        for day in _date_range(start_date, end_date)
    ]
    calendar_df = control_frame(
        counts_df.sparkSession, calendar_rows, "table_name string, day date, count long"
    )
    row_count = col("row_count")
    median_count = median(when(row_count > 0, row_count)).over(
        Window.partitionBy("table_name")
    )
    state = (
        when(row_count == 0, "missing")
        .when(row_count < median_count / 2, "thin")
        .otherwise("ok")
    )
    return (
        union_by_name([counts_df, calendar_df.withColumn("in_range", lit(True))])
        .groupBy("table_name", col("day").cast("string").alias("date"))
        .agg(F.sum("count").alias("row_count"), bool_or("in_range").alias("in_range"))
        .where("in_range")
        .select("table_name", "date", row_count, state.alias("state"))
    )


def _date_range(start: datetime.date, end: datetime.date) -> Sequence[datetime.date]:
    return [
        start + datetime.timedelta(offset) for offset in range((end - start).days + 1)
    ]
