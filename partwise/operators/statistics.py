"""Partition statistics: file counts, sizes, row counts and column statistics."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hll_sketch_estimate, when

from partwise.catalog import PartitionSpec, Table
from partwise.catalog.names import sql_name
from partwise.catalog.partitions import in_partitions
from partwise.operators.sketches import distinct_sketch
from partwise.runtime.frames import union_by_name


class StoredStatistics(NamedTuple):
    size_bytes: int
    row_count: int


def count_rows(table: Table, spec: PartitionSpec | None = None) -> DataFrame:
    """Return one row with the ``row_count`` of the selected partitions, or 0 if none match."""
    return table.scan(spec).agg(count("*").alias("row_count"))


def file_inventory(table: Table, partition_filter: Column | None = None) -> DataFrame:
    """List each non-empty data file's partition, ``file_name``, ``size_bytes`` and ``row_count``.

    ``partition_filter`` limits the partitions scanned. No data columns are read.
    """
    df = (
        table.scan()
        if partition_filter is None
        else table.scan().where(partition_filter)
    )
    return df.groupBy(
        *table.definition.partition_names,
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_size").alias("size_bytes"),
    ).agg(count("*").alias("row_count"))


def partition_sizes(table: Table, partition_filter: Column | None = None) -> DataFrame:
    """Return ``row_count``, ``file_count`` and ``size_bytes`` for each non-empty partition."""
    return (
        file_inventory(table, partition_filter)
        .groupBy(table.definition.partition_names)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )


def scan_cost(table: Table, spec: PartitionSpec) -> DataFrame:
    """Return ``partition_sizes`` for the partitions that a scan with this spec would read."""
    return partition_sizes(
        table, in_partitions([table.definition.partition(spec, partial=True)])
    )


def column_statistics(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact column statistics per group.

    Returns ``row_count`` and each column's ``_nulls``, ``_distinct``, ``_min`` and ``_max``. Each
    column is scanned separately and pre-aggregated to value counts, which spreads a large group
    across tasks by value. All statistics are then derived from those counts.
    """

    def compute_stats(name: str) -> DataFrame:
        value_counts_df = df.groupBy(*group_cols, name).agg(count("*").alias("_rows"))
        return value_counts_df.groupBy(*group_cols).agg(
            F.sum("_rows").alias("row_count"),
            F.sum(when(col(name).isNull(), col("_rows")).otherwise(0)).alias(
                f"{name}_nulls"
            ),
            count(name).alias(f"{name}_distinct"),
            F.min(name).alias(f"{name}_min"),
            F.max(name).alias(f"{name}_max"),
        )

    stats_df = union_by_name(map(compute_stats, columns))
    agg_exprs = (
        F.max(name).alias(name) for name in stats_df.columns if name not in group_cols
    )
    return stats_df.groupBy(*group_cols).agg(*agg_exprs)


def estimated_column_statistics(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact ``row_count`` and ``_nulls`` and approximate ``_distinct`` per group.

    Distinct counts are accurate to within a few percent. Only fixed-size sketches are shuffled.
    """
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        *(count_if(col(name).isNull()).alias(f"{name}_nulls") for name in columns),
        *(
            hll_sketch_estimate(distinct_sketch(col(name))).alias(f"{name}_distinct")
            for name in columns
        ),
    )


def analyze(table: Table) -> None:
    """Store every partition's row count and size in the catalog, for the optimizer to use."""
    partition_cols = ", ".join(map(sql_name, table.definition.partition_names))
    table.spark.sql(
        f"ANALYZE TABLE {table.identifier} PARTITION ({partition_cols}) COMPUTE STATISTICS"
    )


def stored_statistics(table: Table, spec: PartitionSpec) -> StoredStatistics | None:
    """Return the statistics ``analyze`` last stored for a partition, or None if there are none."""
    details = table.details(table.definition.partition(spec))
    match = re.fullmatch(
        r"(\d+) bytes, (\d+) rows", details.get("partition_statistics", "")
    )
    return StoredStatistics(*map(int, match.groups())) if match else None
