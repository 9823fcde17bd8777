"""Decide whether file-backed rows need a shuffle before a partitioned write."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, spark_partition_id, struct

# Rows clustered by partition produce about one file per task plus one per partition. Up to this
# multiple of that baseline, the extra files cost less than a full shuffle.
MAX_FILE_FACTOR = 2


def clustered_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by ``keys`` if needed, so that each task writes to few table partitions."""
    return clustering_for(rows, keys)(rows)


def clustering_for(
    rows: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that clusters ``rows``, or any subset, so each task writes few partitions.

    Exports and backfills usually arrive in partition order. Scanning only the key columns detects
    this and avoids a full shuffle, so ``rows`` should be read directly from files.
    """
    if rows.rdd.getNumPartitions() <= 1:
        # Without a repartition, a single task would write all partitions sequentially.
        num_tasks = rows.sparkSession.sparkContext.defaultParallelism
        return lambda df: df.repartition(num_tasks, *keys)
    num_files, num_tasks, num_partitions = (
        rows.select(spark_partition_id().alias("_task"), *keys)
        .distinct()
        .agg(count("*"), count_distinct("_task"), count_distinct(struct(*keys)))
        .first()
    )
    is_clustered = num_files <= MAX_FILE_FACTOR * (num_tasks + num_partitions)
    return lambda df: df if is_clustered else df.hint("rebalance", *keys)
