"""Compact the small files produced by appends into fewer, larger files."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, pmod

from partwise.catalog import Partition, Table
from partwise.operators.statistics import partition_sizes
from partwise.runtime.frames import null_safe_join_condition

TARGET_FILE_BYTES = 256 * 2**20
MIN_FILE_ROWS = 100_000


def compact(
    table: Table,
    where: Column | None = None,
    *,
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_file_rows: int = MIN_FILE_ROWS,
    sizes: Iterable[tuple[Partition, Row]] | None = None,
) -> list[Partition]:
    """Compact the partitions matching ``where`` in one job and return those rewritten.

    Row contents are unchanged. Partitions at or below their target file count are skipped. Pass
    previously collected ``partition_sizes`` as ``sizes`` to avoid recomputing them.
    """
    table.finish_pending()
    if sizes is None:
        sizes = table.collect_by_partition(partition_sizes(table, where))
    bucketing = table.definition.bucketing

    def target_file_count(stats: Row) -> int:
        num_files = min(
            math.ceil(stats.size_bytes / target_file_bytes),
            stats.row_count // min_file_rows,
        )
        return max(num_files, bucketing.buckets if bucketing else 1)

    file_counts = {
        partition: target_file_count(stats)
        for partition, stats in sizes
        if target_file_count(stats) < stats.file_count
    }
    if file_counts and bucketing:
        table.overwrite(table.scan_partitions(file_counts))
    elif file_counts:
        table.overwrite(_repartition_by_file_counts(table, file_counts), clustered=True)
    return sorted(file_counts, key=Partition.sort_key)


def _repartition_by_file_counts(
    table: Table, file_counts: dict[Partition, int]
) -> DataFrame:
    """Distribute each partition's rows evenly over a dedicated range of tasks."""
    task_offsets = itertools.accumulate(file_counts.values(), initial=0)
    task_ranges = table.partition_frame(
        zip(file_counts, file_counts.values(), task_offsets),
        "_files int, _first_task int",
    )
    # A row's position in its file split is stable across task retries and, unlike a hash of the
    # row, avoids skew when many rows are identical.
    rows = table.scan_partitions(file_counts)
    rows = rows.withColumn("place in split", monotonically_increasing_id())
    task_id = col("_first_task") + pmod(F.hash("place in split"), col("_files"))
    return (
        rows.join(
            broadcast(task_ranges),
            null_safe_join_condition(
                rows, task_ranges, table.definition.partition_names
            ),
        )
        .select(
            *(rows[field.name] for field in table.definition.fields),
            task_id.alias("_task"),
        )
        .repartitionById(sum(file_counts.values()), "_task")
    )
