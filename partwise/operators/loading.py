"""Load batches and files into partitions.

Partition values are trusted as supplied and are not validated against the dates in the rows.
Loads do not deduplicate.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from partwise.catalog import Partition, PartitionSpec, Table, define_table
from partwise.plans.writes import clustered_by
from partwise.runtime.session import run_concurrently
from partwise.sources.delivery import Delivery, SourceFile
from partwise.sources.files import FILE_ID, LineSource, count_records
from partwise.sources.layouts import (
    RecordLayout,
    MalformedRecordPolicy,
    parse_error_by_feed,
)

logger = logging.getLogger(__name__)

QUARANTINE = define_table(
    "file_id bigint, path string, line string, reason string", "feed string"
)


def load_partition(
    table: Table,
    batch: DataFrame,
    spec: PartitionSpec,
    *,
    overwrite: bool = False,
    create_partition: bool = False,
) -> Partition:
    """Append a batch of data columns to one partition, or overwrite the partition with it.

    Overwriting with an empty batch truncates the partition. ``create_partition`` registers the
    partition even if the batch is empty, and only after the write, so that a failure leaves no
    orphaned partition. The batch is written without a shuffle.
    """
    partition = table.definition.partition(spec)
    rows = batch.select(table.definition.column_names).withColumns(partition.literals())
    if not overwrite:
        table.append(rows, clustered=True)
    elif batch.isEmpty():
        table.clear([partition])
    else:
        table.overwrite(rows, clustered=True)
    if create_partition:
        table.add_partitions([partition])
    return partition


def load_routed(table: Table, rows: DataFrame, *, overwrite: bool = False) -> None:
    """Load stored rows in one job using dynamic partitioning.

    With ``overwrite``, only the partitions present in ``rows`` are replaced.
    """
    write = table.overwrite if overwrite else table.append
    if not table.definition.bucketing:
        rows = clustered_by(rows, table.definition.partition_names)
    write(rows, clustered=True)


def read_for_partitions(
    table: Table,
    source: LineSource,
    targets: Sequence[tuple[Partition, int]],
    on_malformed: MalformedRecordPolicy,
) -> DataFrame:
    """Parse files into table rows in one scan. ``targets`` holds ``(partition, file_id)`` pairs."""
    lines = source.read({file_id for _, file_id in targets})
    partition_lookup = table.partition_frame(targets, "_file bigint").select(
        struct(*table.definition.partition_names).alias("_stamp"),
        col("_file").alias(FILE_ID),
    )
    lines_with_partition = lines.join(broadcast(partition_lookup), FILE_ID).drop(
        FILE_ID
    )
    rows = RecordLayout.of(table.definition).parse(lines_with_partition, on_malformed)
    return rows.select(*table.definition.column_names, "_stamp.*")


def load_by_period(
    table: Table, delivery: Delivery, on_malformed: MalformedRecordPolicy
) -> None:
    """Append each delivered file to the partition for its period, in a single write.

    Partitions are registered even for empty files.
    """
    targets = [
        (file.partition(table.definition), file.file_id) for file in delivery.files
    ]
    if targets:
        table.append(
            read_for_partitions(table, delivery, targets, on_malformed), clustered=True
        )
        table.add_partitions(partition for partition, _ in targets)


def load_valid_files(table: Table, delivery: Delivery) -> list[SourceFile]:
    """Load files by period, rejecting any with a malformed record. Return the rejected files."""
    lines = delivery.read(delivery.file_ids)
    counts = count_records(lines, RecordLayout.of(table.definition)).where(
        col("faults") > 0
    )
    error_counts = {row.file_id: row.faults for row in counts.collect()}
    rejected_files = [file for file in delivery.files if file.file_id in error_counts]
    for file in rejected_files:
        logger.warning(
            "refused %s: %d malformed records", file.path, error_counts[file.file_id]
        )
    load_by_period(
        table,
        delivery.where(lambda file: file.file_id not in error_counts),
        MalformedRecordPolicy.FAIL,
    )
    return rejected_files


def load_or_quarantine(
    tables: Mapping[str, Table], quarantine: Table, delivery: Delivery
) -> None:
    """Load valid records into each feed's table and malformed lines into a ``QUARANTINE`` table."""
    layouts = {
        feed: RecordLayout.of(table.definition) for feed, table in tables.items()
    }
    checked_lines = (
        delivery.of_feeds(*tables)
        .lines()
        .withColumn("reason", parse_error_by_feed(layouts))
    )

    def make_load_task(feed: str):
        return lambda: load_by_period(
            tables[feed], delivery.of_feeds(feed), MalformedRecordPolicy.SKIP
        )

    run_concurrently(
        quarantine.spark,
        lambda: quarantine.append(checked_lines.where(col("reason").isNotNull())),
        *map(make_load_task, tables),
    )
