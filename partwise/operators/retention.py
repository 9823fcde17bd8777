"""Move expired partitions from a live table to an archive with coarser partitioning."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from partwise.catalog import Field, Partition, PartitionSpec, Table, TableDefinition
from partwise.catalog.partitions import in_partitions
from partwise.errors import VerificationError

logger = logging.getLogger(__name__)

ARCHIVED_FROM = "archived_from"


def archive_definition(live: TableDefinition, partition_depth: int) -> TableDefinition:
    """Define a Parquet archive partitioned by the first ``partition_depth`` partition columns.

    The remaining partition columns become data columns. ``archived_from`` records each row's
    source file, which distinguishes rows copied by an interrupted run from late-arriving rows for
    a previously archived day.
    """
    return (
        live.coarsened(partition_depth)
        .with_columns(Field(ARCHIVED_FROM, "string"))
        .stored_as("parquet")
    )


def archive_expired(
    live: Table, archive: Table, keep_from: PartitionSpec
) -> list[Partition]:
    """Archive, verify and drop the partitions that sort before ``keep_from``, and return them.

    Safe to rerun after an interruption at any point, provided that the expired partitions weren't
    rewritten in between.
    """
    live.finish_pending()
    cutoff = live.definition.partition(keep_from).values
    expired = [
        partition
        for partition in live.partitions()
        if None not in partition.values and partition.values < cutoff
    ]
    if expired:
        copy_to_archive(live, archive, expired)
        verify_archived(live, archive, expired)
        live.drop_partitions(expired)
        if not live.owns_files:
            logger.warning(
                "%s doesn't own its folders: remove the expired ones, or a recovery of partitions "
                "will register them again",
                live.name,
            )
    return expired


def copy_to_archive(
    live: Table, archive: Table, partitions: Sequence[Partition]
) -> None:
    """Copy the partitions' rows to the archive, replacing any earlier copy of the same files."""
    rows = _with_origin(live, partitions)
    origin_cols = _origin_columns(live)
    depth = len(archive.definition.partition_columns)
    archive_partitions = {
        Partition(partition.fields[:depth], partition.values[:depth])
        for partition in partitions
    }
    archive_partitions.intersection_update(archive.partitions())
    archived_rows = archive.scan_partitions(archive_partitions)
    source_files = rows.select(origin_cols).distinct()

    archived_files = (
        archived_rows.where(in_partitions(partitions)).select(origin_cols).distinct()
    )
    if (
        not archive_partitions
        or archived_files.join(source_files, origin_cols, "left_semi").isEmpty()
    ):
        archive.append(rows, clustered=True)
    else:
        archive.overwrite(
            archived_rows.join(source_files, origin_cols, "left_anti").unionByName(rows)
        )


def verify_archived(
    live: Table, archive: Table, partitions: Sequence[Partition]
) -> None:
    """Raise ``VerificationError`` if any source file's row count differs in the archive."""
    origin_cols = _origin_columns(live)

    def count_rows_by_file(rows: DataFrame) -> DataFrame:
        return rows.groupBy(origin_cols).agg(count("*").alias("_rows"))

    archived_counts = count_rows_by_file(
        archive.scan().where(in_partitions(partitions))
    )
    expected_counts = count_rows_by_file(_with_origin(live, partitions))
    mismatched = live.partitions_of(
        expected_counts.join(archived_counts, [*origin_cols, "_rows"], "left_anti")
    )
    if mismatched:
        raise VerificationError(
            f"{archive.name} doesn't match {live.name} in {mismatched[0].name}"
        )


def _origin_columns(live: Table) -> list[str]:
    return [*live.definition.partition_names, ARCHIVED_FROM]


def _with_origin(live: Table, partitions: Sequence[Partition]) -> DataFrame:
    return live.scan_partitions(partitions).withColumn(
        ARCHIVED_FROM, col("_metadata.file_name")
    )
