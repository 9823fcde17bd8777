"""Crash-safe appends using write intents.

Overwrites are idempotent, but appends are not. An append therefore stages its files and persists
an *intent*, listing their names and sizes, before moving them into the table. During recovery,
those files show whether the append was fully applied, partially applied or not applied. An intent
lists only the appended files, regardless of how many the partition already contains.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from partwise.catalog import Partition, Table
from partwise.errors import VerificationError

logger = logging.getLogger(__name__)


class WriteIntent(NamedTuple):
    """A JSON-serializable description of a pending append to one partition."""

    partition_values: Sequence
    bytes_before: int
    file_sizes: Mapping[str, int]

    def partition(self, table: Table) -> Partition:
        return Partition(
            table.definition.partition_columns, tuple(self.partition_values)
        )


def append_with_intents(
    table: Table,
    rows: DataFrame,
    record_intents: Callable[[list[WriteIntent]], None],
    **options,
) -> None:
    """Append rows, passing one intent per partition to ``record_intents`` before publishing."""
    table.finish_pending()
    with table.staging_table(table.definition) as staging:
        staging.append(rows, **options)
        partitions = staging.partitions()
        table.add_partitions(partitions)
        moves = [
            (staging.folder_of(partition), table.folder_of(partition).make_folder())
            for partition in partitions
        ]
        intents = [
            WriteIntent(
                partition.values,
                target.size(),
                {file.name: file.size() for file in source.glob("part-*")},
            )
            for partition, (source, target) in zip(partitions, moves, strict=True)
        ]
        record_intents(intents)
        for intent, (source, target) in zip(intents, moves, strict=True):
            for name in intent.file_sizes:
                (source / name).move_to(target / name)
    table.files_changed()


def recover_intents(table: Table, intents: Iterable[WriteIntent]) -> list[WriteIntent]:
    """Roll back partial appends after an interruption and return the completed intents.

    If another writer has since modified a partition, leave it untouched and raise
    ``VerificationError``.
    """
    pending = {intent.partition(table): intent for intent in intents}
    table.add_partitions(pending)
    table.refresh()
    completed = []
    for partition, intent in pending.items():
        folder = table.folder_of(partition).make_folder()
        published_files = [
            name for name in intent.file_sizes if (folder / name).exists()
        ]
        if folder.size() != intent.bytes_before + sum(
            map(intent.file_sizes.get, published_files)
        ):
            raise VerificationError(
                f"another writer changed {table.name} {partition.name} during an append"
            )
        if len(published_files) == len(intent.file_sizes):
            completed.append(intent)
        elif published_files:
            _roll_back(table, partition, published_files)
    return completed


def _roll_back(
    table: Table, partition: Partition, published_files: Sequence[str]
) -> None:
    """Rewrite a partition without the files of a partially published append."""
    logger.warning("undoing an unfinished append to %s %s", table.name, partition.name)
    original_rows = table.scan(partition).where(
        ~col("_metadata.file_name").isin(published_files)
    )
    if original_rows.isEmpty():
        table.clear([partition])
    else:
        table.overwrite(original_rows, clustered=True)
