"""Streaming sinks for partitioned tables. Each returns a writer that is not yet started."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from partwise.catalog import Table
from partwise.catalog.partitions import in_partitions
from partwise.errors import CheckpointError
from partwise.operators.deduplication import append_new_rows
from partwise.operators.intents import WriteIntent, append_with_intents, recover_intents
from partwise.operators.rewriting import upsert
from partwise.runtime.notes import JsonJournal
from partwise.runtime.paths import StoragePath


def append_exactly_once(
    df: DataFrame, table: Table, journal_folder: str
) -> DataStreamWriter:
    """Append each micro-batch exactly once, preserving duplicate rows.

    Spark's built-in file sink offers the same guarantee, but its commit log hides files written by
    other loads or by compaction. This sink keeps the target a regular table. ``journal_folder``
    stores each batch's write intents.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder = StoragePath(table.spark, journal_folder)
        if (folder / str(batch_id + 1)).exists():
            raise CheckpointError(table.name, batch_id)
        journal = JsonJournal(folder / str(batch_id))
        committed_intents = (
            recover_intents(table, (WriteIntent(*fields) for fields in journal[-1]))
            if journal
            else []
        )
        is_committed = in_partitions(
            intent.partition(table) for intent in committed_intents
        )
        remaining_df = batch_df.where(~is_committed.eqNullSafe(True))
        append_with_intents(
            table,
            remaining_df,
            lambda intents: journal.add(committed_intents + intents),
            clustered=True,
        )

    return df.writeStream.foreachBatch(append_batch)


def append_distinct(df: DataFrame, table: Table) -> DataStreamWriter:
    """Append rows, deduplicating against the table no matter how late duplicates arrive."""
    return df.writeStream.foreachBatch(
        lambda batch_df, _: append_new_rows(table, batch_df)
    )


def upsert_aggregate(
    aggregate_df: DataFrame, table: Table, key: Sequence[str]
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table, rewriting only partitions whose groups changed."""
    return aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: upsert(table, updates_df, key)
    )
