"""Sessionize a stream in which events may arrive arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from partwise.catalog import Partition, Table, define_table
from partwise.errors import CheckpointError
from partwise.functions.times import DAY, period_start
from partwise.operators.sessions import (
    CLOSES,
    END,
    OPENS,
    SESSION_NO,
    START,
    Sessionizer,
)
from partwise.reports.events import filter_attributable_events
from partwise.shop import SESSION_GAP

PARTIAL_SESSIONS = define_table(
    "user_id bigint, start_timestamp bigint, end_timestamp bigint, event_count bigint",
    "first_batch bigint, last_batch bigint",
)


class SessionStore:
    """Sessions backed by a ``PARTIAL_SESSIONS`` table with one partition per micro-batch.

    A batch never reads or rewrites existing data, so its cost depends only on its own size, and a
    replay just overwrites its partition. Partial sessions are merged on read. ``compact`` merges
    older batches into one partition. Always reopen a table with its original ``max_gap``.
    """

    def __init__(
        self, table: Table, max_gap: int = SESSION_GAP, slice_seconds: int = DAY
    ):
        if max_gap < 1 or slice_seconds % max_gap:
            raise ValueError("a slice must be a whole number of gaps")
        self.table = table
        self.sessionizer = Sessionizer(
            "user_id", max_gap, ["event_count"], slice_seconds
        )

    def sink(self, events_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that merges each micro-batch."""
        return events_df.writeStream.foreachBatch(self.merge)

    def merge(self, events_df: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch. Events without a user or a valid timestamp are ignored."""
        if any(partition.values[1] > batch_id for partition in self.table.partitions()):
            raise CheckpointError(self.table.name, batch_id)
        self._store(
            self._bursts(filter_attributable_events(events_df)), batch_id, batch_id
        )

    def sessions(self) -> DataFrame:
        """Return the current sessions."""
        return self.sessionizer.sessions(self._spans(self._live())).drop(SESSION_NO)

    def compact(self) -> None:
        """Merge the partial sessions of all batches but the last, which may still be replayed."""
        partitions_to_compact = self._live()[:-1]
        if len(partitions_to_compact) > 1:
            partial_sessions_df = self.sessionizer.pieces(
                self._spans(partitions_to_compact)
            )
            self._store(
                partial_sessions_df,
                partitions_to_compact[0].values[0],
                partitions_to_compact[-1].values[1],
            )
        self.table.drop_partitions(
            set(self.table.partitions()).difference(self._live())
        )

    def _live(self) -> list[Partition]:
        """Return the partitions in batch order, excluding those superseded by compaction."""
        active_partitions: list[Partition] = []
        for partition in sorted(
            self.table.partitions(), key=lambda p: (p.values[0], -p.values[1])
        ):
            if (
                not active_partitions
                or partition.values[0] > active_partitions[-1].values[1]
            ):
                active_partitions.append(partition)
        return active_partitions

    def _store(
        self, partial_sessions_df: DataFrame, first_batch: int, last_batch: int
    ) -> None:
        partition = Partition(
            PARTIAL_SESSIONS.partition_columns, (first_batch, last_batch)
        )
        self.table.overwrite(
            partial_sessions_df.withColumns(partition.literals()), clustered=True
        )

    def _spans(self, partitions: list[Partition]) -> DataFrame:
        boundary_flags = {OPENS: lit(False), CLOSES: lit(False)}
        return self.table.scan_partitions(partitions).withColumns(boundary_flags)

    def _bursts(self, events_df: DataFrame) -> DataFrame:
        """Pre-aggregate by user and ``max_gap`` window, as such events always share a session."""
        return (
            events_df.groupBy(
                "user_id", period_start(col("timestamp"), self.sessionizer.max_gap)
            )
            .agg(
                F.min("timestamp").alias(START),
                F.max("timestamp").alias(END),
                count("*").alias("event_count"),
            )
            .select("user_id", START, END, "event_count")
        )
