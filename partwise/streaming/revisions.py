"""Maintain the latest version of each row from a stream of out-of-order revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from partwise.catalog import Field, Table, TableDefinition, TableName, Warehouse
from partwise.errors import CheckpointError
from partwise.operators.rewriting import latest_by_key, upsert_stored
from partwise.runtime.frames import union_by_name

REVISION_COUNT = "revision_count"
_PREVIOUS_PARTITION = "previous_partition"
_BATCH_ID_FIELD = Field("batch_id", "bigint")


class RevisionStore:
    """A table with one row per key, holding its latest revision and its revision count.

    Rows can move between partitions, so an interrupted write could lose the count that a replay
    needs. Each batch's merged rows are therefore staged in a ``pending`` table first, along with
    their previous partitions. A replay reapplies those staged rows.
    """

    def __init__(
        self, table: Table, pending: Table, key: str, precedence: Sequence[str]
    ):
        self.table = table
        self.pending = pending
        self.key = key
        self.precedence = precedence

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        name: TableName | str,
        definition: TableDefinition,
        key: str,
        precedence: Sequence[str],
    ) -> RevisionStore:
        """Get or create both tables. ``precedence`` ranks revisions by all non-key columns."""
        name = TableName.parse(name)
        target_definition = definition.with_columns(Field(REVISION_COUNT, "bigint"))
        partition_ddl = ",".join(
            f"{field.name}:{field.value_type}" for field in definition.partition_columns
        )
        pending_definition = TableDefinition(
            (
                *target_definition.fields,
                Field(_PREVIOUS_PARTITION, f"struct<{partition_ddl}>"),
            ),
            (_BATCH_ID_FIELD,),
        )
        table = warehouse.ensure_table(name, target_definition)
        pending = warehouse.ensure_table(
            name.with_suffix("__pending"), pending_definition
        )
        return cls(table, pending, key, precedence)

    def sink(self, revisions_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that merges each micro-batch."""
        return revisions_df.writeStream.foreachBatch(self.merge)

    def merge(self, revisions_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Revisions with a null key are ignored."""
        batch_partition = self.pending.definition.partition(
            {_BATCH_ID_FIELD.name: batch_id}
        )
        pending_partitions = self.pending.partitions()
        if (
            pending_partitions
            and pending_partitions[-1].values > batch_partition.values
        ):
            raise CheckpointError(self.table.name, batch_id)

        if batch_partition not in pending_partitions:
            merged_df = self._merged(revisions_df.where(col(self.key).isNotNull()))
            self.pending.overwrite(
                merged_df.withColumns(batch_partition.literals()), clustered=True
            )
        updates_df = self.pending.scan(batch_partition)
        previous_partitions_df = updates_df.where(
            col(_PREVIOUS_PARTITION).isNotNull()
        ).select(f"{_PREVIOUS_PARTITION}.*")
        upsert_stored(
            self.table,
            updates_df,
            [self.key],
            self.table.partitions_of(previous_partitions_df),
        )
        self.pending.drop_partitions(
            partition
            for partition in pending_partitions
            if partition != batch_partition
        )

    def _merged(self, revisions_df: DataFrame) -> DataFrame:
        """Return the new state of each revised row. This is the only full table scan."""
        existing_df = self.table.scan().join(
            revisions_df.select(self.key).distinct(), self.key, "left_semi"
        )
        candidate_dfs = [
            existing_df.withColumn(
                _PREVIOUS_PARTITION, struct(*self.table.definition.partition_names)
            ),
            revisions_df.withColumn(REVISION_COUNT, lit(1)).select(existing_df.columns),
        ]
        aggregates = F.sum(REVISION_COUNT).alias(REVISION_COUNT), F.max(
            _PREVIOUS_PARTITION
        ).alias(_PREVIOUS_PARTITION)
        return latest_by_key(
            union_by_name(candidate_dfs), [self.key], self.precedence, *aggregates
        )
