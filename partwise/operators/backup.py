"""Incremental backup and restore for partitioned tables."""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.catalog import Partition, Table, TableDefinition, TableName, Warehouse
from partwise.catalog.fields import Field, schema_ddl
from partwise.catalog.partitions import in_partitions
from partwise.catalog.statements import CreateTable
from partwise.errors import SourceNotFoundError, VerificationError
from partwise.functions.hashing import multiset_checksum
from partwise.operators.statistics import file_inventory
from partwise.runtime.frames import union_by_name
from partwise.runtime.notes import JsonJournal
from partwise.runtime.paths import StoragePath


class _ManifestEntry(NamedTuple):
    """A partition's row count, checksum of file names and sizes, and backup copy directory."""

    rows: int = 0
    files: str | None = None
    copy: str | None = None


class Backup(NamedTuple):
    number: int
    copied: list[Partition]


class BackupSet:
    """Versioned backups of one table, stored outside the table's location.

    A backup is a manifest of the table's definition and partitions. It references new Parquet
    copies of partitions whose files have changed, and existing copies of the rest. Backups are
    immutable and the manifest is written last, so a failed backup leaves earlier ones intact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = StoragePath(spark, folder).qualified()

    def take(self, table: Table) -> Backup:
        """Back up the table. Unchanged partitions are detected without reading column data."""
        if self.folder.lies_in(table.location):
            raise VerificationError(
                f"backups of {table.name} would be lost with its own folder"
            )
        table.finish_pending()
        manifests = self._manifests()
        version = len(manifests) + 1
        previous_entries = self._load(version - 1)[1] if version > 1 else {}
        entries = _current_entries(table)
        copy_dir = f"copy-{version}-{uuid.uuid4().hex}"
        changed = []
        for partition, entry in entries.items():
            backup_entry = previous_entries.get(partition, _ManifestEntry())
            if entry.rows and backup_entry._replace(copy=None) != entry:
                backup_entry = entry._replace(copy=copy_dir)
                changed.append(partition)
            entries[partition] = backup_entry if entry.rows else entry

        if changed:
            changed_df = table.scan_partitions(changed)
            expected = {p: entries[p] for p in changed}
            writer = changed_df.write.partitionBy(*table.definition.partition_names)
            writer.parquet((self.folder / copy_dir).uri)
            _verify_row_counts(table, self._read(copy_dir, table.definition), expected)
        manifests.add(
            {
                "table": asdict(
                    CreateTable(table.definition, table.comment, table.properties)
                ),
                "partitions": [
                    (partition.values, entry) for partition, entry in entries.items()
                ],
            }
        )
        return Backup(version, changed)

    def restore(
        self, warehouse: Warehouse, name: TableName | str, version: int | None = None
    ) -> Table:
        """Restore a backup into a new table. Defaults to the latest version."""
        create_stmt, entries = self._load(
            len(self._manifests()) if version is None else version
        )
        partitions_by_copy = defaultdict(list)
        for partition, entry in entries.items():
            if entry.rows:
                partitions_by_copy[entry.copy].append(partition)
        backup_dfs = [
            self._read(copy_dir, create_stmt.definition).where(
                in_partitions(partitions)
            )
            for copy_dir, partitions in partitions_by_copy.items()
        ]

        table = warehouse.create_table(
            name,
            create_stmt.definition,
            comment=create_stmt.comment,
            properties=create_stmt.properties,
        )
        if backup_dfs:
            table.append(union_by_name(backup_dfs), clustered=True)
        table.add_partitions(entries)
        _verify_row_counts(table, table.scan(), entries)
        return table

    def _manifests(self) -> JsonJournal:
        return JsonJournal(self.folder / "manifests")

    def _load(
        self, version: int
    ) -> tuple[CreateTable, dict[Partition, _ManifestEntry]]:
        manifests = self._manifests()
        if not 1 <= version <= len(manifests):
            raise SourceNotFoundError(f"{self.folder.uri} has no backup {version}")
        manifest = manifests[version - 1]
        create_stmt = CreateTable.from_dict(manifest["table"])
        partition_columns = create_stmt.definition.partition_columns
        return create_stmt, {
            Partition(partition_columns, tuple(key)): _ManifestEntry(*entry)
            for key, entry in manifest["partitions"]
        }

    def _read(self, copy_dir: str, definition: TableDefinition) -> DataFrame:
        schema = schema_ddl(
            Field(field.name, field.value_type) for field in definition.fields
        )
        return self.folder.spark.read.schema(schema).parquet(
            (self.folder / copy_dir).as_literal_pattern()
        )


def _current_entries(table: Table) -> dict[Partition, _ManifestEntry]:
    """Build an entry per partition. Writes use new file names, so any change alters the checksum."""
    checksum = multiset_checksum(["file_name", "size_bytes"]).alias("_files")
    by_partition = file_inventory(table).groupBy(table.definition.partition_names)
    summary_df = by_partition.agg(F.sum("row_count").alias("_rows"), checksum)
    non_empty_entries = {
        partition: _ManifestEntry(row["_rows"], str(row["_files"]))
        for partition, row in table.collect_by_partition(summary_df)
    }
    return dict.fromkeys(table.partitions(), _ManifestEntry()) | non_empty_entries


def _verify_row_counts(
    table: Table, df: DataFrame, expected: dict[Partition, _ManifestEntry]
) -> None:
    counts = table.count_by_partition(df)
    for partition, entry in expected.items():
        if counts[partition] != entry.rows:
            raise VerificationError(
                f"the copy of {table.name} {partition.name} is incomplete"
            )
