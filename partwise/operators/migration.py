"""Convert a populated table to another storage format, keeping its name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, to_json

from partwise.catalog import Partition, Table, TableName, Warehouse
from partwise.catalog.fields import NESTED_TYPES
from partwise.errors import VerificationError
from partwise.functions.hashing import multiset_checksum


def convert_format(
    warehouse: Warehouse, name: TableName | str, storage_format: str
) -> Table:
    """Write a copy in the new format, verify it, and swap it in by renaming.

    The old table stays readable until the swap. Rerunning completes an interrupted swap, and is a
    no-op if the table is already in the target format. The new table is managed; if the old table
    had an external location, it is left untouched.
    """
    name = TableName.parse(name)
    staging_name = name.with_suffix("__converting")
    backup_name = name.with_suffix("__retired")
    if warehouse.has_table(backup_name):
        _finish_table_swap(warehouse, name, staging_name, backup_name)

    table = warehouse.table(name)
    definition = table.definition.stored_as(storage_format)
    if definition == table.definition:
        return table

    table.finish_pending()
    warehouse.check_folder_is_free(name)
    staging = warehouse.create_table(
        staging_name,
        definition,
        comment=table.comment,
        properties=table.properties,
        replace=True,
    )
    try:
        staging.append(table.scan(), clustered=True)
        staging.add_partitions(table.partitions())
        mismatched = differing_partitions(table, staging)
        if mismatched:
            raise VerificationError(
                f"the copy of {name} differs in {mismatched[0].name}"
            )
    except Exception:
        warehouse.drop_table(staging_name)
        raise
    warehouse.rename_table(name, backup_name)
    _finish_table_swap(warehouse, name, staging_name, backup_name)
    return warehouse.table(name)


def differing_partitions(table: Table, other: Table) -> list[Partition]:
    """Return the partitions whose row count or 128-bit content checksum differs between two tables.

    Each table is scanned once, and only one row per partition and task is shuffled.
    """
    columns = table.definition.column_names
    # Spark can't hash maps, so nested columns are serialized to JSON first.
    nested_cols = [
        field.name
        for field in table.definition.columns
        if field.base_type in NESTED_TYPES
    ]

    def compute_checksums(source: Table) -> DataFrame:
        return (
            source.scan()
            .withColumns({name: to_json(name) for name in nested_cols})
            .groupBy(table.definition.partition_names)
            .agg(
                count("*").alias("_rows"),
                multiset_checksum(columns, 0).alias("_checksum_a"),
                multiset_checksum(columns, 1).alias("_checksum_b"),
            )
        )

    checksums = compute_checksums(table).union(compute_checksums(other))
    match_counts = checksums.groupBy(checksums.columns).agg(count("*").alias("_sides"))
    return table.partitions_of(match_counts.where(col("_sides") < 2))


def _finish_table_swap(
    warehouse: Warehouse,
    name: TableName,
    staging_name: TableName,
    backup_name: TableName,
) -> None:
    if not warehouse.has_table(name):
        warehouse.rename_table(staging_name, name)
    warehouse.drop_table(backup_name)
