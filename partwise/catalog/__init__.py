"""Partitioned tables in Spark's session catalog."""

from partwise.catalog.definition import Bucketing, Field, TableDefinition, define_table
from partwise.catalog.names import TableName
from partwise.catalog.partitions import Partition, PartitionSpec
from partwise.catalog.table import Table
from partwise.catalog.warehouse import Warehouse

__all__ = [
    "Bucketing",
    "Field",
    "Partition",
    "PartitionSpec",
    "Table",
    "TableDefinition",
    "TableName",
    "Warehouse",
    "define_table",
]
