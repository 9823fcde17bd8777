"""Define, load, maintain and report over partitioned tables with PySpark."""

from partwise.catalog import (
    Partition,
    Table,
    TableDefinition,
    TableName,
    Warehouse,
    define_table,
)
from partwise.errors import PartwiseError
from partwise.operators.journal import LoadJournal
from partwise.operators.load_queue import Loader, load_files
from partwise.operators.loading import load_partition, load_routed
from partwise.plans.loads import LoadRequest, Outcome, Status
from partwise.sources.files import read_delimited

__all__ = [
    "LoadJournal",
    "LoadRequest",
    "Loader",
    "Outcome",
    "Partition",
    "PartwiseError",
    "Status",
    "Table",
    "TableDefinition",
    "TableName",
    "Warehouse",
    "define_table",
    "load_files",
    "load_partition",
    "load_routed",
    "read_delimited",
]
