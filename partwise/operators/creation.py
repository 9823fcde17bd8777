"""Create tables from raw user requests."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterable
from dataclasses import dataclass

from partwise.catalog import Table, TableName, Warehouse, define_table
from partwise.errors import DefinitionError

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableRequest:
    """A request to create a table. The list fields hold comma-separated ``name type`` entries."""

    table_name: str | None
    column_list: str | None
    partition_list: str | None
    database_name: str | None = None
    storage_format: str | None = None
    table_location: str | None = None
    request_id: int = 0


def create_requested_table(warehouse: Warehouse, request: TableRequest) -> Table:
    """Create an empty table, replacing any with the same name, or raise ``DefinitionError``.

    Requests are untrusted input, so locations resolve under the warehouse root and can't escape it.
    """
    name = TableName.of(request.database_name, request.table_name)
    definition = define_table(
        request.column_list, request.partition_list, request.storage_format
    )
    location = None
    if request.table_location:
        folder = posixpath.normpath(
            "/" + request.table_location.replace(":", "/").lstrip("/")
        )
        location = (warehouse.root / folder.lstrip("/")).uri
    return warehouse.create_table(name, definition, location=location, replace=True)


def run_table_requests(
    warehouse: Warehouse, requests: Iterable[TableRequest]
) -> dict[int, Table]:
    """Run requests in id order, log rejections, and return the final tables by request id."""
    created: dict[TableName, tuple[int, Table]] = {}
    for request in sorted(requests, key=lambda request: request.request_id):
        try:
            table = create_requested_table(warehouse, request)
        except DefinitionError as error:
            logger.warning("table request %d refused: %s", request.request_id, error)
        else:
            created[table.name] = (request.request_id, table)
    return dict(created.values())
