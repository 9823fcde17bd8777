"""Run user SQL so that text tables, which are exposed as views, behave like regular tables.

Each statement first runs unmodified. Only if Spark rejects it for targeting a text table's view is
it retried, with the backing table substituted at the position reported in the error.

Any interrupted overwrite is completed before a statement modifies the table, since completing it
later would undo the change. Queries never write.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import TYPE_CHECKING

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from partwise.catalog.table import Table
from partwise.errors import PartwiseError

if TYPE_CHECKING:
    from partwise.catalog.warehouse import Warehouse

# Error conditions that omit the table name's position, mapped to the SQL verb that precedes it.
_VERB_BY_CONDITION = {
    "UNSUPPORTED_FEATURE.ANALYZE_VIEW": "ANALYZE",
    "WRONG_COMMAND_FOR_OBJECT_TYPE": "DROP",
}
_TABLE_NAME = r"\s+TABLE\s+(?:IF\s+EXISTS\s+)?([\w`.]+)"
_COMMENT_OR_STRING = re.compile(
    r"""--[^\n]*|/\*.*?\*/|(['"])(?:\\.|[^\\])*?\1""", re.DOTALL
)
_MODIFIED_TABLE = re.compile(
    r"\b(?:INSERT\s+(?:INTO|OVERWRITE)(?:\s+TABLE)?|(?:ALTER|TRUNCATE|DROP)\s+TABLE)"
    r"\s+(?:IF\s+EXISTS\s+)?([\w`.]+)",
    re.IGNORECASE,
)
_FOR_COLUMNS = re.compile(r"\bFOR\s+(?:ALL\s+COLUMNS|COLUMNS\b([^;]*))", re.IGNORECASE)


def run_statement(
    warehouse: Warehouse, statement: str, parameters: Mapping
) -> DataFrame:
    """Run a SQL statement in the session's current database and return its result."""
    spark = warehouse.spark
    masked_sql = _COMMENT_OR_STRING.sub(lambda match: " " * len(match[0]), statement)
    for table_name in _MODIFIED_TABLE.findall(masked_sql):
        if modified_table := _find_table(warehouse, table_name):
            modified_table.finish_pending()
    try:
        return spark.sql(statement, args=parameters)
    except AnalysisException as error:
        verb, start, end = _locate_rejected_view(error, masked_sql)
        table = _find_table(warehouse, statement[start:end])
        if not table or not table.is_text or "COLUMN" in verb:
            raise

    def run_on_table(target: Table, suffix: str = statement[end:]) -> DataFrame:
        return spark.sql(
            statement[:start] + target.identifier + suffix, args=parameters
        )

    if verb == "INSERT":
        with table.staging_table(table.definition.stored_as("parquet")) as staging:
            result = run_on_table(staging)
            if re.search(
                r"\bOVERWRITE(\s+TABLE)?\s*$", masked_sql[:start], re.IGNORECASE
            ):
                counts = staging.row_counts(staging.partitions())
                empty_partitions = [
                    partition for partition, count in counts.items() if not count
                ]
                table.overwrite(
                    staging.scan(), emptied=empty_partitions, clustered=True
                )
            else:
                table.append(staging.scan(), clustered=True)
            table.add_partitions(staging.partitions())
        return result
    if verb == "ANALYZE" and (columns_match := _FOR_COLUMNS.search(masked_sql, end)):
        # The catalog can't store column statistics for parsed text fields, only table statistics.
        spark.sql(f"SELECT {columns_match[1] or '*'} FROM {statement[start:end]}")
        return run_on_table(table, masked_sql[end : columns_match.start()])
    result = run_on_table(table)
    if verb == "DROP":
        spark.sql(f"DROP VIEW {warehouse.identifier(table.name)}")
    return result


def _locate_rejected_view(
    error: AnalysisException, masked_sql: str
) -> tuple[str, int, int]:
    """Return the rejected operation and the view name's span; ``("", 0, 0)`` for other errors."""
    condition = error.getCondition() or ""
    if condition.startswith("EXPECT_TABLE_NOT_VIEW") and error.getQueryContext():
        verb = error.getMessageParameters()["operation"]
        context = error.getQueryContext()[0]
        return verb, context.startIndex(), context.stopIndex() + 1
    verb = _VERB_BY_CONDITION.get(condition)
    if verb and (
        name_match := re.search(verb + _TABLE_NAME, masked_sql, re.IGNORECASE)
    ):
        return verb, *name_match.span(1)
    return "", 0, 0


def _find_table(warehouse: Warehouse, table_name: str) -> Table | None:
    """Resolve a name used in SQL to a table in this warehouse, or return None."""
    if not table_name:
        return None
    try:
        entry = warehouse.spark.catalog.getTable(table_name)
        if entry.isTemporary or not entry.database.startswith(warehouse.prefix):
            return None
        return warehouse.table(
            f"{entry.database.removeprefix(warehouse.prefix)}.{entry.name}"
        )
    except (AnalysisException, PartwiseError):
        return None
