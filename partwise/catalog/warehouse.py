"""Manage databases of partitioned tables under one root folder."""

from __future__ import annotations

import copy
import datetime
import logging
import uuid
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from partwise.catalog.definition import TableDefinition
from partwise.catalog.fields import check_type
from partwise.catalog.formats import TEXT_FORMAT
from partwise.catalog.names import (
    DEFAULT_DATABASE,
    TableName,
    normalize_identifier,
    is_name,
    sql_literal,
    sql_name,
)
from partwise.catalog.statements import DEFINITION_FOLDER, CreateTable
from partwise.catalog.table import PENDING_SUFFIX, Table
from partwise.catalog.user_sql import run_statement
from partwise.errors import DefinitionError, TableExistsError, TableNotFoundError
from partwise.runtime.paths import StoragePath
from partwise.runtime.scratch import new_folder, on_discard, temporary_folder
from partwise.runtime.session import with_isolated_catalog

logger = logging.getLogger(__name__)

DEFAULT_COMMENT = "Partitioned table"

# A text table is exposed as a view of its declared columns. Its backing table has this suffix.
LINES_SUFFIX = "__stored_lines"


class Warehouse:
    """Creates, looks up and drops tables in the session catalog.

    Tables are managed and stored at ``<root>/<database>.db/<table>`` by default. A table given a
    location is external, and its folder is never deleted. ``root`` defaults to the session's
    warehouse folder. ``prefix`` is prepended to every database name so that several warehouses can
    share one catalog. An existing database keeps its location.

    Spark's in-memory catalog does not persist across sessions. When it is in use, opening a
    warehouse re-registers the managed tables, emulating a persistent metastore.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = StoragePath(
            spark, root or spark.conf.get("spark.sql.warehouse.dir")
        )
        self.prefix = prefix and normalize_identifier(prefix, "prefix")
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            self._register_saved_tables()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with a unique prefix in the shared scratch folder."""
        root = new_folder(spark, "warehouse")
        warehouse = cls(spark, root.uri, f"w{uuid.uuid4().hex[:12]}_")

        def drop_databases() -> None:
            for row in spark.sql(
                f"SHOW DATABASES LIKE '*{warehouse.prefix}*'"
            ).collect():
                spark.sql(f"DROP DATABASE {row[0]} CASCADE")

        on_discard(drop_databases)
        return warehouse

    @classmethod
    def isolated(cls, spark: SparkSession) -> Warehouse:
        """Create a scratch warehouse with its own session and catalog, so SQL needs no prefix."""
        root = new_folder(spark, "warehouse")
        session = with_isolated_catalog(spark)
        db_path = root / f"{DEFAULT_DATABASE}.db"
        session.sql(
            f"ALTER DATABASE {DEFAULT_DATABASE} SET LOCATION {sql_literal(db_path.uri)}"
        )
        return cls(session, root.uri)

    def reopened(self) -> Warehouse:
        """Return a copy reloaded from storage under a new prefix, as a new session would see it."""
        warehouse = copy.copy(self)
        warehouse.prefix = f"s{uuid.uuid4().hex[:8]}_{self.prefix}"
        warehouse._register_saved_tables()
        return warehouse

    def identifier(self, name: TableName | str) -> str:
        """Return the qualified SQL identifier of a table in this warehouse."""
        database, table = TableName.parse(name)
        return f"{self._database(database)}.{sql_name(table)}"

    def databases(self) -> list[str]:
        """List this warehouse's database names, without the prefix."""
        names = [
            row[0].strip("`") for row in self.spark.sql("SHOW DATABASES").collect()
        ]
        return [
            name.removeprefix(self.prefix)
            for name in names
            if name.startswith(self.prefix)
        ]

    def tables(self, database: str = DEFAULT_DATABASE) -> list[Table]:
        """List the partitioned tables in a database, sorted by name."""
        rows = self.spark.sql(f"SHOW TABLES IN {self._database(database)}").collect()
        tables = []
        for name in sorted({row.tableName.removesuffix(LINES_SUFFIX) for row in rows}):
            try:
                tables.append(self.table(TableName.of(database, name)))
            except (DefinitionError, TableNotFoundError):
                continue
        return tables

    def has_table(self, name: TableName | str) -> bool:
        return self.spark.catalog.tableExists(self._holder(name))

    def table(self, name: TableName | str) -> Table:
        """Look up a table by its case-insensitive ``table`` or ``database.table`` name."""
        if not self.has_table(name):
            raise TableNotFoundError(f"there is no table {TableName.parse(name)}")
        return self._open(name)

    def create_table(
        self,
        name: TableName | str,
        definition: TableDefinition,
        *,
        location: str | None = None,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        replace: bool = False,
        adopt: bool = False,
    ) -> Table:
        """Create a table, and its database if needed. Nothing changes if validation fails.

        ``replace`` first drops any table of the same name. A ``location`` that contains data files
        is rejected, since their rows would appear in the new table. Pass ``adopt=True`` to allow
        this and register the existing partition folders in place.
        """
        name = TableName.parse(name)
        for field in definition.fields:
            check_type(field)
        if self.has_table(name) and not replace:
            raise TableExistsError(f"table {name} exists")
        existing = self._open(name) if self.has_table(name) else None
        folder = (
            StoragePath(self.spark, location).qualified()
            if location
            else self._folder(name)
        )
        if adopt and not (location and folder.exists()):
            raise DefinitionError("adopting needs a location that exists")
        _check_location(folder, adopt, existing)

        self.drop_table(name)
        self._create_database(name.database)
        table_properties = {
            "created_by": self.spark.sparkContext.sparkUser(),
            "created_date": datetime.datetime.now(datetime.UTC).isoformat(
                timespec="seconds"
            ),
            **(properties or {}),
        }
        statement = CreateTable(
            definition, comment or DEFAULT_COMMENT, table_properties
        )
        is_external = location or folder.exists()
        if is_external and not location:
            logger.warning(
                "%s is there already, so %s takes it as a location", folder.uri, name
            )
        self.spark.sql(
            statement.sql(
                self._holder(name, definition), folder if is_external else None
            )
        )
        table = self._completed(name)
        table.save_definition()
        if adopt:
            table.recover_partitions()
        folder.make_folder()
        return table

    def ensure_table(self, name: TableName | str, definition: TableDefinition) -> Table:
        """Get or create a table with this definition. Idempotent, so jobs can safely restart."""
        if not self.has_table(name):
            return self.create_table(name, definition)
        table = self._open(name)
        if table.definition != definition:
            raise TableExistsError(f"table {table.name} exists with another definition")
        return table

    def check_folder_is_free(self, name: TableName | str) -> None:
        """Raise if the default location would still hold data after dropping any existing table."""
        _check_location(
            self._folder(name),
            False,
            self._open(name) if self.has_table(name) else None,
        )

    def drop_table(self, name: TableName | str) -> None:
        """Drop a table if it exists. Spark deletes its files only if it is managed."""
        for table_name in (TableName.parse(name).with_suffix(PENDING_SUFFIX), name):
            if self.has_table(table_name):
                self._drop_view(table_name)
                self.spark.sql(f"DROP TABLE {self._holder(table_name)}")

    def rename_table(self, name: TableName | str, new_name: TableName | str) -> Table:
        """Rename a table within its database, moving its files if it is managed."""
        table = self.table(name)
        table.finish_pending()
        partitions = table.partitions()
        new_identifier = self._holder(new_name, table.definition)
        if self.has_table(new_name):
            raise TableExistsError(f"table {TableName.parse(new_name)} exists")
        self._drop_view(name)
        self.spark.sql(f"ALTER TABLE {table.identifier} RENAME TO {new_identifier}")
        renamed = self._completed(new_name)
        # Spark's in-memory catalog loses track of moved folders with percent-encoded URIs.
        values = (str(value) for partition in partitions for value in partition.values)
        path_segments = (*table.location.uri.replace(":", "/").split("/"), *values)
        needs_escaping = any(
            quote(segment, safe="") != segment for segment in path_segments
        )
        if table.owns_files and (needs_escaping or table.is_text):
            self.spark.sql(f"MSCK REPAIR TABLE {renamed.identifier} SYNC PARTITIONS")
            renamed.add_partitions(partitions)
        return renamed

    def sql(
        self, statement: str, database: str = DEFAULT_DATABASE, **parameters
    ) -> DataFrame:
        """Run user SQL, resolving unqualified table names against ``database``.

        ``parameters`` are bound to ``:name`` markers. The session's current database is restored
        afterwards.
        """
        catalog = self.spark.catalog
        with ExitStack() as stack:
            stack.callback(catalog.setCurrentDatabase, catalog.currentDatabase())
            self.spark.sql(f"USE {self._database(database)}")
            return run_statement(self, statement, parameters)

    def _open(self, name: TableName | str) -> Table:
        return Table(self, TableName.parse(name), self._holder(name))

    def _completed(self, name: TableName | str) -> Table:
        """Finalize and return a newly registered table.

        For a text table, create its view and, if it is managed, rename its folder to match.
        """
        table = self._open(name)
        if (
            table.is_text
            and table.owns_files
            and table.location.name != table.name.table
        ):
            folder = self._folder(name)
            table.location.move_to(folder)
            self.spark.sql(
                f"ALTER TABLE {table.identifier} SET LOCATION {sql_literal(folder.uri)}"
            )
            table = self._open(name)
        table.declare_view()
        return table

    def _drop_view(self, name: TableName | str) -> None:
        if self._holder(name) != self.identifier(name):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.identifier(name)}")

    def _register_saved_tables(self) -> None:
        for folder in self.root.glob("*.db"):
            if is_name(database := folder.name.removesuffix(".db")):
                self._create_database(database)
        for database in filter(is_name, self.databases()):
            saved = (
                path.parent.name
                for path in self._home(database).glob(f"*/{DEFINITION_FOLDER}")
            )
            names = (TableName(database, table) for table in saved if is_name(table))
            if unregistered := [name for name in names if not self.has_table(name)]:
                self._register(database, unregistered)

    def _register(self, database: str, names: Iterable[TableName]) -> None:
        """Register existing folders as managed tables without modifying their files.

        Spark can only create a managed table in an empty location. Each table is therefore created
        while the database points to an empty temporary folder, then repointed to its real one.
        """
        db_path = self._home(database)

        def set_database_location(folder: StoragePath) -> None:
            location = sql_literal(folder.uri)
            self.spark.sql(
                f"ALTER DATABASE {self._database(database)} SET LOCATION {location}"
            )

        with ExitStack() as stack:
            set_database_location(
                stack.enter_context(temporary_folder(self.spark, "declaring"))
            )
            stack.callback(set_database_location, db_path)
            for name in names:
                if statement := CreateTable.saved_in(db_path / name.table):
                    backing_table = self._holder(name, statement.definition)
                    self.spark.sql(statement.sql(backing_table))
                    location = sql_literal((db_path / name.table).uri)
                    self.spark.sql(
                        f"ALTER TABLE {backing_table} SET LOCATION {location}"
                    )
                    self._completed(name).recover_partitions()

    def _home(self, database: str) -> StoragePath:
        """Return a database's location, or its default location if it doesn't exist yet."""
        catalog = self.spark.catalog
        identifier = self._database(database)
        if not catalog.databaseExists(identifier):
            return (self.root / f"{database}.db").qualified()
        return StoragePath(
            self.spark, unquote(catalog.getDatabase(identifier).locationUri)
        )

    def _folder(self, name: TableName | str) -> StoragePath:
        database, table = TableName.parse(name)
        return self._home(database) / table

    def _create_database(self, database: str) -> None:
        location = sql_literal((self.root / f"{database}.db").qualified().uri)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database(database)} LOCATION {location}"
        )

    def _database(self, database: str) -> str:
        return sql_name(self.prefix + normalize_identifier(database, "database"))

    def _holder(
        self, name: TableName | str, definition: TableDefinition | None = None
    ) -> str:
        """Return the backing table's identifier, based on ``definition`` or else the catalog."""
        raw_table = self.identifier(TableName.parse(name).with_suffix(LINES_SUFFIX))
        if definition:
            return (
                raw_table
                if definition.storage_format == TEXT_FORMAT
                else self.identifier(name)
            )
        return (
            raw_table
            if self.spark.catalog.tableExists(raw_table)
            else self.identifier(name)
        )


def _check_location(folder: StoragePath, adopt: bool, existing: Table | None) -> None:
    will_be_removed = (
        existing and existing.owns_files and folder.lies_in(existing.location)
    )
    if adopt and will_be_removed:
        raise DefinitionError(
            f"replacing {existing.name} would remove the files to adopt"
        )
    if not adopt and not will_be_removed and folder.holds_data():
        raise DefinitionError(
            f"{folder.uri} holds files; adopt them or choose an empty folder"
        )
