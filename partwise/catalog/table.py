"""Partitioned table API: partition management, reads, appends and overwrites."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, expr

from partwise.catalog.definition import Bucketing, TableDefinition
from partwise.catalog.fields import Field, check_type, parse_fields, schema_ddl
from partwise.catalog.formats import FORMATS, TEXT_FORMAT
from partwise.catalog.names import TableName, sql_literal, sql_properties
from partwise.catalog.partitions import (
    Partition,
    PartitionSpec,
    collect_by_partition,
    in_partitions,
)
from partwise.catalog.statements import (
    DECLARED_COLUMNS_PROPERTY,
    DYNAMIC_OVERWRITE,
    FREE_TEXT_PROPERTY,
    CreateTable,
    definition_properties,
)
from partwise.errors import DefinitionError, PartitionExistsError
from partwise.runtime.frames import control_frame
from partwise.runtime.paths import StoragePath
from partwise.runtime.scratch import temporary_folder
from partwise.runtime.session import session_settings

if TYPE_CHECKING:
    from partwise.catalog.warehouse import Warehouse

PENDING_SUFFIX = "__rewriting"

# Marker file indicating that a pending table is fully written and must be published.
_COMPLETE_MARKER = "_COMPLETE"

DESCRIPTION_SCHEMA = (
    "position int, column_name string, data_type string, is_partition boolean"
)


class Table:
    """A handle to a catalog table, obtained from ``Warehouse``.

    Each write is one Spark job whose files become visible on commit, so a failed task, a lost
    executor or bad input leaves the table unchanged. Commits are not transactional across
    writers: a table supports only one writer at a time.
    """

    def __init__(self, warehouse: Warehouse, name: TableName, identifier: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.identifier = identifier
        details = self.details()
        self.owns_files: bool = details["type"] == "MANAGED"
        self.comment: str = details.get("comment", "")
        self.properties: dict[str, str] = details.get("table_properties", {})
        self.definition = self._stored_definition(details)
        self.location = StoragePath(self.spark, details["location"])
        self._options: dict[str, str] = details.get("storage_properties", {})

    def __repr__(self) -> str:
        return f"Table({str(self.name)!r})"

    # Definition

    @property
    def is_text(self) -> bool:
        return self.definition.storage_format == TEXT_FORMAT

    def details(self, partition: Partition | None = None) -> dict:
        """Return the catalog metadata for the table or one of its partitions."""
        target = f"{self.identifier} {partition.clause if partition else ''}"
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {target} AS JSON").collect()[0][0]
        )

    def describe(self) -> DataFrame:
        """Return one row per column: data columns first, then partition columns."""
        return control_frame(self.spark, self.definition.describe(), DESCRIPTION_SCHEMA)

    def add_columns(self, columns: str) -> None:
        """Append data columns without rewriting files. They are null for existing rows."""
        new_fields = parse_fields(columns)
        for field in new_fields:
            check_type(field)
        new_definition = self.definition.with_columns(*new_fields)
        self.finish_pending()
        if not self.is_text:
            self._alter(f"ADD COLUMNS ({schema_ddl(new_fields)})")
        self._alter(
            f"SET TBLPROPERTIES {sql_properties(definition_properties(new_definition))}"
        )
        self.properties |= definition_properties(new_definition)
        self.definition = new_definition
        self.declare_view()
        self.save_definition()

    def declare_view(self) -> None:
        """Create a persistent view of a text table's declared columns under the table's name."""
        if self.is_text:
            definition = self.definition
            view = self.warehouse.identifier(self.name)
            query = self._format.view_sql(
                self.identifier, definition.columns, definition.partition_names
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT {sql_literal(self.comment)} AS {query}"
            )

    def save_definition(self) -> None:
        """Persist the definition for later sessions. No-op for external tables."""
        if self.owns_files:
            CreateTable(self.definition, self.comment, self.properties).save(
                self.location
            )

    # Partitions

    def partitions(self) -> list[Partition]:
        """List registered partitions sorted by value, including empty ones. Scans no data."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        fields = self.definition.partition_columns
        partitions = (Partition.from_path(fields, row[0]) for row in partition_rows)
        return sorted(partitions, key=Partition.sort_key)

    def folder_of(self, partition: Partition) -> StoragePath:
        """Return the storage location of a registered partition."""
        return StoragePath(self.spark, self.details(partition)["location"])

    def collect_by_partition(
        self, summary_df: DataFrame
    ) -> list[tuple[Partition, Row]]:
        """Collect a control DataFrame, pairing each row with the partition it identifies."""
        return collect_by_partition(summary_df, self.definition.partition_columns)

    def count_by_partition(self, rows: DataFrame) -> Counter[Partition]:
        """Count ``rows`` by partition."""
        counts_df = rows.groupBy(self.definition.partition_names).agg(
            count("*").alias("_rows")
        )
        counts: Counter[Partition] = Counter()
        for partition, row in self.collect_by_partition(counts_df):
            counts[partition] += row["_rows"]
        return counts

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions in ``rows``, sorted by value."""
        return sorted(self.count_by_partition(rows), key=Partition.sort_key)

    def partition_frame(self, entries: Iterable[tuple], schema: str) -> DataFrame:
        """Build a control DataFrame from ``(partition, *values)`` tuples.

        The partition columns come first, followed by the columns in ``schema``.
        """
        fields = self.definition.partition_columns
        rows = [
            (*(None if key is None else str(key) for key in partition.values), *values)
            for partition, *values in entries
        ]
        string_ddl = schema_ddl(Field(field.name, "string") for field in fields)
        casts = {field.name: col(field.name).cast(field.value_type) for field in fields}
        return control_frame(self.spark, rows, f"{string_ddl}, {schema}").withColumns(
            casts
        )

    def add_partitions(
        self, specs: Iterable[PartitionSpec], *, if_not_exists: bool = True
    ) -> list[Partition]:
        """Register partitions before loading data, and return the newly added ones.

        With ``if_not_exists=False``, raise without adding any if one already exists.
        """
        requested = dict.fromkeys(map(self.definition.partition, specs))
        existing = set(self.partitions()) if requested else set()
        conflicts = [partition.name for partition in requested if partition in existing]
        if conflicts and not if_not_exists:
            raise PartitionExistsError(
                f"{self.name} already has {', '.join(conflicts)}"
            )
        added = [partition for partition in requested if partition not in existing]
        if added:
            self._alter(
                "ADD IF NOT EXISTS " + " ".join(partition.clause for partition in added)
            )
        return added

    def drop_partitions(self, specs: Iterable[PartitionSpec]) -> None:
        """Drop partitions from the catalog. Spark deletes their files only for managed tables."""
        clauses = [self.definition.partition(spec).clause for spec in specs]
        if clauses:
            self.finish_pending()
            self._alter("DROP IF EXISTS " + ", ".join(clauses))

    def recover_partitions(self) -> list[Partition]:
        """Register the ``key=value`` folders under the table's location; return the new ones.

        A folder such as ``month=01`` is registered as month 1. Spark's ``RECOVER PARTITIONS`` would
        not normalize the value, so an overwrite would then add a duplicate ``month=1`` partition.
        """
        fields = self.definition.partition_columns
        folders = {}
        for folder in self.location.glob(
            "/".join(f"{field.name}=*" for field in fields)
        ):
            path = "/".join(folder.uri.split("/")[-len(fields) :])
            partition = Partition.from_path(fields, path)
            if folders.setdefault(partition, folder) is not folder:
                raise DefinitionError(
                    f"{self.name} has two folders for {partition.name}"
                )
        added = sorted(folders.keys() - set(self.partitions()), key=Partition.sort_key)
        if added:
            clauses = (
                f"{p.clause} LOCATION {sql_literal(folders[p].uri)}" for p in added
            )
            self._alter("ADD IF NOT EXISTS " + " ".join(clauses))
        return added

    # Reading

    def scan(self, spec: PartitionSpec | None = None) -> DataFrame:
        """Read the table, optionally filtered by a full or partial partition spec."""
        df = self._format.decode(
            self.spark.table(self.identifier), self.definition.columns
        )
        if spec is None:
            return df
        return df.where(in_partitions([self.definition.partition(spec, partial=True)]))

    def scan_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read only the given partitions."""
        return self.scan().where(in_partitions(partitions))

    def row_counts(self, partitions: Iterable[Partition]) -> dict[Partition, int]:
        """Return the row count of each given partition, computed in one job."""
        counts = dict.fromkeys(partitions, 0)
        if counts:
            counts.update(self.count_by_partition(self.scan_partitions(counts)))
        return counts

    def refresh(self) -> None:
        """Invalidate the cached file listing. Required after another session writes."""
        self.spark.catalog.refreshTable(self.identifier)

    def files_changed(self) -> None:
        """Invalidate the file listing and statistics after moving files in, as an insert would."""
        if "statistics" in self.details():
            self._alter(f"SET LOCATION {sql_literal(self.location.uri)}")
        self.refresh()

    # Writing

    def append(
        self, rows: DataFrame, *, clustered: bool = False, file_rows: int | None = None
    ) -> None:
        """Append rows using dynamic partitioning, creating partitions as needed.

        Rows are shuffled once to produce well-sized files. Pass ``clustered=True`` to skip the
        shuffle when each task already holds rows for only a few partitions. Writes to a bucketed
        table always shuffle; otherwise every task would write a file for every bucket.
        ``file_rows`` sets the maximum number of records per file.
        """
        self.finish_pending()
        with session_settings(self.spark, self._attempt_after_crash()):
            self._insert(rows, "INTO", clustered, file_rows)

    def overwrite(
        self,
        rows: DataFrame,
        *,
        emptied: Iterable[Partition] = (),
        clustered: bool = False,
        file_rows: int | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``rows``, and truncate those in ``emptied``.

        Old files are kept until the new ones are complete, so ``rows`` may read from this table.
        Truncation needs separate commits, so in that case the whole change is staged first. If
        publishing is interrupted, the next write completes it by calling ``finish_pending``.
        """
        self.finish_pending()
        if not (emptied := list(emptied)):
            self._replace(rows, clustered, file_rows)
            return
        pending_name = self.name.with_suffix(PENDING_SUFFIX)
        pending = self.warehouse.create_table(pending_name, self.definition)
        pending.append(rows, clustered=clustered)
        pending.add_partitions(emptied)
        pending.location.publish_text(_COMPLETE_MARKER, "")
        self.finish_pending()

    def finish_pending(self) -> None:
        """Publish a fully staged overwrite, or discard a partially staged one."""
        pending_name = self.name.with_suffix(PENDING_SUFFIX)
        if not self.warehouse.has_table(pending_name):
            return
        pending = self.warehouse.table(pending_name)
        marker = pending.location / _COMPLETE_MARKER
        if marker.exists():
            self._replace(pending.scan(), clustered=True)
            self._empty(
                p for p in pending.partitions() if not pending.folder_of(p).holds_data()
            )
            # An interrupted drop must not leave partial data marked as complete.
            marker.move_to(pending.location / "_PUBLISHED")
        self.warehouse.drop_table(pending_name)

    def clear(self, specs: Iterable[PartitionSpec]) -> None:
        """Truncate the given partitions without dropping them from the catalog."""
        if partitions := list(map(self.definition.partition, specs)):
            self.finish_pending()
            self._empty(partitions)

    @contextmanager
    def staging_table(self, definition: TableDefinition) -> Iterator[Table]:
        """Yield an empty staging table in a hidden subfolder of this table; drop it on exit."""
        staging_name = self.name.with_suffix("__staged")
        with temporary_folder(self.spark, ".staged", self.location) as folder:
            try:
                yield self.warehouse.create_table(
                    staging_name, definition, location=folder.uri, replace=True
                )
            finally:
                self.warehouse.drop_table(staging_name)

    def _empty(self, partitions: Iterable[Partition]) -> None:
        nulls = ", ".join(
            "NULL" for _ in self._format.stored_fields(self.definition.columns)
        )
        for partition in set(partitions).intersection(self.partitions()):
            self.spark.sql(
                f"INSERT OVERWRITE {self.identifier} {partition.clause} SELECT {nulls} WHERE false"
            )
            # The folder must exist for later sessions to discover the partition.
            self.folder_of(partition).make_folder()

    def _replace(
        self, rows: DataFrame, clustered: bool, file_rows: int | None = None
    ) -> None:
        is_dynamic = DYNAMIC_OVERWRITE.items() <= self._options.items()
        settings = (
            {}
            if is_dynamic
            else {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        )
        with session_settings(self.spark, settings):
            self._insert(rows, "OVERWRITE", clustered, file_rows)

    def _insert(
        self, rows: DataFrame, mode: str, clustered: bool, file_rows: int | None
    ) -> None:
        definition = self.definition
        rows = rows.select(*definition.column_names, *definition.partition_names)
        if not clustered or definition.bucketing:
            rows = self._cluster(rows)
        encoded = rows.select(
            *self._format.encode(definition.columns), *definition.partition_names
        )
        if file_rows:
            # Per-write options require a SQL INSERT; insertInto would ignore them.
            target = f"{self.identifier} WITH ('maxRecordsPerFile' = {file_rows:d})"
            encoded.sparkSession.sql(
                f"INSERT {mode} {target} SELECT * FROM {{rows}}", rows=encoded
            )
        else:
            encoded.write.insertInto(self.identifier, mode == "OVERWRITE")
        # Streaming micro-batches write in their own session, bypassing this session's file cache.
        self.refresh()

    def _cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition and bucket to colocate the rows of each output file.

        Unlike ``repartition``, a rebalance lets adaptive query execution split a skewed partition
        or bucket across tasks and coalesce small ones.
        """
        keys = self.definition.partition_names
        bucketing = self.definition.bucketing
        if not bucketing:
            return rows.hint("rebalance", *keys)
        bucket_id = expr(bucketing.number_sql)
        return rows.withColumn("bucket no", bucket_id).hint(
            "rebalance", *keys, "`bucket no`"
        )

    def _attempt_after_crash(self) -> dict[str, int]:
        """Return settings that prevent an append from committing a killed job's task output.

        The output committer commits everything under ``_temporary/<attempt>``, and then
        discards the other attempts.
        """
        stale_folders = (self.location / "_temporary").children()
        attempt_ids = [
            int(folder.name) for folder in stale_folders if folder.name.isdigit()
        ]
        return (
            {"mapreduce.job.application.attempt.id": max(attempt_ids) + 1}
            if attempt_ids
            else {}
        )

    @property
    def _format(self):
        return FORMATS[self.definition.storage_format]

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def _stored_definition(self, details: dict) -> TableDefinition:
        format_by_provider = {fmt.provider: name for name, fmt in FORMATS.items()}
        storage_format = format_by_provider.get(details.get("provider", "").lower())
        partition_names = details.get("partition_columns")
        if not storage_format or not partition_names:
            raise DefinitionError(
                f"{self.name} is no partitioned {', '.join(FORMATS)} table"
            )

        column_types = json.loads(self.properties.get(DECLARED_COLUMNS_PROPERTY, "{}"))
        catalog_columns = [column["name"] for column in details["columns"]]
        if storage_format != TEXT_FORMAT and list(column_types) != catalog_columns:
            # The table was created or altered directly in SQL.
            column_types = dict(self.spark.table(self.identifier).dtypes)
        fields = [Field(name, data_type) for name, data_type in column_types.items()]

        bucketing = None
        if "num_buckets" in details:
            bucketing = Bucketing(
                int(details["num_buckets"]), tuple(details["bucket_columns"])
            )
        return TableDefinition(
            tuple(field for field in fields if field.name not in partition_names),
            tuple(field for field in fields if field.name in partition_names),
            storage_format,
            self.properties.get(FREE_TEXT_PROPERTY) or None,
            bucketing,
        )
