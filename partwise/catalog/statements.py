"""Generate CREATE TABLE statements and persist their metadata alongside the data files."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from partwise.catalog.definition import TableDefinition, define_table
from partwise.catalog.fields import schema_ddl
from partwise.catalog.formats import FORMATS
from partwise.catalog.names import sql_literal, sql_name, sql_properties
from partwise.runtime.notes import JsonJournal
from partwise.runtime.paths import StoragePath

DECLARED_COLUMNS_PROPERTY = "partwise.columns"
FREE_TEXT_PROPERTY = "partwise.free_text_column"

# Set as a table option so overwrites replace only the partitions present in the incoming data,
# regardless of the session config. insertInto would silently ignore it as a writer option.
DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}

# Readers skip this hidden directory, and it is dropped or moved together with its table.
DEFINITION_FOLDER = ".definition"


def definition_properties(definition: TableDefinition) -> dict[str, str]:
    """Return table properties for definition metadata that the catalog can't store natively."""
    return {
        DECLARED_COLUMNS_PROPERTY: json.dumps(dict(definition.fields)),
        FREE_TEXT_PROPERTY: definition.free_text_column or "",
    }


@dataclass(frozen=True)
class CreateTable:
    """Inputs to a CREATE TABLE statement, excluding the table name and location."""

    definition: TableDefinition
    comment: str
    properties: dict[str, str]

    def sql(self, identifier: str, location: StoragePath | None = None) -> str:
        definition = self.definition
        storage = FORMATS[definition.storage_format]
        fields = (
            *storage.stored_fields(definition.columns),
            *definition.partition_columns,
        )
        clauses = [
            f"CREATE TABLE {identifier} ({schema_ddl(fields)})",
            f"USING {storage.provider}",
            f"OPTIONS {sql_properties(storage.options | DYNAMIC_OVERWRITE)}",
            f"PARTITIONED BY ({', '.join(map(sql_name, definition.partition_names))})",
            f"COMMENT {sql_literal(self.comment)}",
            f"TBLPROPERTIES {sql_properties(self.properties | definition_properties(definition))}",
        ]
        if definition.bucketing:
            num_buckets, keys = definition.bucketing
            clauses.append(
                f"CLUSTERED BY ({', '.join(map(sql_name, keys))}) INTO {num_buckets} BUCKETS"
            )
        if location:
            clauses.append(f"LOCATION {sql_literal(location.uri)}")
        return " ".join(clauses)

    def save(self, table_dir: StoragePath) -> None:
        JsonJournal(table_dir / DEFINITION_FOLDER).add(asdict(self))

    @classmethod
    def saved_in(cls, table_dir: StoragePath) -> CreateTable | None:
        """Load the latest saved version, if any. Only warehouse-created directories have one."""
        versions = JsonJournal(table_dir / DEFINITION_FOLDER)
        latest = versions[-1] if versions else None
        return latest and cls.from_dict(latest)

    @classmethod
    def from_dict(cls, metadata: dict) -> CreateTable:
        """Deserialize ``asdict`` output, validating the definition with ``define_table``."""
        definition_dict = metadata["definition"]
        definition = define_table(
            definition_dict["columns"],
            definition_dict["partition_columns"],
            definition_dict["storage_format"],
            free_text_column=definition_dict["free_text_column"],
        )
        if definition_dict["bucketing"]:
            num_buckets, keys = definition_dict["bucketing"]
            definition = definition.bucketed(num_buckets, *keys)
        return cls(definition, metadata["comment"], metadata["properties"])
