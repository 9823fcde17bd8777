"""Schema and storage layout of a partitioned table, independent of its location."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from typing import NamedTuple

from partwise.catalog.fields import NESTED_TYPES, Columns, Field, parse_fields
from partwise.catalog.formats import FORMATS, TEXT_FORMAT
from partwise.catalog.names import sql_name
from partwise.catalog.partitions import Partition, PartitionSpec, parse_spec
from partwise.errors import DefinitionError

DEFAULT_FORMAT = "parquet"


class Bucketing(NamedTuple):
    """Within each partition, rows are hashed on ``columns`` into ``buckets`` groups of files."""

    buckets: int
    columns: tuple[str, ...]

    @property
    def number_sql(self) -> str:
        """SQL expression for the bucket id that Spark assigns to a row."""
        return f"pmod(hash({', '.join(map(sql_name, self.columns))}), {self.buckets})"


@dataclass(frozen=True)
class TableDefinition:
    """Data columns, partition columns and storage format. Build one with ``define_table``."""

    columns: tuple[Field, ...]
    partition_columns: tuple[Field, ...]
    storage_format: str = DEFAULT_FORMAT
    free_text_column: str | None = None
    bucketing: Bucketing | None = None

    def __post_init__(self) -> None:
        if not self.columns or not self.partition_columns:
            raise DefinitionError("a table needs data columns and partition columns")
        if self.storage_format not in FORMATS:
            raise DefinitionError(
                f"storage format {self.storage_format!r} isn't one of {', '.join(FORMATS)}"
            )
        for name, count in Counter(field.name for field in self.fields).items():
            if count > 1:
                raise DefinitionError(f"column {name} is declared more than once")
        for field in self.partition_columns:
            if field.base_type in NESTED_TYPES:
                raise DefinitionError(
                    f"partition column {field.name} can't be a nested type"
                )
        if self.free_text_column not in (None, *self.column_names):
            raise DefinitionError(
                f"free-text column {self.free_text_column} is no data column"
            )
        if self.bucketing:
            num_buckets, keys = self.bucketing
            if num_buckets < 1 or not keys or not set(keys) <= set(self.column_names):
                raise DefinitionError(
                    "bucketing needs a positive count and data columns"
                )
            if self.storage_format == TEXT_FORMAT:
                raise DefinitionError("a text table can't be bucketed")

    @property
    def fields(self) -> tuple[Field, ...]:
        """All columns in table order: data columns, then partition columns."""
        return self.columns + self.partition_columns

    @property
    def column_names(self) -> list[str]:
        return [field.name for field in self.columns]

    @property
    def partition_names(self) -> list[str]:
        return [field.name for field in self.partition_columns]

    def partition(self, spec: PartitionSpec, *, partial: bool = False) -> Partition:
        """Parse and validate a partition spec. With ``partial``, columns may be omitted."""
        return parse_spec(self.partition_columns, spec, partial=partial)

    def describe(self) -> list[tuple[int, str, str, bool]]:
        """Return each column's 1-based position, name, type and partition column flag."""
        return [
            (position, field.name, field.type, field in self.partition_columns)
            for position, field in enumerate(self.fields, start=1)
        ]

    def with_columns(self, *fields: Field) -> TableDefinition:
        """Return a copy with ``fields`` appended to the data columns."""
        return replace(self, columns=(*self.columns, *fields))

    def coarsened(self, depth: int) -> TableDefinition:
        """Return a copy with the first ``depth`` partition columns; others become data columns."""
        retained = self.partition_columns[:depth]
        demoted = self.partition_columns[depth:]
        return replace(self, columns=self.columns + demoted, partition_columns=retained)

    def stored_as(self, storage_format: str) -> TableDefinition:
        """Return a copy with the given storage format."""
        return replace(self, storage_format=storage_format.lower())

    def bucketed(self, buckets: int, *columns: str) -> TableDefinition:
        """Return a copy bucketed by these data columns, so grouping by them avoids a shuffle."""
        return replace(
            self, bucketing=Bucketing(buckets, tuple(name.lower() for name in columns))
        )


def define_table(
    columns: Columns | None,
    partition_by: Columns | None,
    storage_format: str | None = None,
    *,
    free_text_column: str | None = None,
) -> TableDefinition:
    """Validate and normalise a definition, e.g. ``define_table("id bigint", "year int", "orc")``.

    ``free_text_column`` names the only column that may contain unquoted commas in the table's
    input files, such as a JSON payload or a log message.
    """
    return TableDefinition(
        parse_fields(columns),
        parse_fields(partition_by),
        (storage_format or DEFAULT_FORMAT).lower(),
        free_text_column.lower() if free_text_column else None,
    )
