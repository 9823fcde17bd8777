"""Partition specs and filters for partition pruning."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from partwise.catalog.fields import INTEGER_DIGITS, INTEGER_TYPES, TEXT_TYPES, Field
from partwise.catalog.names import sql_literal, sql_name
from partwise.errors import PartitionSpecError
from partwise.runtime.frames import collect_control

# Spark's directory name for a null or empty partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Value = int | str | None


@dataclass(frozen=True)
class Partition:
    """Values for partition columns, in declared order.

    Integers are stored as ``int``, other types as ``str``, and the default partition as ``None``.
    """

    fields: tuple[Field, ...]
    values: tuple[Value, ...]

    @classmethod
    def from_row(cls, fields: Sequence[Field], row: Mapping[str, object]) -> Partition:
        """Build a partition from a collected row or a mapping of stored values."""
        return cls(
            tuple(fields),
            tuple(_parse_stored_value(field, row[field.name]) for field in fields),
        )

    @classmethod
    def from_path(cls, fields: Sequence[Field], path: str) -> Partition:
        """Parse a percent-encoded ``key=value/...`` partition path from the catalog."""
        raw_values = (unquote(segment.partition("=")[2]) for segment in path.split("/"))
        return cls(tuple(fields), tuple(map(_parse_stored_value, fields, raw_values)))

    @property
    def name(self) -> str:
        """Like ``year=2024/month=1``: integers unpadded, nothing escaped."""
        return "/".join(
            f"{field.name}={DEFAULT_PARTITION if value is None else value}"
            for field, value in self._pairs()
        )

    @property
    def clause(self) -> str:
        """The ``PARTITION (...)`` clause of a SQL statement."""
        pairs = (
            f"{sql_name(field.name)} = {sql_literal(value)}"
            for field, value in self._pairs()
        )
        return f"PARTITION ({', '.join(pairs)})"

    def literals(self) -> dict[str, Column]:
        """Return typed literals for populating the partition columns."""
        return {field.name: _literal(field, value) for field, value in self._pairs()}

    def sort_key(self) -> tuple:
        """Return a key that sorts by value, with the default partition first."""
        return tuple((value is not None, value) for value in self.values)

    def _pairs(self) -> Iterable[tuple[Field, Value]]:
        return zip(self.fields, self.values, strict=True)


PartitionSpec = Partition | Mapping[str, object] | str


def parse_spec(
    fields: Sequence[Field], spec: PartitionSpec, *, partial: bool = False
) -> Partition:
    """Parse and validate a spec like ``{"year": 2024, "month": 1}`` or ``"MONTH=01, year='2024'"``.

    Keys are case-insensitive and may appear in any order. Unknown keys, duplicate keys and empty
    values are rejected. Missing keys are rejected unless ``partial`` is set.
    """
    if isinstance(spec, Partition) and spec.fields == tuple(fields):
        return spec
    fields_by_name = {field.name: field for field in fields}
    values: dict[str, Value] = {}
    for key, value in _parse_spec_entries(spec):
        name = key.lower()
        if name not in fields_by_name:
            raise PartitionSpecError(
                f"{key!r} is no partition column; use {', '.join(fields_by_name)}"
            )
        if name in values:
            raise PartitionSpecError(f"partition column {name} is given twice")
        values[name] = _validate_value(fields_by_name[name], value)
    missing = [name for name in fields_by_name if name not in values]
    if missing and not partial:
        raise PartitionSpecError(f"no value for partition column {', '.join(missing)}")
    spec_fields = tuple(field for field in fields if field.name in values)
    return Partition(spec_fields, tuple(values[field.name] for field in spec_fields))


def collect_by_partition(
    summary_df: DataFrame, fields: Sequence[Field]
) -> list[tuple[Partition, Row]]:
    """Collect a metadata DataFrame to the driver as ``(partition, row)`` pairs.

    Partition values are cast to strings in Spark so that their format matches the catalog.
    """
    string_cols = {field.name: col(field.name).cast("string") for field in fields}
    rows = collect_control(
        summary_df.withColumns(string_cols), "partitions or data files"
    )
    return [(Partition.from_row(fields, row), row) for row in rows]


def in_partitions(partitions: Iterable[Partition]) -> Column:
    """Build a filter for the given partitions, nested by level to keep the expression small."""
    partitions = list(partitions)
    if not partitions:
        return lit(False)
    return _build_partition_filter(
        partitions[0].fields, [partition.values for partition in partitions]
    )


def before_partition(upper_bound: Partition) -> Column:
    """Build a filter for partitions that sort before ``upper_bound``, compared column by column."""
    condition = lit(False)
    for name, value in reversed(upper_bound.literals().items()):
        condition = (col(name) < value) | ((col(name) == value) & condition)
    return condition


def between(start: Partition, end: Partition) -> Column:
    """Build a filter for partitions from ``start`` to ``end`` inclusive."""
    return ~before_partition(start) & (before_partition(end) | in_partitions([end]))


def _parse_spec_entries(spec: PartitionSpec) -> list[tuple[str, object]]:
    if isinstance(spec, Partition):
        values = (
            DEFAULT_PARTITION if value is None else value for value in spec.values
        )
        return [
            (field.name, value)
            for field, value in zip(spec.fields, values, strict=True)
        ]
    if isinstance(spec, Mapping):
        return list(spec.items())
    return [_parse_key_value(pair) for pair in spec.split(",")]


def _parse_key_value(pair: str) -> tuple[str, str]:
    key, separator, value = (part.strip(" ") for part in pair.partition("="))
    if not separator:
        raise PartitionSpecError(f"{pair!r} isn't of the form key=value")
    is_quoted = len(value) > 1 and value[0] == value[-1] == "'"
    return key, value[1:-1] if is_quoted else value


def _validate_value(field: Field, value: object) -> Value:
    if value is None or value == "":
        raise PartitionSpecError(f"partition column {field.name} has an empty value")
    if value == DEFAULT_PARTITION or field.base_type in TEXT_TYPES:
        return _parse_stored_value(field, value)
    canonical = _to_catalog_value(field, value)
    if canonical is None:
        raise PartitionSpecError(
            f"{value!r} is no {field.type}, as {field.name} requires"
        )
    return canonical


def _to_catalog_value(field: Field, value: object) -> Value:
    if field.base_type in INTEGER_TYPES:
        digits_match = re.fullmatch(
            f"[0-9]{{1,{INTEGER_DIGITS[field.base_type]}}}", str(value)
        )
        return int(value) if digits_match or type(value) is int else None
    cast_expr = f"string(try_cast({sql_literal(str(value))} AS {field.type}))"
    canonical = SparkSession.active().sql(f"VALUES ({cast_expr})").collect()[0][0]
    # Require the value to round-trip: a cast alone would accept "2024" as 2024-01-01.
    return canonical if canonical and canonical.lower() == str(value).lower() else None


def _parse_stored_value(field: Field, value: object) -> Value:
    if value in (None, "", DEFAULT_PARTITION):
        return None
    return int(value) if field.base_type in INTEGER_TYPES else str(value)


def _literal(field: Field, value: Value) -> Column:
    return lit(value).cast(field.value_type)


def _build_partition_filter(
    fields: Sequence[Field], keys: list[tuple[Value, ...]]
) -> Column:
    if not fields:
        return lit(True)
    field, column = fields[0], col(fields[0].name)
    subkeys_by_value: dict[Value, set[tuple[Value, ...]]] = defaultdict(set)
    for key in keys:
        subkeys_by_value[key[0]].add(key[1:])
    # Group values that select the same subpartitions into a single IN list.
    values_by_subkeys: dict[frozenset, list[Value]] = defaultdict(list)
    for value, subkeys in subkeys_by_value.items():
        values_by_subkeys[frozenset(subkeys)].append(value)
    branches = []
    for subkeys, values in values_by_subkeys.items():
        condition = column.isin(
            [_literal(field, value) for value in values if value is not None]
        )
        if None in values:
            condition |= column.isNull()
        branches.append(condition & _build_partition_filter(fields[1:], list(subkeys)))
    return _any_of(branches)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Build a balanced OR tree, since chaining thousands of ORs overflows the analyser's stack."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
