"""Column definitions and parsing of ``name type, ...`` DDL schema strings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DayTimeIntervalType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    YearMonthIntervalType,
)

from partwise.catalog.names import normalize_identifier, sql_name
from partwise.errors import DefinitionError

# Maximum number of digits guaranteed to fit in each integer type without overflow.
INTEGER_DIGITS = {
    **dict.fromkeys(("tinyint", "byte"), 2),
    **dict.fromkeys(("smallint", "short"), 4),
    **dict.fromkeys(("int", "integer"), 9),
    **dict.fromkeys(("bigint", "long"), 18),
}
INTEGER_TYPES = set(INTEGER_DIGITS)
FRACTION_TYPES = {"float", "real", "double", "decimal", "dec", "numeric"}
TEXT_TYPES = {"string", "varchar", "char", "character"}
NESTED_TYPES = {"array", "map", "struct"}

_SUPPORTED_TYPES = (
    BooleanType,
    NumericType,
    StringType,
    VarcharType,
    CharType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
    DayTimeIntervalType,
    YearMonthIntervalType,
)
_TYPE_PATTERN = re.compile(r"[a-z][\w\s<>(),:]*", re.ASCII | re.IGNORECASE)


class Field(NamedTuple):
    """A column's name and declared SQL type, both in lower case."""

    name: str
    type: str

    @property
    def base_type(self) -> str:
        """The type without its parameters: ``decimal`` for ``decimal(10,2)``."""
        return re.split(r"[\s(<]", self.type, maxsplit=1)[0]

    @property
    def value_type(self) -> str:
        """The type to cast values to. CHAR/VARCHAR lengths apply only in table definitions."""
        return "string" if self.base_type in TEXT_TYPES else self.type


Columns = str | StructType | Sequence[Field]


def parse_fields(columns: Columns | None) -> tuple[Field, ...]:
    """Parse a column list. Types get only a basic syntax check here; see ``check_type``."""
    if not columns:
        raise DefinitionError("a column list is missing or empty")
    if isinstance(columns, StructType):
        return tuple(
            _make_field(column.name, column.dataType.simpleString())
            for column in columns
        )
    if not isinstance(columns, str):
        return tuple(_make_field(*field) for field in columns)
    fields = []
    for entry in _split_top_level(columns):
        tokens = entry.strip().split(maxsplit=1)
        if len(tokens) != 2:
            raise DefinitionError(f"{entry.strip()!r} isn't a name followed by a type")
        fields.append(_make_field(*tokens))
    return tuple(fields)


def check_type(field: Field) -> None:
    """Validate that Spark parses the field's type as a single SQL type all formats support."""
    try:
        # Wrap the type in array<> so the parser rejects column lists and constraints.
        parsed = DataType.fromDDL(f"array<{field.type}>")
    except PySparkException as error:
        raise DefinitionError(
            f"column {field.name}: {field.type!r} is no SQL type"
        ) from error
    if not _is_supported_type(parsed):
        raise DefinitionError(f"column {field.name}: a table can't store {field.type}")


def schema_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{sql_name(field.name)} {field.type}" for field in fields)


def _make_field(name: str, sql_type: str) -> Field:
    if not _TYPE_PATTERN.fullmatch(sql_type):
        raise DefinitionError(f"column {name}: {sql_type!r} is no SQL type")
    return Field(normalize_identifier(name, "column"), sql_type.lower())


def _split_top_level(ddl: str) -> list[str]:
    entries, depth = [""], 0
    for character in ddl:
        depth += (character in "(<") - (character in ")>")
        if character == "," and depth <= 0:
            entries.append("")
        else:
            entries[-1] += character
    return entries


def _is_supported_type(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_supported_type(data_type.elementType)
    if isinstance(data_type, MapType):
        return _is_supported_type(data_type.keyType) and _is_supported_type(
            data_type.valueType
        )
    if isinstance(data_type, StructType):
        return bool(data_type.fields) and all(
            _is_supported_type(field.dataType) for field in data_type
        )
    return isinstance(data_type, _SUPPORTED_TYPES)
