"""Identifier validation and quoting helpers for generated SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from partwise.errors import DefinitionError

DEFAULT_DATABASE = "default"

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9_]+")

# The brace is escaped because Spark would expand ${...} even inside a string literal.
_LITERAL_ESCAPE_PATTERN = re.compile(r"['\\{]")


def is_name(text: str) -> bool:
    return _IDENTIFIER_PATTERN.fullmatch(text) is not None


def normalize_identifier(name: str | None, kind: str) -> str:
    """Validate a database, table or column name and return it in lower case."""
    if not name:
        raise DefinitionError(f"a {kind} name is required")
    if not is_name(name):
        raise DefinitionError(
            f"{kind} name {name!r} may hold only ASCII letters, digits and underscores"
        )
    return name.lower()


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | None) -> str:
    if value is None:
        return "NULL"
    return "'" + _LITERAL_ESCAPE_PATTERN.sub(r"\\\g<0>", str(value)) + "'"


def sql_properties(properties: Mapping[str, str]) -> str:
    """Format a parenthesised key-value list for ``OPTIONS`` or ``TBLPROPERTIES``."""
    pairs = (
        f"{sql_literal(key)} = {sql_literal(value)}"
        for key, value in properties.items()
    )
    return f"({', '.join(pairs)})"


class TableName(NamedTuple):
    database: str
    table: str

    def __str__(self) -> str:
        return f"{self.database}.{self.table}"

    @classmethod
    def of(cls, database: str | None, table: str | None) -> TableName:
        """Validate and normalise both identifiers. A null or empty database means ``default``."""
        return cls(
            normalize_identifier(database or DEFAULT_DATABASE, "database"),
            normalize_identifier(table, "table"),
        )

    @classmethod
    def parse(cls, name: TableName | str) -> TableName:
        """Parse ``table`` or ``database.table``."""
        database, _, table = str(name).rpartition(".")
        return cls.of(database, table)

    def with_suffix(self, suffix: str) -> TableName:
        """Return a suffixed name for a helper table in the same database."""
        return TableName.of(self.database, self.table + suffix)
