"""Table storage formats: Parquet, ORC and plain text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    to_json,
    when,
)

from partwise.catalog.fields import NESTED_TYPES, Field
from partwise.catalog.names import sql_literal, sql_name
from partwise.functions.text import BYTE_ORDER_MARK

TEXT_FORMAT = "textfile"

# Standard Hive text layout: one row per line, U+0001 as the field delimiter, \N for null.
FIELD_SEPARATOR = "\x01"
NULL_MARKER = "\\N"

# Values this layout can't represent are escaped with a carriage return, which never appears in
# an unescaped value.
_ESCAPE = "\r"
_ESCAPED_CHARACTERS = {_ESCAPE: "\rr", "\n": "\rn", FIELD_SEPARATOR: "\rs"}
_ESCAPED_PREFIX = "\r:"


class ColumnarFormat:
    """A format that stores typed columns natively."""

    def __init__(self, provider: str):
        self.provider = provider
        self.options: dict[str, str] = {}

    def stored_fields(self, columns: Sequence[Field]) -> Sequence[Field]:
        return columns

    def encode(self, columns: Sequence[Field]) -> list[Column]:
        return [col(field.name) for field in columns]

    def decode(self, df: DataFrame, columns: Sequence[Field]) -> DataFrame:
        return df


class TextFormat:
    """Unquoted delimited text, serialized and parsed with column expressions.

    Spark's CSV source isn't used because it reads unquoted empty strings as null and drops rows
    whose fields are all blank. Lines are stored in a single-column table instead, and a view
    exposes the declared schema.
    """

    provider = "text"
    options = {"lineSep": "\n"}
    line = Field("stored line", "string")

    def stored_fields(self, columns: Sequence[Field]) -> Sequence[Field]:
        return (self.line,)

    def encode(self, columns: Sequence[Field]) -> list[Column]:
        encoded = [
            coalesce(_escape(_to_text(field)), lit(NULL_MARKER)) for field in columns
        ]
        return [concat_ws(FIELD_SEPARATOR, *encoded).alias(self.line.name)]

    def decode(self, df: DataFrame, columns: Sequence[Field]) -> DataFrame:
        other_cols = [sql_name(name) for name in df.columns if name != self.line.name]
        return df.selectExpr(self._split, *other_cols).selectExpr(
            *self._values(columns), *other_cols
        )

    def view_sql(
        self, raw_table: str, columns: Sequence[Field], partition_by: Sequence[str]
    ) -> str:
        """Build the SQL form of ``decode`` for ``raw_table``, partitioned by ``partition_by``."""
        partition_cols = ", ".join(map(sql_name, partition_by))
        split_query = f"SELECT {self._split}, {partition_cols} FROM {raw_table}"
        return f"SELECT {', '.join(self._values(columns))}, {partition_cols} FROM ({split_query})"

    @property
    def _split(self) -> str:
        """Split expression, wrapped in a generator so filters on its fields don't recompute it."""
        line = sql_name(self.line.name)
        return (
            f"explode(array(split({line}, {sql_literal(FIELD_SEPARATOR)}))) AS {line}"
        )

    def _values(self, columns: Sequence[Field]) -> list[str]:
        exprs = (
            f"get({sql_name(self.line.name)}, {index})" for index in range(len(columns))
        )
        return [
            f"{_from_text(_unescape(expr), field)} AS {sql_name(field.name)}"
            for expr, field in zip(exprs, columns, strict=True)
        ]


FORMATS = {
    "parquet": ColumnarFormat("parquet"),
    "orc": ColumnarFormat("orc"),
    TEXT_FORMAT: TextFormat(),
}


def is_unsafe_for_text_format(text: Column) -> Column:
    """Check whether other tools would misread this value in a text table. False for null."""
    is_unsafe = text == NULL_MARKER
    for character in _ESCAPED_CHARACTERS:
        is_unsafe |= text.contains(character)
    return text.isNotNull() & is_unsafe


def _escape(text: Column) -> Column:
    escaped = text
    for character, escape_seq in _ESCAPED_CHARACTERS.items():
        escaped = replace(escaped, lit(character), lit(escape_seq))
    # Line readers strip a byte order mark from the start of a file.
    needs_escaping = is_unsafe_for_text_format(text) | text.startswith(BYTE_ORDER_MARK)
    return when(needs_escaping, concat(lit(_ESCAPED_PREFIX), escaped)).otherwise(text)


def _unescape(expr: str) -> str:
    unescaped = f"substr({expr}, {len(_ESCAPED_PREFIX) + 1})"
    for character, escape_seq in reversed(_ESCAPED_CHARACTERS.items()):
        unescaped = (
            f"replace({unescaped}, {sql_literal(escape_seq)}, {sql_literal(character)})"
        )
    return (
        f"CASE WHEN startswith({expr}, {sql_literal(_ESCAPED_PREFIX)}) THEN {unescaped} "
        f"WHEN {expr} <> {sql_literal(NULL_MARKER)} THEN {expr} END"
    )


def _to_text(field: Field) -> Column:
    value = col(field.name).cast(field.value_type)
    if field.base_type in NESTED_TYPES:
        return to_json(value)
    return F.hex(value) if field.base_type == "binary" else value.cast("string")


def _from_text(expr: str, field: Field) -> str:
    if field.base_type in NESTED_TYPES:
        return f"from_json({expr}, {sql_literal(field.type)})"
    if field.base_type == "binary":
        return f"unhex({expr})"
    return f"try_cast({expr} AS {field.value_type})"
