"""Parse headerless delimited records with column expressions.

These files aren't CSV: quotes are literal, whitespace isn't trimmed, and one column may contain
the separator. A CSV reader would split a JSON payload at its first comma.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    raise_error,
    rtrim,
    size,
    split,
    when,
)

from partwise.catalog import Field, TableDefinition
from partwise.catalog.fields import (
    FRACTION_TYPES,
    INTEGER_DIGITS,
    INTEGER_TYPES,
    NESTED_TYPES,
    TEXT_TYPES,
)
from partwise.errors import DefinitionError
from partwise.functions.text import empty_to_null, is_blank, literal_pattern

LINE = "line"

TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
BAD_NUMBER = "bad_number"

# Stricter than a cast, which also accepts padding, a plus sign, exponents and "NaN".
_INTEGER = "-?[0-9]{1,18}"
_FRACTION = rf"{_INTEGER}(?:\.[0-9]++)?"


class MalformedRecordPolicy(Enum):
    """How to handle a record with the wrong field count or an invalid number.

    If the record is kept, fields map to columns from left to right, extra fields are dropped, and
    invalid numbers become null.
    """

    FAIL = "fail"
    KEEP_WITH_NULLS = "null"
    SKIP = "skip"


@dataclass(frozen=True)
class RecordLayout:
    """A positional mapping from a record's fields to columns.

    A record is a line with at least one non-space character, and empty fields are null. Any
    separators beyond those needed to delimit the columns are part of ``free_text_column``.
    """

    columns: tuple[Field, ...]
    free_text_column: str | None = None
    separator: str = ","

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in "-.0123456789":
            raise DefinitionError(
                "the separator must be one character that no number holds"
            )
        for field in self.columns:
            if field.base_type in NESTED_TYPES:
                raise DefinitionError(
                    f"delimited files can't hold the nested column {field.name}"
                )
        if self.free_text_column not in (None, *(field.name for field in self.columns)):
            raise DefinitionError(f"there is no column {self.free_text_column}")

    @classmethod
    def of(cls, definition: TableDefinition) -> RecordLayout:
        """Return the layout of a table's input files, which exclude partition columns."""
        return cls(definition.columns, definition.free_text_column)

    def fault(self, line: Column) -> Column:
        """Return the parse error code, or null for a valid record or a blank line."""
        fields = self._split(line)
        expected_count = len(self.columns)
        parse_error = when(self._is_plainly_good(line) | is_blank(line), None)
        parse_error = parse_error.when(size(fields) < expected_count, TOO_FEW_FIELDS)
        if not self.free_text_column:
            parse_error = parse_error.when(
                size(fields) > expected_count, TOO_MANY_FIELDS
            )
        for field, text in zip(self.columns, self._texts(fields), strict=True):
            if field.base_type not in TEXT_TYPES:
                is_unparseable = _parse_field(text, field, checked=lit(False)).isNull()
                parse_error = parse_error.when(
                    is_unparseable & (text != ""), BAD_NUMBER
                )
        return parse_error

    def parse(
        self, lines_df: DataFrame, on_malformed: MalformedRecordPolicy
    ) -> DataFrame:
        """Replace the ``line`` column with typed columns, skipping blank lines."""
        line = col(LINE)
        records_df = lines_df.where(~is_blank(line))
        checked = lit(True)
        if on_malformed is MalformedRecordPolicy.KEEP_WITH_NULLS:
            checked = self._is_plainly_good(line)
        elif on_malformed is MalformedRecordPolicy.SKIP:
            records_df = records_df.where(self.fault(line).isNull())
        else:
            # Validate in a filter so column pruning, e.g. under count(), can't remove the check.
            failure = raise_error(concat(lit("malformed record: "), line))
            records_df = records_df.where(
                when(self.fault(line).isNull(), True).otherwise(failure)
            )

        parsed_columns = [
            _parse_field(text, field, col("_checked")).alias(field.name)
            for field, text in zip(
                self.columns, self._texts(col("_fields")), strict=True
            )
        ]
        passthrough_columns = [name for name in lines_df.columns if name != LINE]
        split_df = records_df.withColumns(
            {"_fields": self._split(line), "_checked": checked}
        )
        return split_df.select(*parsed_columns, *passthrough_columns)

    def format(self) -> Column:
        """Serialize the layout's columns as a delimited line."""
        return concat_ws(self.separator, *map(_format_field, self.columns))

    def can_format(self) -> Column:
        """Return whether a row's fields round-trip through formatting and parsing."""
        can_round_trip = lit(True)
        for field in self.columns:
            if field.base_type in INTEGER_TYPES:
                continue
            text = _format_field(field)
            delimiters = (
                "\n\r"
                if field.name == self.free_text_column
                else "\n\r" + self.separator
            )
            for delimiter in delimiters:
                can_round_trip &= ~text.contains(delimiter)
            if field.base_type in FRACTION_TYPES:
                can_round_trip &= _parse_field(
                    text, field, checked=lit(False)
                ).eqNullSafe(col(field.name))
        return can_round_trip

    def _is_plainly_good(self, line: Column) -> Column:
        """Validate most records with a single-regex fast path. A non-match may still be valid."""
        separator = literal_pattern(self.separator)

        def build_field_pattern(field: Field) -> str:
            if field.base_type in TEXT_TYPES:
                return (
                    ".*" if field.name == self.free_text_column else f"[^{separator}]*+"
                )
            if field.base_type in INTEGER_TYPES:
                return f"(?:-?[0-9]{{1,{INTEGER_DIGITS[field.base_type]}}})?"
            return f"(?:{_FRACTION})?" if field.base_type == "double" else ""

        return line.rlike(
            rf"(?s)\A{separator.join(map(build_field_pattern, self.columns))}\z"
        )

    def _split(self, line: Column) -> Column:
        return split(line, re.escape(self.separator))

    def _texts(self, fields: Column) -> list[Column]:
        """Return each column's raw text, or null where the record is missing that field."""
        extra_count = greatest(size(fields) - len(self.columns), lit(0))
        raw_values, offset = [], lit(0)
        for position, field in enumerate(self.columns):
            text = get(fields, offset + position)
            if field.name == self.free_text_column:
                rejoined = array_join(
                    F.slice(fields, position + 1, extra_count + 1), self.separator
                )
                text = when(extra_count > 0, rejoined).otherwise(text)
                offset = extra_count
            raw_values.append(text)
        return raw_values


def parse_error_by_feed(layouts: Mapping[str, RecordLayout]) -> Column:
    """Return the parse error code for each ``line``, using the layout for its ``feed``."""
    parse_error = when(lit(False), lit(None).cast("string"))
    for feed, layout in layouts.items():
        parse_error = parse_error.when(col("feed") == feed, layout.fault(col(LINE)))
    return parse_error


def _format_field(field: Field) -> Column:
    text = col(field.name).cast("string")
    if field.base_type in FRACTION_TYPES:
        # Casting uses scientific notation for large and small numbers, which the parser rejects.
        fixed_point = rtrim(text.try_cast("decimal(38,20)").cast("string"), lit("0"))
        text = when(text.contains("E"), rtrim(fixed_point, lit("."))).otherwise(text)
    return coalesce(text, lit(""))


def _parse_field(text: Column, field: Field, checked: Column) -> Column:
    """Parse text as the field's type, skipping numeric validation where ``checked`` is true."""
    if field.base_type in TEXT_TYPES:
        return empty_to_null(text)
    if field.base_type not in INTEGER_TYPES | FRACTION_TYPES:
        return text.try_cast(field.type)
    pattern = _INTEGER if field.base_type in INTEGER_TYPES else _FRACTION
    return when(
        checked & (text != "") | text.rlike(rf"\A{pattern}\z"),
        text.try_cast(field.type),
    )
