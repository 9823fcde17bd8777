"""String expressions. Case folding is ASCII-only, and trimming removes only spaces (U+0020)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_replace,
    substring_index,
    trim,
    upper,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LOG_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return ltrim(text) == ""


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def literal_pattern(text: str) -> str:
    """Escape ``text`` for literal matching in a regular expression."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether the text contains the literal ``substring``, ignoring case."""
    return text.rlike(f"(?i){literal_pattern(substring)}")


def log_level(level: Column) -> Column:
    """Trim and uppercase a log level, returning null if it is not in ``LOG_LEVELS``."""
    trimmed = trim(level)
    # Require ASCII because upper() would also map the Unicode dotless i to the I in INFO.
    is_ascii = octet_length(trimmed) == length(trimmed)
    return when(level.isin(*LOG_LEVELS), level).when(
        is_ascii & upper(trimmed).isin(*LOG_LEVELS), upper(trimmed)
    )


def mask_digits(text: Column) -> Column:
    """Replace each sequence of digits with a single ``#``."""
    return regexp_replace(text, "[0-9]+", "#")


def message_pattern(message: Column) -> Column:
    """Extract a log message's template by trimming its first line and masking digits."""
    first_line = substring_index(substring_index(message, "\n", 1), "\r", 1)
    return mask_digits(trim(first_line))
