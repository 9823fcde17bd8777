"""Extract top-level fields from JSON event payloads.

A payload is valid only if it is exactly one complete JSON object. Spark's JSON functions are more
lenient: they ignore content after the first value and return partial results on error. Payloads
are therefore wrapped in an envelope that only validates around a single, complete object.

Most payloads are compact, flat and free of escapes. A fast path detects these with one regex and
extracts their fields as substrings, which is much cheaper than running the JSON parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    substring_index,
    when,
    xxhash64,
)

from partwise.functions.evaluation import evaluate_once

PAYLOAD_OK = "payload_ok"
NUMBER_KEYS = {"amount"}

_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_PAIR_PATTERN = f"{_SIMPLE_STRING_PATTERN}:{_SIMPLE_STRING_PATTERN}"
_SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_PAIR_PATTERN}(?:,{_SIMPLE_PAIR_PATTERN})*+\}}\z"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def with_payload_fields(
    events_df: DataFrame, keys: Sequence[str], payload_column: str = "event_data"
) -> DataFrame:
    """Add ``payload_ok`` and a column per key: a double for ``NUMBER_KEYS``, else a decoded string.

    A field is null if the payload is not a valid JSON object, or the key is missing or JSON null.
    """
    payload = col(payload_column)
    parsed_df = events_df.withColumn(
        "_json", evaluate_once(_parse_unless_simple(payload, keys))
    )
    envelope = col("_json")
    is_simple = payload.isNotNull() & envelope.isNull()
    is_valid = _is_valid_envelope(envelope, payload)

    fields = {PAYLOAD_OK: is_simple | coalesce(is_valid, lit(False))}
    for key in keys:
        decoded = get(envelope["items"], 0)[key]
        value = when(is_simple, _extract_simple_value(payload, key)).when(
            is_valid, decoded
        )
        fields[key] = value.try_cast("double") if key in NUMBER_KEYS else value
    return parsed_df.withColumns(fields).drop("_json")


def _parse_unless_simple(payload: Column, keys: Sequence[str]) -> Column:
    """Parse the payload inside an envelope, or return null for a simple payload.

    The payload is followed by its own hash, a sentinel value that it cannot forge.
    """
    envelope_json = concat(
        lit('{"items":['), payload, lit(',{"_seal":"'), _seal(payload), lit('"}]}')
    )
    fields_ddl = ", ".join(f"`{key}`: string" for key in (*keys, "_seal"))
    schema = f"items array<struct<{fields_ddl}>>, damage string"
    return when(
        ~payload.rlike(_SIMPLE_OBJECT_PATTERN),
        from_json(envelope_json, schema, _STRICT_JSON_OPTIONS),
    )


def _is_valid_envelope(envelope: Column, payload: Column) -> Column:
    items = envelope["items"]
    return (
        envelope["damage"].isNull()
        & get(items, 0).isNotNull()
        & (get(items, 1)["_seal"] == _seal(payload))
    )


def _seal(payload: Column) -> Column:
    return xxhash64(payload).cast("string")


def _extract_simple_value(payload: Column, key: str) -> Column:
    prefix = f'"{key}":"'
    value = substring_index(substring_index(payload, prefix, -1), '"', 1)
    return when(payload.contains(prefix), value)
