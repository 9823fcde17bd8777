"""Compare column expressions with Python equivalents. The corrupted payloads are synthetic."""

import json
import random

from pyspark.sql.functions import col

from partwise.functions import text, times
from partwise.functions.hashing import row_hash
from partwise.functions.payloads import with_payload_fields
from partwise.plans.explain import plan_text
from partwise.runtime.frames import control_frame
from tests.awkward_data import PAYLOADS
from tests.helpers import collect_tuples


def check(spark, column_fn, value_type, expected):
    df = control_frame(spark, zip(expected), f"value {value_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def parse_strict_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_payload_parsing_matches_strict_json_parser(spark):
    rng = random.Random(1)
    payloads = [
        *PAYLOADS,
        '{"amount":NaN}',
        '{"page":"a",}',
        '{"amount":01}',
        '{"page":"a"}]}',
    ]
    payloads += [
        '{"page":"a"},{"_seal":"1"}]}',
        '{"amount":"x","page":"a"}',
        '{"page":"a"}\n',
    ]
    payloads.append(
        "{" + ",".join(f'"k{index}":"v"' for index in range(20_000)) + ',"page":"z"}'
    )
    for _ in range(30_000):
        characters = list(
            rng.choice([payload for payload in PAYLOADS[:30] if payload])[:80]
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\ 1e\n']
            )
        payloads.append("".join(characters))

    events_df = control_frame(spark, zip(payloads), "event_data string").repartition(4)
    for payload, is_valid, page, amount in with_payload_fields(
        events_df, ["page", "amount"]
    ).collect():
        parsed = parse_strict_json_object(payload)
        assert is_valid == (parsed is not None), payload
        fields = parsed or {}
        if isinstance(fields.get("page"), str | None):
            assert page == fields.get("page"), payload
        if isinstance(fields.get("amount"), int | float | None):
            assert amount == fields.get("amount"), payload


def test_filtering_on_a_payload_field_parses_once(spark):
    events_df = spark.range(3).select(col("id").cast("string").alias("event_data"))
    filtered_df = with_payload_fields(events_df, ["page", "ip"]).where(
        "page <> '' AND ip IS NOT NULL"
    )
    assert plan_text(filtered_df, "simple").count("from_json") <= 1


def test_utc_text(spark):
    expected = {
        1705305600: "2024-01-15 08:00:00",
        0: "1970-01-01 00:00:00",
        -1: "1969-12-31 23:59:59",
        times.MIN_EPOCH_SECOND: "0001-01-01 00:00:00",
        times.MAX_EPOCH_SECOND: "9999-12-31 23:59:59",
        times.MIN_EPOCH_SECOND - 1: None,
        times.MAX_EPOCH_SECOND + 1: None,
        None: None,
    }
    check(spark, times.utc_text, "bigint", expected)


def test_parse_iso_date(spark):
    valid_dates = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid_dates = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-01",
        "2024-01-01\n",
        " 2024-01-01",
        "2024",
    ]
    invalid_dates += ["", None]
    expected = {day: day for day in valid_dates} | dict.fromkeys(invalid_dates)
    check(
        spark,
        lambda value: times.parse_iso_date(value).cast("string"),
        "string",
        expected,
    )


def test_log_level_normalizes_only_ascii_case_and_spaces(spark):
    expected = {"INFO": "INFO", "  warn ": "WARN"} | dict.fromkeys(
        ["ınfo", "\tERROR", "", None]
    )
    check(spark, text.log_level, "string", expected)


def test_search_phrases_are_matched_literally(spark):
    expected = {"x\nA.B\\E é": True, "aXb\\e é": False, "a.b\\e É": False, None: None}
    check(
        spark,
        lambda value: text.contains_ignoring_case(value, "a.b\\E é"),
        "string",
        expected,
    )


def test_message_patterns(spark):
    expected = {" took 12.50 ms \nat 3": "took #.# ms", "\rx": "", "a  ٣\t": "a  ٣\t"}
    check(spark, text.message_pattern, "string", expected)


def test_row_hash_distinguishes_null_positions(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a")]
    df = control_frame(spark, pairs, "x string, y string")
    assert len(set(collect_tuples(df.select(row_hash(["x", "y"]))))) == 4
